"""From raw documents to token ids: filter, de-duplicate, decontaminate, pseudonymise and encode.

``run`` applies the stages one after another.  Each stage's result is written to the cluster's shared
folder and read again as the next stage's documents, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.annotate import free_name
from tracksmith.llm.decontaminate import with_benchmark_matches
from tracksmith.llm.lexicon import encode_with_lexicon
from tracksmith.llm.ngram_join import ngram_jaccard_groups
from tracksmith.llm.pseudonyms import pseudonym_key, pseudonymise
from tracksmith.llm.storage import stored
from tracksmith.llm.toxicity import held_out, train_toxicity, with_toxicity

TOXIC_SCORE = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model fitted on ``labels`` scores below ``TOXIC_SCORE``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    score = free_name(docs, "score")
    return with_toxicity(docs, train_toxicity(docs, labels), name=score).where(F.col(score) < TOXIC_SCORE).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents without words are in no group and stay, and so do documents without an id when their group
    has none.  Of repeated rows of the kept document, one stays.
    """
    groups = ngram_jaccard_groups(docs)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    chosen = docs.alias("all").join(kept.alias("kept"), F.col("all.doc_id").eqNullSafe(F.col("kept.doc_id")), "left_semi")
    return chosen.dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = free_name(docs, "found")
    return with_benchmark_matches(docs, benchmark, name=found).where(F.size(found) == 0).drop(found)


def pseudonymise_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in every text."""
    changed = pseudonymise(docs, pseudonym_key(spark))
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, as little-endian 32-bit integers."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_with_lexicon(docs, tokenizer).withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", pseudonymise_text),
    ("token ids", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
