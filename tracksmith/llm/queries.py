"""Ready-made queries over the text tables; each takes (spark, tables folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.centroids import vector_clusters
from tracksmith.llm.codebooks import vector_codes
from tracksmith.llm.decontaminate import with_benchmark_matches
from tracksmith.llm.fertility import quality_rules
from tracksmith.llm.fingerprints import edit_sensitivity
from tracksmith.llm.lexicon import decode_ids, encode_with_lexicon
from tracksmith.llm.licences import find_licences
from tracksmith.llm.ngram_join import ngram_jaccard_groups
from tracksmith.llm.passages import repeated_passages
from tracksmith.llm.pseudonyms import pseudonym_key, pseudonymise
from tracksmith.llm.token_archive import read_token_archive, write_token_archive
from tracksmith.llm.toxicity import held_out, train_toxicity, with_toxicity
from tracksmith.llm.warc_archive import read_archive, write_archive
from tracksmith.session import fresh_dir

TOXIC_SCORE = 0.7  # a document is toxic from this score on


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the size of its 5-word shingle set and its group of near duplicates."""
    return ngram_jaccard_groups(_table(spark, tables, "documents"))


def archived_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place, length and checksum in a token archive written and read back."""
    path = fresh_dir(spark, "token_archive")
    write_token_archive(_table(spark, tables, "documents"), _tokenizer("byte_bpe_50k.json"), path)
    return read_token_archive(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's word-level BPE ids and their decoded text, as counts and digests."""
    tokenizer = _tokenizer("word_bpe_49k.json")
    encoded = encode_with_lexicon(_table(spark, tables, "documents"), tokenizer)
    return decode_ids(encoded, tokenizer).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text and token measures, and whether the quality rules keep it."""
    return quality_rules(_table(spark, tables, "documents"), _tokenizer("piece_bpe_32k.model"))


def pseudonymised_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the personal data in its text replaced by pseudonyms of the same format."""
    return pseudonymise(_table(spark, tables, "documents").select("doc_id", "text"), pseudonym_key(spark))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Every sentence of a document that states a known licence."""
    return find_licences(_table(spark, tables, "documents"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """What each page's record says after an archive of all pages is written and read back."""
    path = fresh_dir(spark, "warc_archive")
    write_archive(_table(spark, tables, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity, by a model that has not seen the labels of the held-out third."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    labels = _table(spark, tables, "labels").where(~held_out(F.col("doc_id")))
    scored = with_toxicity(docs, train_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark passage that a document holds, with its edits."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    found = with_benchmark_matches(docs, _table(spark, tables, "benchmark"))
    return found.select("doc_id", F.explode("benchmark_matches").alias("match")).select("doc_id", "match.*")


def repeated_document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every passage of 50 words or more that also occurs, exactly or nearly, in another document."""
    return repeated_passages(_table(spark, tables, "documents"))


def compressed_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector as sixteen codebook numbers, with the squared error that this leaves."""
    return vector_codes(_table(spark, tables, "embeddings"))


def clustered_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector with its cluster and its squared distance to the centroid."""
    return vector_clusters(_table(spark, tables, "embeddings"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited version and of the next document."""
    return edit_sensitivity(spark, _table(spark, tables, "documents"))
