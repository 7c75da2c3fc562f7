"""The whole pipeline on a small made-up corpus: what goes, what stays, and what the ids say."""

from __future__ import annotations

import os
import random

import numpy as np

import corpus_pipeline
from tracksmith.session import fresh_dir


def prose(seed: int, n: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randrange(3, 9))) for _ in range(n))


def test_pipeline_keeps_one_clean_copy_of_each_text(spark):
    from tokenizers import Tokenizer

    leak = prose(1000, 30)
    texts = {i: prose(i) + (" awfulword" if i % 4 == 0 else "") for i in range(200)}
    texts |= {500: texts[1], 501: texts[2] + " more", 502: f"{prose(502)} {leak}", 503: "write to made.up@example.com today", 504: "", 505: None}
    # The extra columns have names that results of single stages could have.
    rows = [(i, t, "en", "made up", len(t or ""), 1, 2, 3, 4) for i, t in texts.items()]
    rows.append(rows[3])
    folder = fresh_dir(spark, "corpus")
    schema = "doc_id long, text string, lang string, source string, n_chars long, _kept int, toxicity int, found int, score int"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    stages, docs = {}, spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        path = fresh_dir(spark, "stage")
        docs.write.parquet(path)
        docs = stages[name] = spark.read.parquet(path)
    columns = [c.split()[0] for c in schema.split(", ")]
    assert all(df.columns == columns for name, df in stages.items() if name != "token ids")
    clean = {i for i in range(200) if i % 4} | {503, 504, 505}
    assert {r[0] for r in stages["near duplicates"].select("doc_id").collect()} == clean | {502}
    kept = {r["doc_id"]: r["text"] for r in stages["personal data"].collect()}
    assert kept.keys() == clean and "made.up@" not in kept[503] and kept[503].endswith("@example.com today")
    with_ids = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in docs.collect()}
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert with_ids == {i: known.encode(t or "", add_special_tokens=False).ids for i, t in kept.items()}
    assert docs.count() == len(clean)
