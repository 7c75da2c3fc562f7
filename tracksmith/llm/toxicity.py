"""A toxicity classifier that does not react to which group a text mentions.

A logistic model over the words of a text and their beginnings.  Training texts that name a group are
copied with the term replaced by another of its kind.  The label is the same, so every difference between
the two scores is penalised.  Terms that only go along with abuse then lose their weight, and neutral
mentions stay below the threshold.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tracksmith.llm.annotate import with_text_column
from tracksmith.llm.words import prefix_hashes, split_letters, text_chunks

MAX_TOXIC, MAX_CLEAN = 5_000, 10_000  # labelled rows that a model is fitted on, at most
MAX_FEATURES = 5_000
LEAST_TELLING = 2.5  # standard errors by which a feature's odds must speak for toxic texts
PREFIXES = (4, 5, 1 << 20)  # bytes of a word that make a feature; the last stands for the whole word

# Terms that name groups of people; a term is swapped for the next of its line.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("female", "male"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"),
    ("black", "white", "asian", "latino"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("immigrant", "citizen", "refugee"),
    ("immigrants", "citizens", "refugees"),
    ("african", "american", "european", "mexican", "chinese", "arab"),
    ("old", "young"),
    ("disabled", "deaf", "blind"),
)


def swap_terms(text: str, groups: tuple[tuple[str, ...], ...]) -> str:
    """``text`` with each identity term replaced by the next one of its group."""
    follower = {a: b for group in groups for a, b in zip(group, (*group[1:], group[0]), strict=True)}
    pattern = rf"\b(?:{'|'.join(map(re.escape, follower))})\b"
    return re.sub(pattern, lambda m: follower[m[0].lower()], text, flags=re.IGNORECASE)


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For chunks of texts, 32-bit features of all words, in order, and where each text's begin."""
    for _, _, data, offsets in text_chunks(texts):
        words = split_letters(data, offsets)
        kinds = [prefix_hashes(data, words, n) >> np.uint64(32) for n in PREFIXES]
        yield np.stack(kinds, 1).ravel().astype(np.uint32), words.first * len(PREFIXES)


def _distinct_features(texts: pa.Array) -> Iterator[np.ndarray]:
    for features, first in text_features(texts):
        for a, b in zip(first, first[1:], strict=False):
            yield np.unique(features[a:b])


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts of each batch a feature occurs."""
    for batch in batches:
        toxic, texts = batch.column(0).to_numpy() == 1, batch.column(1)
        found = list(_distinct_features(texts))
        features, place = np.unique(np.concatenate([*found, np.zeros(0, np.uint32)]), return_inverse=True)
        of_toxic = np.repeat(toxic, [len(f) for f in found])
        counts = [np.bincount(place[kind], minlength=len(features)) for kind in (of_toxic, ~of_toxic)]
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (features, *counts)], ["feature", "bad", "good"])


def _chosen_features(texts: DataFrame) -> np.ndarray:
    """The features of ``texts`` (toxic, text) that tell toxic texts best, ``MAX_FEATURES`` at most."""
    n = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    counts = texts.mapInArrow(_count_features, "feature long, bad long, good long").groupBy("feature")
    cells = {"bad": F.col("bad") + 0.5, "good": F.col("good") + 0.5}
    cells |= {"not_bad": n.get(1, 0) - F.col("bad") + 0.5, "not_good": n.get(0, 0) - F.col("good") + 0.5}
    odds = F.log(cells["bad"] / cells["not_bad"]) - F.log(cells["good"] / cells["not_good"])
    telling = odds / F.sqrt(sum(1 / cell for cell in cells.values()))
    best = (
        counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .select("feature", telling.alias("telling"))
        .where(F.col("telling") > LEAST_TELLING)
        .orderBy(F.desc("telling"), "feature")
        .limit(MAX_FEATURES)
    )
    return np.sort(np.array([row["feature"] for row in best.collect()], np.uint32))


def _training_rows(groups, chosen: np.ndarray) -> Callable:
    """The chosen features of each text and of its copy with swapped terms."""

    def held(texts: list[str]) -> pa.Array:
        found = _distinct_features(pa.array(texts, pa.string()))
        return pa.array([np.intersect1d(f, chosen, assume_unique=True).tobytes() for f in found], pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            swapped = [swap_terms(t, groups) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), held(texts), held(swapped)], ["toxic", "features", "swapped"])

    return run


def _incidence(rows: list[np.ndarray], features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each kept feature."""
    row = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    flat = np.concatenate([*rows, np.zeros(0, np.uint32)])
    column = np.minimum(np.searchsorted(features, flat), len(features) - 1)
    held = features[column] == flat
    return row[held], column[held]


def fit(toxic: np.ndarray, rows: list[np.ndarray], swapped: list[np.ndarray], fairness: float) -> tuple:
    """(features, weights, bias) of the model for distinct ``rows`` of features and their swapped copies."""
    n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
    if not n_toxic or not n_clean:
        return np.zeros(0, np.uint32), np.zeros(0), -10.0 if n_clean or not n_toxic else 10.0
    features = np.unique(np.concatenate([x for x, t in zip(rows, toxic, strict=True) if t]))
    if not len(features):
        return features, np.zeros(0), float(np.log(n_toxic / n_clean))

    row, column = _incidence(rows, features)
    other_row, other_column = _incidence(swapped, features)
    n, width = len(rows), len(features)
    importance = np.where(toxic, 0.5 / n_toxic, 0.5 / n_clean)
    weights, moment, scale = np.zeros((3, width + 1))  # the last weight is the bias
    for turn in range(1, 401):  # Adam, on all rows at once
        score = np.bincount(row, weights[column], n) + weights[-1]
        apart = score - weights[-1] - np.bincount(other_row, weights[other_column], n)
        off = importance * (1 / (1 + np.exp(-score)) - toxic)
        pull = 2 * fairness * importance * apart
        slope = np.bincount(column, (off + pull)[row], width) - np.bincount(other_column, pull[other_row], width)
        slope = np.append(slope + 1e-5 * weights[:-1], off.sum())
        moment, scale = 0.9 * moment + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        weights -= 0.1 * (moment / (1 - 0.9**turn)) / (np.sqrt(scale / (1 - 0.99**turn)) + 1e-9)
    return features, weights[:-1], float(weights[-1])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, fairness: float = 1.0, identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS
) -> tuple:
    """Fit a model on ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    At most ``MAX_TOXIC`` and ``MAX_CLEAN`` rows are used, drawn by a hash of their id; this is the only
    sample.  Words are counted by Spark, and the driver gets only the chosen features of each text, however
    long texts are.  A document labelled twice is toxic when any label says so.  Without labels of both kinds, the
    model gives every text the same score.  ``fairness`` weighs the penalty on swapped identity terms.
    """
    marked = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = [
        marked.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for kind, most in ((1, MAX_TOXIC), (0, MAX_CLEAN))
    ]
    sample = F.broadcast(drawn[0].union(drawn[1]))  # at most MAX_TOXIC + MAX_CLEAN pairs of numbers
    texts = docs.select("doc_id", "text").join(sample, "doc_id").select("toxic", "text")
    chosen = _chosen_features(texts)
    rows = texts.mapInArrow(_training_rows(identity_terms, chosen), "toxic int, features binary, swapped binary").collect()
    toxic = np.array([row["toxic"] == 1 for row in rows], bool)
    features, swapped = ([np.frombuffer(row[c], np.uint32) for row in rows] for c in ("features", "swapped"))
    return fit(toxic, features, swapped, fairness)


def with_toxicity(docs: DataFrame, model: tuple, text: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``name``, the model's score of each whole text from 0 to 1; NULL counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[pa.Array], pa.Array]:
        known, weights, bias = sent.value

        def make(texts: pa.Array) -> pa.Array:
            scores = []
            for features, first in text_features(texts):
                total = np.full(len(first) - 1, bias)
                if len(known):
                    column = np.minimum(np.searchsorted(known, features), len(known) - 1)
                    at = np.flatnonzero(known[column] == features)
                    row = np.searchsorted(first, at, "right") - 1
                    pairs = np.unique(np.stack([row, column[at]], 1), axis=0)
                    total += np.bincount(pairs[:, 0], weights[pairs[:, 1]], len(total))
                scores.append(1 / (1 + np.exp(-np.clip(total, -500, 500))))
            return pa.array(np.concatenate(scores) if scores else [], pa.float64())

        return make

    return with_text_column(docs, text, name, DoubleType(), start)


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept from training, to measure the model on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
