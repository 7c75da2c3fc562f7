"""Benchmark passages in documents, also with small edits.

Texts are compared by their letters and digits in lower case, so case, punctuation and line breaks make no
difference.  By the q-gram lemma, a passage with at most ``k`` edits still shares ``m - q + 1 - k * q``
of its ``m - q + 1`` q-grams with the text, on neighbouring diagonals.  Shared q-grams are counted by
band of diagonals, each band together with the next.  Regions that reach the bound are aligned exactly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tracksmith.llm.annotate import free_name, with_text_column
from tracksmith.llm.words import mix, text_chunks

Q = 12
EXACT_LETTERS = 30  # shorter passages match only as they are
BLOCK_LETTERS = 1 << 24  # passages sent to the executors at once; more are searched block by block
FILTER_BITS = 22

MATCHES = ArrayType(
    StructType([StructField(name, LongType()) for name in ("item_id", "edits", "first_letter", "end_letter")])
)

_KEPT = np.ones(256, bool)
_KEPT[:128] = [chr(i).isalnum() for i in range(128)]


def letters_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letter and digit bytes of a chunk of texts, and where each text's begin."""
    kept = _KEPT[data]
    return data[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


def q_grams(letters: np.ndarray) -> np.ndarray:
    """A hash of each run of ``Q`` (12) bytes."""
    n = len(letters) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    two = letters[:-1].astype(np.uint64) << np.uint64(8) | letters[1:]
    four = two[:-2] << np.uint64(16) | two[2:]
    return mix((four[:n] << np.uint64(32) | four[4 : 4 + n]) * np.uint64(0x9E3779B97F4A7C15) ^ mix(four[8 : 8 + n]))


def banded_edits(passage: np.ndarray, text: np.ndarray, budget: int) -> tuple[int, int]:
    """(edits, end) of the best alignment of all of ``passage`` with a part of ``text``.

    ``text`` begins at most ``2 * budget`` letters before that part, and only alignments in the band of
    that width are tried.  More than ``budget`` edits are reported as ``budget + 1``.
    """
    width = 4 * budget + 1
    place = np.arange(width)
    row = np.zeros(width, np.int64)
    padded = np.concatenate([text.astype(np.int64), np.full(len(passage) + width, -1)])
    for i, letter in enumerate(passage):
        # In place p, the row has the cost of matching the letters so far with text that ends at i + p.
        differs = row + (padded[i : i + width] != letter)
        skipped = np.append(row[1:], budget + 1) + 1
        row = np.minimum(differs, skipped)
        row = np.minimum.accumulate(row - place) + place
        if row.min() > budget:
            return budget + 1, 0
    best = int(row.argmin())
    return int(row[best]), len(passage) + best


class Passages:
    """Benchmark passages with an index of their q-grams."""

    def __init__(self, items: list[tuple[int, bytes]], edit_rate: float):
        self.ids = [item for item, _ in items]
        self.letters = [np.frombuffer(x, np.uint8) for _, x in items]
        sizes = np.array([len(x) for x in self.letters], np.int64)
        self.budget = np.minimum((edit_rate * sizes).astype(np.int64), (sizes - Q) // Q)
        self.budget[sizes < EXACT_LETTERS] = 0
        self.least = sizes - Q + 1 - self.budget * Q
        grams = [q_grams(x) for x in self.letters]
        counts = [len(x) for x in grams]
        hashes = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(items)), counts)[order]
        self.place = np.concatenate([*(np.arange(n) for n in counts), np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, letters: np.ndarray, first: np.ndarray) -> list[list[dict]]:
        """The matches of each text of a chunk."""
        out: list[list[dict]] = [[] for _ in range(len(first) - 1)]
        hashes = q_grams(letters)
        at = np.flatnonzero(self.filter[hashes >> np.uint64(64 - FILTER_BITS)])
        low = np.searchsorted(self.hashes, hashes[at], "left")
        n = np.searchsorted(self.hashes, hashes[at], "right") - low
        at, low, n = at[n > 0], low[n > 0], n[n > 0]
        if not len(at):
            return out
        entry = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
        at, item, place = np.repeat(at, n), self.item[entry], self.place[entry]
        text = np.searchsorted(first, at, "right") - 1
        inside = at + Q <= first[text + 1]
        at, item, place, text = at[inside], item[inside], place[inside], text[inside]
        band = (at - place + len(letters)) // (self.budget[item] + 1)
        keys, counts = np.unique(np.stack([text, item, band], 1), axis=0, return_counts=True)
        with_next = counts.copy()
        next_too = (keys[1:, :2] == keys[:-1, :2]).all(1) & (keys[1:, 2] == keys[:-1, 2] + 1)
        with_next[:-1] += np.where(next_too, counts[1:], 0)
        done: dict[tuple[int, int], int] = {}
        for text, item, band in keys[with_next >= self.least[keys[:, 1]]].tolist():
            budget, passage = int(self.budget[item]), self.letters[item]
            begin = band * (budget + 1) - len(letters)
            if begin < done.get((text, item), -len(letters)):
                continue
            start = max(int(first[text]), begin - budget)
            reach = min(int(first[text + 1]), start + len(passage) + 4 * budget + 1)
            edits, end = banded_edits(passage, letters[start:reach], budget)
            if edits <= budget:
                done[text, item] = start + end
                end += start - int(first[text])
                out[text].append(
                    {"item_id": self.ids[item], "edits": edits, "first_letter": max(0, end - len(passage)), "end_letter": end}
                )
        return out


def _search(passages) -> Callable:
    def start() -> Callable[[pa.Array], pa.Array]:
        known = Passages(*passages.value)

        def make(texts: pa.Array) -> pa.Array:
            found: list[list[dict]] = []
            for _, _, data, offsets in text_chunks(pc.utf8_lower(texts.fill_null(""))):
                found += known.find(*letters_of(data, offsets))
            return pa.array(found, pa.list_(pa.struct([(f.name, pa.int64()) for f in MATCHES.elementType.fields])))

        return make

    return start


def with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.06, text: str = "text", name: str = "benchmark_matches"
) -> DataFrame:
    """``docs`` with a column ``name``: every passage of ``benchmark`` (item_id, text) in a row's text.

    A passage matches where at most ``edit_rate`` of its letters are edited.  Each match has its item, its
    edits and the letters it covers, counted in letters and digits.  Passages under
    ``EXACT_LETTERS`` match without edits only, and those under ``Q`` (12) are not looked for, since they occur by
    chance.  ``edit_rate`` is at most 1 / ``Q``, beyond which q-grams prove nothing.  Equal passages all match.  NULL and empty texts, and an empty benchmark, give empty lists.
    The benchmark is read in blocks of bounded size, and the documents once for each block.
    """
    if not 0 <= edit_rate <= 1 / Q:
        raise ValueError(f"the edit rate must be from 0 to 1/{Q}")
    spark = docs.sparkSession
    letters = F.regexp_replace(F.lower("text"), r"[\x00-\x7F&&[^a-z0-9]]", "")
    items = benchmark.select(F.col("item_id").cast("long"), letters.alias("letters")).where(F.octet_length("letters") >= Q)
    total = items.agg(F.sum(F.octet_length("letters"))).first()[0] or 0
    blocks = int(total) // BLOCK_LETTERS + 1
    columns: list[str] = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("letters"), F.lit(blocks)) == k).collect()
        passages = [(row["item_id"], row["letters"].encode()) for row in block]
        sent = spark.sparkContext.broadcast((passages, edit_rate))
        columns.append(free_name(docs, f"matches_{k}"))
        docs = with_text_column(docs, text, columns[-1], MATCHES, _search(sent))
    return docs.withColumn(name, F.concat(*columns)).drop(*(c for c in columns if c != name))
