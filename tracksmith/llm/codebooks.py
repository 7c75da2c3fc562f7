"""Compress vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by Lloyd's algorithm with resident members.  Every distinct part lives with the
owner of its entry, a partition of (position, entry, salt).  Owners sum their members for the next entries.
After each assignment the members that keep their entry stay where they are, and only those that change it
go through the next shuffle.  Salts spread an entry with many members over many owners.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.storage import stored
from tracksmith.llm.vectors import capped_sum, usable, whole_numbers
from tracksmith.session import fresh_dir

ENTRIES, PARTS, ROUNDS = 64, 16, 2
SALTS = 32  # owners of one entry at least
OWNED = 1_000_000  # distinct parts that one owner holds at most, on average
BLOCK = 4096  # parts compared with all entries at once

MEMBER = "position int, entry int, part array<int>, n long"


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry (the lower number of equally near ones) and its squared distance."""
    index, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for at in range(0, len(parts), BLOCK):
        block = slice(at, at + BLOCK)
        squares = np.zeros((len(parts[block]), len(entries)), np.int64)
        for i in range(parts.shape[1]):
            squares += (parts[block, i, None] - entries[None, :, i]) ** 2
        index[block] = squares.argmin(1)
        distance[block] = squares.min(1)
    return index, distance


def _members(position: int, entry: np.ndarray, parts: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1]
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(parts.ravel().astype(np.int32)))
    columns = [pa.array(np.full(len(parts), position, np.int32)), pa.array(entry.astype(np.int32)), lists, pa.array(n)]
    return pa.RecordBatch.from_arrays(columns, ["position", "entry", "part", "n"])


def _first_members(codebooks: np.ndarray) -> Callable:
    """Each batch's distinct parts with their first entries; copies of a vector collapse here."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions, _, width = codebooks.shape
        for batch in batches:
            vectors = whole_numbers(batch.column(0), positions * width)
            for position in range(positions):
                parts = vectors[:, position * width : (position + 1) * width]
                parts, n = np.unique(parts, axis=0, return_counts=True)
                yield _members(position, nearest(parts, codebooks[position])[0], parts, n)

    return run


def _reassigned(codebooks: np.ndarray) -> Callable:
    """Members with their next entry, and whether it is another one than before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, entry = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            parts = batch.column(2).flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
            following = np.zeros(batch.num_rows, np.int32)
            for p in np.unique(position):
                own = position == p
                following[own] = nearest(parts[own], codebooks[p])[0]
            columns = [batch.column(0), pa.array(following), batch.column(2), batch.column(3), pa.array(following != entry)]
            yield pa.RecordBatch.from_arrays(columns, ["position", "entry", "part", "n", "moved"])

    return run


def _at_owners(members: DataFrame, salts: int) -> DataFrame:
    return members.repartition("position", "entry", F.pmod(F.xxhash64("part"), F.lit(salts)))


def _updated(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Entries replaced by the floored mean of their members; entries without members stay."""
    width = codebooks.shape[2]
    sums = [F.sum(F.col("n") * F.get("part", F.lit(i))).alias(f"sum_{i}") for i in range(width)]
    codebooks = codebooks.copy()
    for position, entry, n, *totals in members.groupBy("position", "entry").agg(F.sum("n"), *sums).collect():
        codebooks[position, entry] = [total // n for total in totals]
    return codebooks


def common_length(vectors: DataFrame, vector: str, parts: int) -> int:
    """The length of most usable vectors among those that ``parts`` divides, the longer of equally common ones; 0 without any."""
    lengths = vectors.where(usable(vector)).groupBy(F.size(vector).alias("length")).count()
    found = lengths.where((F.col("length") > 0) & (F.col("length") % parts == 0)).orderBy(F.desc("count"), F.desc("length")).first()
    return found["length"] if found else 0


def learn_codebooks(
    spark: SparkSession, vectors: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks as whole numbers, by position, entry and component.

    They start as the parts of the usable vectors with the smallest keys; with fewer vectors than
    ``entries`` they have fewer entries.
    """
    length = common_length(vectors, vector, parts)
    if not length:
        return np.zeros((parts, 0, 0), np.int64)
    kept = vectors.where(usable(vector) & (F.size(vector) == length))
    first = kept.where(F.col(key).isNotNull()).orderBy(key, vector).limit(entries).select(vector).collect()
    codebooks = whole_numbers([row[0] for row in first], length).reshape(-1, parts, length // parts).transpose(1, 0, 2)
    if not first:
        return codebooks
    salts = max(SALTS, kept.count() // OWNED)
    arrived = _at_owners(kept.select(vector).mapInArrow(_first_members(codebooks), MEMBER), salts)
    members = stored(spark, arrived, "codebook_members", "zstd")
    for remaining in reversed(range(rounds)):
        codebooks = _updated(members, codebooks)
        if remaining:
            path = fresh_dir(spark, "codebook_members")
            reassigned = members.mapInArrow(_reassigned(codebooks), f"{MEMBER}, moved boolean")
            reassigned.write.partitionBy("moved").parquet(path, compression="zstd")
            after = spark.read.schema(f"{MEMBER}, moved boolean").parquet(path)
            members = after.where(~F.col("moved")).unionByName(_at_owners(after.where("moved"), salts))
    return codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def _encoded(codebooks: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions, _, width = codebooks.shape
        for batch in batches:
            vectors = whole_numbers(batch.column(2), positions * width)
            code, error = np.zeros((len(vectors), positions), np.uint8), np.zeros(len(vectors), np.int64)
            for p in range(positions):
                code[:, p], distance = nearest(vectors[:, p * width : (p + 1) * width], codebooks[p])
                error += distance
            columns = [batch.column(0), batch.column(1), pa.array([row.tobytes() for row in code], pa.binary()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "label", "code", "error"])

    return run


def compress_vectors(vectors: DataFrame, codebooks: np.ndarray, key: str, vector: str, label: str) -> DataFrame:
    """(key, label, code, error) of every vector of the codebooks' length: a byte per part and the squared error.

    NULL vectors, vectors with NULL or non-finite components and those of another length have no row.
    """
    if not codebooks.size:
        kept = vectors.where("false").select(key, label, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return kept.toDF("key", "label", "code", "error")
    length = codebooks.shape[0] * codebooks.shape[2]
    kept = vectors.where(usable(vector) & (F.size(vector) == length)).select(F.col(key).alias("key"), F.col(label).alias("label"), vector)
    kinds = {field.name: field.dataType.simpleString() for field in kept.schema}
    return kept.mapInArrow(_encoded(codebooks), f"key {kinds['key']}, label {kinds['label']}, code binary, error long")


def vector_codes(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Every usable vector's code, with the squared errors of the vector and of all vectors of its label.

    Components are rounded down to 1/256 and held within +-262,144.  Left out are NULL vectors, vectors with
    NULL or non-finite components, and those of another length than most (of lengths that divide into
    parts).  Repeated rows count as often as they occur, and vectors without a label are one label.  Equally
    near entries give the lower number.  Sums beyond a long are reported as the largest long.
    """
    spark = vectors.sparkSession
    codebooks = learn_codebooks(spark, vectors, key, vector)
    coded = stored(spark, compress_vectors(vectors, codebooks, key, vector, label), "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(capped_sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("key").alias(key),
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"),
    )
