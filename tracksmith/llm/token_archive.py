"""Token ids of a corpus in compact files: canonical Huffman codes in independent blocks.

An archive is a Parquet table with a row per block, beside small tables with the code and with the number
of ids before each part.  A block holds whole documents.  Its payload is their ids as Huffman codes, and every ``LANE`` tokens a checkpoint
names the bit where decoding can start.  Blocks need nothing but the code to be read, so readers take
any of them in any order, and a lost task repeats its own blocks only.

Codes come from the counts of all ids and are at most 16 bits long, so decoding is a lookup in a table
of 65,536 entries.  All lanes of a block advance together, one NumPy step per token of a lane.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracksmith.llm.pieces import load_tokenizer
from tracksmith.llm.storage import stored

LANE = 128  # tokens between two checkpoints
BLOCK_BYTES = 1 << 18  # payload at which a block ends; a longer document has a block of its own
PART_ROWS = 1 << 16  # documents in one sorted part of a large archive
MAX_BITS = 16

_BLOCKS = (
    "part int, block int, before long, doc_ids array<long>, n_tokens array<long>, checkpoints array<long>, payload binary"
)


# The split pattern of byte-level vocabularies.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Bytes that such vocabularies write as the character of that number; the others follow from 256 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def packed_encoder(definition: str) -> Callable[[list[str]], list[bytes]]:
    """Encode texts as the tokenizers library does with the byte-level vocabulary ``definition`` (JSON).

    The ids of a text are little-endian 32-bit integers.  Where ids follow the order of merges, as in all
    vocabularies trained that way, the vocabulary also serves as ranks for the tiktoken library, which is
    several times faster.  Texts that hold the name of a special token go to the tokenizers library.
    """
    parsed, tokenizer = json.loads(definition), cache(lambda: load_tokenizer(definition))

    def by_library(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer().encode_batch_fast(texts, add_special_tokens=False)]

    special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
    vocabulary = {word: i for word, i in parsed["model"]["vocab"].items() if word not in special}
    merges = ("".join(m if isinstance(m, list) else m.split(" ")) for m in parsed["model"]["merges"])
    if any(a >= b for a, b in pairwise(vocabulary[word] for word in merges)):
        return by_library
    others = [b for b in range(256) if b not in _PRINTED]
    byte_of = {chr(b): b for b in _PRINTED} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(map(byte_of.__getitem__, word)): i for word, i in vocabulary.items()}
    fast = tiktoken.Encoding("vocabulary", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def run(texts: list[str]) -> list[bytes]:
        return [
            by_library([t])[0] if any(n in t for n in special) else fast.encode_to_numpy(t, disallowed_special=()).astype("<u4").tobytes()
            for t in texts
        ]

    return run


def byte_level_encoder(definition: str) -> Callable[[list[str]], list[list[int]]]:
    """``packed_encoder`` with the ids of a text as a list."""
    encode = packed_encoder(definition)
    return lambda texts: [np.frombuffer(ids, "<u4").tolist() for ids in encode(texts)]


def _encode_documents(definition, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = packed_encoder(definition.value), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                packed = [ids + end for ids in encode([t or "" for t in rows.column(1).to_pylist()])]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(packed, pa.binary())], ["doc_id", "ids"])

    return run


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(0, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            ids = b"".join(batch.column(0).slice(at, 500).to_pylist())
            counts = np.bincount(np.frombuffer(ids, "<u4"))
            if len(counts) > len(totals):
                totals = np.concatenate([totals, np.zeros(len(counts) - len(totals), np.int64)])
            totals[: len(counts)] += counts
    used = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(totals[used], pa.int64())], ["id", "n"])


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Lengths of the best prefix code for ``counts`` (all above 0) with no code over ``limit`` bits.

    Package-merge: pair the cheapest packages of each level into packages of the next; an id's length is
    the number of chosen packages that hold it.
    """
    n = len(counts)
    if n > 1 << limit:
        raise ValueError("too many ids for codes of this length")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.int64)[order]
    levels, weights = [], leaves
    for _ in range(limit - 1):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([leaves, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < n)
        weights = merged[rank]
    lengths, chosen = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        taken = int(is_leaf[:chosen].sum())
        lengths[:taken] += 1
        chosen = 2 * (chosen - taken)
    lengths[:chosen] += 1
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    order = np.argsort(lengths, kind="stable")
    steps = np.uint64(1) << (MAX_BITS - lengths[order]).astype(np.uint64)
    starts = np.concatenate([[0], np.cumsum(steps)[:-1]]).astype(np.int64)
    codes = np.empty(len(lengths), np.int64)
    codes[order] = starts >> (MAX_BITS - lengths[order])
    return codes


def pack_codes(codes: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Documents' codes as bits, each document from a whole byte on.

    Returns the bytes, each document's first byte, and the bit at which each code begins.
    """
    ends = np.concatenate([[0], np.cumsum(lengths)])
    bits = ends[first]
    size = (np.diff(bits) + 7) // 8
    begin = np.concatenate([[0], np.cumsum(size)])
    at = ends[:-1] + np.repeat(begin[:-1] * 8 - bits[:-1], np.diff(first))
    words = int(begin[-1]) // 4 + 2
    high = codes.astype(np.uint64) << (64 - (at & 31) - lengths).astype(np.uint64)
    packed = np.bincount(at >> 5, (high >> np.uint64(32)).astype(float), words)
    packed += np.bincount((at >> 5) + 1, (high & np.uint64(0xFFFFFFFF)).astype(float), words)
    return packed.astype(">u4").tobytes()[: int(begin[-1])], begin, at


def _compress_documents(code) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, lengths_of, bounds = code.value
        length, value = np.zeros((2, ids_of.max(initial=0) + 1), np.int64)
        length[ids_of], value[ids_of] = lengths_of, canonical_codes(lengths_of)
        for batch in batches:
            rows = batch.column(1)
            part = np.searchsorted(bounds, batch.column(0).fill_null(0).to_numpy(), "right")
            part[batch.column(0).is_null().to_numpy(zero_copy_only=False)] = -1
            for start in range(0, len(rows), 500):
                docs = [np.frombuffer(x, "<u4") for x in rows.slice(start, 500).to_pylist()]
                first = np.concatenate([[0], np.cumsum([len(x) for x in docs])])
                ids = np.concatenate(docs)
                payload, begin, at = pack_codes(value[ids], length[ids], first)
                lanes = [(at[a:b:LANE] - 8 * o).astype("<i8").tobytes() for a, b, o in zip(first, first[1:], begin, strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(part[start : start + 500], pa.int32()),
                        batch.column(0).slice(start, 500),
                        pa.array(np.diff(first), pa.int64()),
                        pa.array([zlib.crc32(x.tobytes()) for x in docs], pa.int64()),
                        pa.array(lanes, pa.binary()),
                        pa.array([payload[a:b] for a, b in zip(begin, begin[1:], strict=False)], pa.binary()),
                    ],
                    ["part", "doc_id", "n", "tie", "lanes", "payload"],
                )

    return run


def _gather_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put sorted documents together into blocks; ``before`` counts the ids of a part's earlier blocks."""
    part, block, before, held, size = None, 0, 0, [], 0

    def done() -> pa.RecordBatch:
        starts = np.concatenate([[0], np.cumsum([len(row["payload"]) for row in held])]) * 8
        lanes = np.concatenate([np.frombuffer(r["lanes"], "<i8") + s for r, s in zip(held, starts, strict=False)])
        return pa.RecordBatch.from_arrays(
            [
                pa.array([part], pa.int32()),
                pa.array([block], pa.int32()),
                pa.array([before], pa.int64()),
                pa.array([[row["doc_id"] for row in held]], pa.list_(pa.int64())),
                pa.array([[row["n"] for row in held]], pa.list_(pa.int64())),
                pa.array([lanes], pa.list_(pa.int64())),
                pa.array([b"".join(row["payload"] for row in held)], pa.binary()),
            ],
            ["part", "block", "before", "doc_ids", "n_tokens", "checkpoints", "payload"],
        )

    for batch in batches:
        for row in batch.to_pylist():
            if held and (row["part"] != part or size >= BLOCK_BYTES):
                yield done()
                same = row["part"] == part
                block, before = (block + 1, before + sum(x["n"] for x in held)) if same else (0, 0)
                held, size = [], 0
            part = row["part"]
            held.append(row)
            size += len(row["payload"])
    if held:
        yield done()


def decode_block(payload: bytes, checkpoints: np.ndarray, n_tokens: np.ndarray, table) -> np.ndarray:
    """All ids of a block.  ``table`` has the id and code length for every 16 bits that can come next."""
    id_of, length_of = table
    data = np.frombuffer(payload + bytes(4), np.uint8).astype(np.int64)
    lanes = (n_tokens + LANE - 1) // LANE
    left = np.full(len(checkpoints), LANE)
    left[np.cumsum(lanes) - 1] = n_tokens - (lanes - 1) * LANE
    out = np.zeros((len(checkpoints), LANE), np.uint32)
    order = np.argsort(-left, kind="stable")
    at, active = checkpoints[order].copy(), np.searchsorted(-left[order], -np.arange(LANE), "left")
    for k in range(LANE):
        pos = at[: active[k]]
        byte = pos >> 3
        near = data[byte] << 16 | data[byte + 1] << 8 | data[byte + 2]
        near = near >> (8 - (pos & 7)) & 0xFFFF
        out[order[: active[k]], k] = id_of[near]
        pos += length_of[near]
    return out[np.arange(LANE) < left[:, None]]


def decoding_table(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(lengths, kind="stable")
    spans = 1 << (MAX_BITS - lengths[order])
    id_of, length_of = np.zeros(1 << MAX_BITS, np.uint32), np.ones(1 << MAX_BITS, np.int64)
    id_of[: spans.sum()], length_of[: spans.sum()] = np.repeat(ids[order], spans), np.repeat(lengths[order], spans)
    return id_of, length_of


def write_token_archive(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Encode every whole text and write the ids, in ascending ``doc_id`` order, to ``path``.

    ``docs`` has doc_id and text; other columns are not read.  A NULL text is empty.  ``end_id`` follows
    each document's ids.  NULL ids come first.  Rows with equal ids are ordered by their own ids' checksum,
    so only identical rows can change places.  An empty table gives an archive without blocks.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    encoded = stored(
        spark,
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            _encode_documents(definition, end_id), "doc_id long, ids binary"
        ),
        "token_ids",
        "zstd",
    )
    counts = encoded.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = sorted((row["id"], row["n"]) for row in counts.collect())  # at most the vocabulary
    ids = np.array([x[0] for x in counts], np.int64)
    lengths = code_lengths(np.array([x[1] for x in counts], np.int64))
    code = spark.createDataFrame([(int(i), int(n)) for i, n in zip(ids, lengths, strict=True)], "id long, bits long")
    code.coalesce(1).write.parquet(f"{path}/code")

    rows = encoded.count()
    parts = max(2 * spark.sparkContext.defaultParallelism, rows // PART_ROWS)
    drawn = encoded.select("doc_id").where("doc_id IS NOT NULL").sample(min(1.0, 40 * parts / max(rows, 1)), 7)
    drawn = np.sort(np.array([row["doc_id"] for row in drawn.collect()], np.int64))  # about 40 ids for each part
    bounds = drawn[np.linspace(0, len(drawn), parts + 1).astype(int)[1:-1]] if len(drawn) else drawn
    (
        encoded.mapInArrow(
            _compress_documents(spark.sparkContext.broadcast((ids, lengths, bounds))),
            "part int, doc_id long, n long, tie long, lanes binary, payload binary",
        )
        .repartition("part")
        .sortWithinPartitions("part", "doc_id", "tie", "n")
        .mapInArrow(_gather_blocks, _BLOCKS)
        .write.parquet(f"{path}/blocks")
    )
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks").select("part", F.explode("n_tokens").alias("n"))
    parts = blocks.groupBy("part").agg(F.sum("n").alias("n"))  # a row per part; parts are far fewer than documents
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    parts.coalesce(1).write.parquet(f"{path}/parts")


def _decode_documents(code) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(*code.value)
        for batch in batches:
            for row in batch.to_pylist():
                n = np.array(row["n_tokens"], np.int64)
                ids = decode_block(row["payload"], np.array(row["checkpoints"], np.int64), n, table)
                ends = np.cumsum(n)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(n), pa.int32()),
                        pa.array(row["before"] + ends - n, pa.int64()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(ends - n, ends, strict=True)], pa.binary()),
                    ],
                    ["part", "before", "doc_id", "ids"],
                )

    return run


def read_token_archive(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document: ``ids`` as little-endian 32-bit integers, its end id included;
    ``start`` is the number of ids before it in the archive."""
    code = spark.read.parquet(f"{path}/code").collect()  # at most the vocabulary
    ids = np.array([row["id"] for row in code], np.int64)
    order = np.argsort(ids)
    code = spark.sparkContext.broadcast((ids[order], np.array([row["bits"] for row in code], np.int64)[order]))
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    docs = blocks.mapInArrow(_decode_documents(code), "part int, before long, doc_id long, ids binary")
    parts = spark.read.schema("part int, part_start long").parquet(f"{path}/parts")
    return docs.join(parts, "part").select("doc_id", (F.col("part_start") + F.col("before")).alias("start"), "ids")
