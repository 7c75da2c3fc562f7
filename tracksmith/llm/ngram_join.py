"""Documents that share most of their word n-grams, and the groups they form.

The join is a sparse matrix product.  Rows of the incidence matrix are the
distinct n-gram sets, columns are n-grams, and the product of the matrix with
its transpose holds the size of every intersection.  The columns are dealt
into blocks, and only entries that can decide a pair are multiplied:

* Equal sets are one row, whatever the number of copies.
* Two sets at or above the threshold share one of their first
  ``n - ceil(t * n) + 1`` n-grams in any fixed order of n-grams.  The order is
  rarest first, by counts over the whole corpus, so common lines and passages
  rarely meet.
* Pairs whose sizes rule out the threshold are dropped, and so are pairs whose
  parity bitmaps differ in more bits than the largest allowed difference.

What is left is intersected exactly.  An n-gram shared by many sets first links
each of them to one of their number.  Only sets that are still in different
groups are then compared with each other, so large groups of near copies do
not expand into all their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.storage import stored
from tracksmith.llm.words import mix, shingle_hashes, split_words, text_chunks
from tracksmith.operators.components import connected_components

BLOCK_ENTRIES = 500_000  # matrix entries in one block of columns
BUFFER_ENTRIES = 2_000_000  # entries a task holds before it deals them out
COUNT_SLICE = 1 << 14  # n-gram counters in one row of the count table
TILE = 4096  # sets compared with each other in one group

_NAME_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _percent(threshold: float) -> int:
    percent = round(threshold * 100)
    if not 0 < percent <= 100 or abs(percent - threshold * 100) > 1e-9:
        raise ValueError("threshold must be a whole number of hundredths above 0 and at most 1")
    return percent


def text_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text, in order."""
    for start, end, data, offsets in text_chunks(texts):
        hashes, first = shingle_hashes(split_words(data, offsets), size)
        for i in range(end - start):
            own = np.sort(hashes[first[i] : first[i + 1]])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def set_id(own: np.ndarray) -> int:
    """A 64-bit name of a set; sets with equal members have equal names."""
    names = np.array([own.sum(), np.bitwise_xor.reduce(mix(own)), len(own)], np.uint64)
    return int(mix(names * _NAME_FACTORS).sum(keepdims=True).view(np.int64)[0])


def parity_bitmap(own: np.ndarray) -> bytes:
    """For each of at least twice as many buckets as members, whether it holds an odd number of them.

    Two bitmaps differ in at most as many bits as their sets have members that are not shared.
    """
    width = max(64, 1 << int(2 * len(own) - 1).bit_length())
    odd = np.bincount((own >> np.uint64(20)).astype(np.int64) & (width - 1), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _describe_sets(size: int, buckets: int) -> Callable:
    """Per row its set's name, size and bitmap; at a task's end, its n-gram counts in slices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        rows = 0
        for batch in batches:
            sets = list(text_sets(batch.column(1), size))
            places = [(own & np.uint64(buckets - 1)).astype(np.int64) for own in sets]
            counts += np.bincount(np.concatenate(places), minlength=buckets) if places else 0
            rows += len(sets)
            none = [None] * len(sets)
            yield _sets_batch(
                batch.column(0),
                [len(own) for own in sets],
                [set_id(own) if len(own) else None for own in sets],
                [parity_bitmap(own) if len(own) else None for own in sets],
                none,
                none,
            )
        if rows:
            slices = counts.reshape(-1, COUNT_SLICE)
            none = [None] * len(slices)
            yield _sets_batch(
                none, none, none, none, list(range(len(slices))), [row.astype("<i8").tobytes() for row in slices]
            )

    return run


def _sets_batch(ids, sizes, names, bitmaps, slices, counts) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            ids if isinstance(ids, pa.Array) else pa.array(ids, pa.int64()),
            pa.array(sizes, pa.int64()),
            pa.array(names, pa.int64()),
            pa.array(bitmaps, pa.binary()),
            pa.array(slices, pa.int32()),
            pa.array(counts, pa.binary()),
        ],
        ["doc_id", "n_shingles", "set_id", "bitmap", "slice", "counts"],
    )


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            counts = np.frombuffer(counts, "<i8")
            totals[k] = totals[k] + counts if k in totals else counts
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(totals), pa.int32()), pa.array([x.tobytes() for x in totals.values()], pa.binary())],
        ["slice", "counts"],
    )


def _deciding_entries(size: int, percent: int, blocks: int, counts) -> Callable:
    """The rarest n-grams of each distinct set, packed by block of columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = counts.value
        bucket = np.uint64(len(common) - 1)
        done: set[int] = set()
        held: list[tuple[np.ndarray, int, int]] = []
        n = 0
        for batch in batches:
            for own in text_sets(batch.column(0), size):
                if not len(own) or (name := set_id(own)) in done:
                    continue
                done.add(name)
                keep = len(own) - (percent * len(own) + 99) // 100 + 1
                order = np.lexsort((own, common[(own & bucket).astype(np.int64)]))[:keep]
                held.append((own[order], name, len(own)))
                n += keep
                if n >= BUFFER_ENTRIES:
                    yield _dealt(held, blocks)
                    held, n = [], 0
        if held:
            yield _dealt(held, blocks)

    return run


def _dealt(held: list[tuple[np.ndarray, int, int]], blocks: int) -> pa.RecordBatch:
    lengths = [len(x[0]) for x in held]
    hashes = np.concatenate([x[0] for x in held])
    names = np.repeat(np.array([x[1] for x in held], np.int64), lengths)
    sizes = np.repeat(np.array([x[2] for x in held], np.uint32), lengths)
    block = ((hashes >> np.uint64(40)) * np.uint64(blocks) >> np.uint64(24)).astype(np.int32)
    order = np.argsort(block, kind="stable")
    block, low = block[order], hashes[order].astype(np.uint32)
    names, sizes = names[order], sizes[order]
    cuts = np.concatenate([[0], np.flatnonzero(block[1:] != block[:-1]) + 1, [len(block)]])
    spans = list(zip(cuts[:-1], cuts[1:], strict=True))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(block[cuts[:-1]], pa.int32()),
            pa.array([low[a:b].tobytes() for a, b in spans], pa.binary()),
            pa.array([names[a:b].tobytes() for a, b in spans], pa.binary()),
            pa.array([sizes[a:b].tobytes() for a, b in spans], pa.binary()),
        ],
        ["block", "ngrams", "names", "sizes"],
    )


def _multiply(percent: int) -> Callable:
    """In each block, link the sets that share an n-gram.

    Yields candidate pairs (``run`` NULL), and for n-grams of three sets or more also their members.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[list[np.ndarray]] = [[], [], []]
        for batch in batches:
            for block, low, names, sizes in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                parts[0].append(np.frombuffer(low, np.uint32).astype(np.uint64) | np.uint64(block << 32))
                parts[1].append(np.frombuffer(names, np.int64))
                parts[2].append(np.frombuffer(sizes, np.uint32))
        if not parts[0]:
            return
        ngrams, names, sizes = (np.concatenate(p) for p in parts)
        parts.clear()
        order = np.lexsort((names, ngrams))
        ngrams, names, sizes = ngrams[order], names[order], sizes[order].astype(np.int64)
        fresh = np.concatenate([[True], (ngrams[1:] != ngrams[:-1]) | (names[1:] != names[:-1])])
        ngrams, names, sizes = ngrams[fresh], names[fresh], sizes[fresh]
        starts = np.flatnonzero(np.concatenate([[True], ngrams[1:] != ngrams[:-1]]))
        counts = np.diff(starts, append=len(ngrams))
        starts, counts = starts[counts > 1], counts[counts > 1]
        if not len(starts):
            return
        at = np.arange(counts.sum()) + np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
        centre = starts + (mix(ngrams[starts]) % counts.astype(np.uint64)).astype(np.int64)
        centre = np.repeat(centre, counts)
        low, high = np.minimum(sizes[at], sizes[centre]), np.maximum(sizes[at], sizes[centre])
        keep = (at != centre) & (100 * low >= percent * high)
        a, b = names[at[keep]], names[centre[keep]]
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0)
        many = np.repeat(counts > 2, counts)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([np.zeros(len(pairs), np.int64), ngrams[at[many]].view(np.int64)]),
                         mask=np.arange(len(pairs) + many.sum()) < len(pairs)),
                pa.array(np.concatenate([pairs[:, 0], names[at[many]]])),
                pa.array(np.concatenate([pairs[:, 1], np.zeros(many.sum(), np.int64)])),
            ],
            ["run", "a", "b"],
        )

    return run


def _folded(bitmap: np.ndarray, words: int) -> np.ndarray:
    while bitmap.shape[-1] > words:
        half = bitmap.shape[-1] // 2
        bitmap = bitmap[..., :half] ^ bitmap[..., half:]
    return bitmap


def _may_reach(percent: int, x: np.ndarray, n: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which of ``others`` (bitmaps of one width) can be at the threshold with a set of ``n`` members."""
    words = min(len(x), others.shape[1])
    apart = np.bitwise_count(_folded(x, words) ^ _folded(others, words)).sum(1, dtype=np.int64)
    fits = 100 * np.minimum(sizes, n) >= percent * np.maximum(sizes, n)
    return fits & ((100 + percent) * apart <= (100 - percent) * (sizes + n))


def _near_bitmaps(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_a, n_b = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 4))
            keep = [
                bool(_may_reach(percent, np.frombuffer(x, np.uint64), n, np.frombuffer(y, np.uint64)[None], m)[0])
                for x, y, n, m in zip(batch.column(3).to_pylist(), batch.column(5).to_pylist(), n_a, n_b[:, None], strict=True)
            ]
            yield batch.filter(pa.array(keep, pa.bool_())).select([0, 1])

    return run


def _apart_in_tile(percent: int) -> Callable:
    """Pairs of a probe and a member of one tile that are in different groups and may be at the threshold.

    A pair that meets in several n-grams is reported by the first of those only.
    """

    def run(table: pa.Table) -> pa.Table:
        column = {k: table.column(k).to_numpy() for k in ("probe", "set_id", "component", "n_shingles")}
        bitmaps = [np.frombuffer(x, np.uint64) for x in table.column("bitmap").to_pylist()]
        runs, this = table.column("runs"), table.column("run")[0].as_py()
        widths = np.array([len(x) for x in bitmaps])
        probes, members = np.flatnonzero(column["probe"]), np.flatnonzero(~column["probe"])
        found: list[np.ndarray] = []
        for width in np.unique(widths[members]):
            own = members[widths[members] == width]
            wall = np.stack([bitmaps[i] for i in own])
            sizes = column["n_shingles"][own]
            for i in probes:
                n = column["n_shingles"][i]
                if 100 * sizes.max() < percent * n or 100 * n < percent * sizes.min():
                    continue
                near = _may_reach(percent, bitmaps[i], n, wall, sizes)
                near &= column["component"][own] != column["component"][i]
                if not near.any():
                    continue
                before = {r for r in runs[int(i)].as_py() if r < this}
                ids = column["set_id"][[j for j in own[near] if before.isdisjoint(runs[int(j)].as_py())]]
                x = np.full(len(ids), column["set_id"][i])
                found.append(np.stack([np.minimum(x, ids), np.maximum(x, ids)], 1))
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)
        return pa.table({"a": pa.array(pairs[:, 0], pa.int64()), "b": pa.array(pairs[:, 1], pa.int64())})

    return run


def _named_sets(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x for x in text_sets(batch.column(0), size) if len(x)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_id(x) for x in sets], pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())],
                ["set_id", "members"],
            )

    return run


def _intersections(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.filter(pa.array(keep, pa.bool_())).select([0, 1])

    return run


def _linked(
    spark: SparkSession, docs: DataFrame, sets: DataFrame, pairs: DataFrame, size: int, percent: int
) -> DataFrame:
    """The candidate pairs that are at the threshold, by intersecting their whole sets."""
    pairs = stored(spark, pairs, "ngram_pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    owners = sets.join(wanted, "set_id").select(F.col("first_doc").alias("owner"))
    whole = (
        docs.join(owners, F.col("doc_id").eqNullSafe(F.col("owner")), "left_semi")
        .select("text")
        .mapInArrow(_named_sets(size), "set_id long, members binary")
        .dropDuplicates(["set_id"])
    )
    whole = stored(spark, whole, "ngram_members")
    return (
        pairs.join(whole.select(F.col("set_id").alias("a"), F.col("members").alias("members_a")), "a")
        .join(whole.select(F.col("set_id").alias("b"), F.col("members").alias("members_b")), "b")
        .select("a", "b", "members_a", "members_b")
        .mapInArrow(_intersections(percent), "a long, b long")
    )


def ngram_jaccard_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, threshold: float = 0.75
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row: groups of documents linked by shared word n-grams.

    A document's set is its distinct runs of ``size`` words.  A text with fewer words has one member, its
    whole sequence.  A NULL, empty or blank text has none and is linked with nothing.  Two documents are
    linked when their sets' Jaccard similarity is at least ``threshold`` (whole hundredths).
    ``component_id`` is the smallest id reachable through links, the document's own included.  Repeated
    rows stay repeated.  Rows with a NULL id take part; they get the smallest id of their group, or NULL
    when it has none.  Other columns are not read.  Members are compared by 64-bit hashes.
    """
    spark, percent = docs.sparkSession, _percent(threshold)
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    buckets = 1 << min(22, max(16, int(docs.count()).bit_length()))
    described = stored(
        spark,
        docs.mapInArrow(
            _describe_sets(size, buckets),
            "doc_id long, n_shingles long, set_id long, bitmap binary, slice int, counts binary",
        ),
        "ngram_sets",
    )
    rows = described.where("n_shingles IS NOT NULL").select("doc_id", "n_shingles", "set_id")
    sets = stored(
        spark,
        described.where("set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_doc"), F.min("n_shingles").alias("n_shingles"), F.min("bitmap").alias("bitmap")),
        "ngram_distinct_sets",
    )

    counted = described.where("slice IS NOT NULL").select("slice", "counts")
    counted = counted.mapInArrow(_sum_slices, counted.schema).repartition(16, "slice").mapInArrow(_sum_slices, counted.schema)
    total = np.zeros(buckets, np.int64)
    for row in counted.collect():  # a table of fixed size, at most 4 million counters
        total[row["slice"] * COUNT_SLICE : (row["slice"] + 1) * COUNT_SLICE] = np.frombuffer(row["counts"], "<i8")
    total = spark.sparkContext.broadcast(np.minimum(total, 2**31 - 1).astype(np.int32))

    entries = sets.agg(F.sum(F.col("n_shingles") * (100 - percent) / 100 + 1)).first()[0] or 0
    blocks = max(spark.sparkContext.defaultParallelism, int(entries) // BLOCK_ENTRIES + 1)
    product = (
        docs.select("text")
        .mapInArrow(
            _deciding_entries(size, percent, blocks, total), "block int, ngrams binary, names binary, sizes binary"
        )
        .repartition(blocks, "block")
        .mapInArrow(_multiply(percent), "run long, a long, b long")
    )
    product = stored(spark, product, "ngram_product")

    def side(name: str) -> DataFrame:
        return sets.select(
            F.col("set_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("bitmap").alias(f"bitmap_{name}")
        )

    pairs = (
        product.where("run IS NULL").select("a", "b").distinct().join(side("a"), "a").join(side("b"), "b")
        .select("a", "b", "n_a", "bitmap_a", "n_b", "bitmap_b")
        .mapInArrow(_near_bitmaps(percent), "a long, b long")
    )
    links = stored(spark, _linked(spark, docs, sets, pairs, size, percent), "ngram_links")
    groups = connected_components(spark, links, "a", "b")

    grouped = sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    grouped = stored(spark, grouped, "ngram_grouped_sets")
    rest = _linked(spark, docs, sets, _still_apart(spark, product, grouped, percent), size, percent)
    groups = connected_components(spark, links.union(rest), "a", "b")

    members = sets.select("set_id", "first_doc").join(groups.withColumnRenamed("node", "set_id"), "set_id")
    least = members.groupBy("component").agg(F.min("first_doc").alias("least"))
    named = members.join(least, "component").select("set_id", "least")
    owners = sets.select("set_id", "first_doc").join(named, "set_id", "left")
    return rows.join(
        owners.select("set_id", F.coalesce("least", "first_doc").alias("component_id")), "set_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def _still_apart(spark: SparkSession, product: DataFrame, grouped: DataFrame, percent: int) -> DataFrame:
    """Pairs sharing an n-gram of three sets or more, in different groups, that may be at the threshold.

    Members outside an n-gram's largest group are compared with all its members, in tiles of bounded size.
    The n-grams of a common passage have the same members, so of n-grams with equal members one is enough.
    """
    members = product.where("run IS NOT NULL").select("run", F.col("a").alias("set_id"))
    members = members.join(grouped.select("set_id", "component"), "set_id")
    names = [F.bit_xor(F.xxhash64("set_id", F.lit(seed))).alias(f"name_{seed}") for seed in range(2)]
    per_group = members.groupBy("run", "component").agg(F.count("*").alias("count"), *names)
    runs = (
        per_group.groupBy("run")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.max("count").alias("most"),
            F.sum("count").alias("members"),
            F.bit_xor("name_0").alias("name_0"),
            F.bit_xor("name_1").alias("name_1"),
        )
        .where("members > most")
        .groupBy("members", "name_0", "name_1")
        .agg(F.min(F.struct("run", "largest", "most")).alias("one"))
        .select("members", "one.*")
        .select(
            "run",
            "largest",
            F.ceil(F.col("members") / TILE).cast("int").alias("columns"),
            F.ceil((F.col("members") - F.col("most")) / TILE).cast("int").alias("rows"),
        )
    )
    members = stored(spark, members.join(runs, "run"), "ngram_apart")
    described = (
        members.groupBy("set_id")
        .agg(F.collect_set("run").alias("runs"))  # at most as many as the set has deciding n-grams
        .join(grouped.select("set_id", "n_shingles", "bitmap"), "set_id")
    )
    spread = F.xxhash64("set_id")

    def tiles(probe: bool) -> DataFrame:
        own, other = ("rows", "columns") if probe else ("columns", "rows")
        return (members.where("component <> largest") if probe else members).select(
            "run",
            F.pmod(spread, F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
            "set_id",
            "component",
            F.lit(probe).alias("probe"),
        )

    return (
        tiles(True)
        .unionByName(tiles(False))
        .join(described, "set_id")
        .groupBy("run", "rows", "columns")
        .applyInArrow(_apart_in_tile(percent), "a long, b long")
        .distinct()
    )
