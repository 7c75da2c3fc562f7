"""Passages that recur in other documents, exactly or nearly.

A text is a sequence of 5-word shingles, and a hash function gives every stretch of it a signature: its least
shingle.  Stretches with one signature form compact windows, which the Cartesian tree of the hashes names, so
a text has only about 2 windows in the length of the shortest passage.  Documents with equal signatures meet,
and where the windows of several hash functions overlap enough to hold a common passage, two documents are
candidates.  Very common shingles come last in the order of every function, so they seldom are a signature.

Candidates are compared as whole texts.  Each document is compared with the next one that has the signature
first.  Where that confirms no passage around it, further documents follow, ever more at a time, until one
confirms it or all have been tried.  So a passage of very many documents does not expand into pairs, and
none is lost because the first candidate was only a looser version.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksmith.llm.storage import stored
from tracksmith.llm.words import mix, split_words, text_chunks

SHINGLE = 5
BLOCK_LETTERS = 3_000_000  # letters of text whose windows one task looks up
BUFFER = 200_000  # rows that a task holds or hands on at once
FUNCTIONS = 8  # hash functions; two have to agree on a passage, and all do on exact repeats
CHUNK_WORDS = 200_000  # words whose windows are found at once; a longer text is a chunk of its own
COMMON_BITS, COMMON_SLICES = 22, 64  # shingles are counted by so many bits of their hash, in so many parts of the table
COMMON_COUNT = 96  # common: more often than this above the mean of the table
GROWTH = 8  # how much further each turn goes through the documents of a shingle

_FACTORS = np.random.Generator(np.random.PCG64(46)).integers(1, 2**63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MEMBER = "key long, doc long, place int, back int, ahead int, turn int, docs int, lead boolean, other long"


def compact_windows(shingles: np.ndarray, first: np.ndarray, last: np.ndarray, length: int, function: int) -> tuple:
    """(key, least place, start, end) of the compact windows of one hash function, for stretches of ``length`` or more.

    All stretches that begin in start..place and end in place..end have their least shingle at that place.  The
    places are the nodes of the text's Cartesian tree, and a window is what lies below a node.  Only nodes with
    ``length`` shingles or more below them are kept, about 2 in ``length`` of all.  ``last`` has the bit 62 set for
    shingles that come after all others.
    """
    n = len(shingles)
    if n < length:
        return (np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64))
    keys = shingles * _FACTORS[function]  # shingles are hashes already; every factor puts them in another order
    # The value is the bit for common shingles, the hash, then the place: no two are equal.
    value = (keys >> np.uint64(33) << np.uint64(31)).view(np.int64) | last | np.arange(n)
    least, span = value, 1
    while span * 2 <= length:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if span < length:
        least = np.minimum(least[: len(least) - (length - span)], least[length - span :])
    whole = np.ones(len(least), bool)
    for edge in first[1:-1]:
        whole[max(0, edge - length + 1) : edge] = False
    least = least[whole] & 0x7FFFFFFF
    place = least[np.concatenate([[True], least[1:] != least[:-1]])] if len(least) else least
    own, text = value[place], np.searchsorted(first, place, "right") - 1
    # The nearest smaller value on either side is a kept node too, since what lies below it is longer.
    # Number -1 stands for the edge of a text, which is smaller than all nodes.
    values, bounds = np.append(own, np.iinfo(np.int64).min), []
    for step, edge in ((-1, first[text] - 1), (1, first[text + 1])):
        near = np.arange(len(place)) + step
        near[np.append(text, -1)[np.minimum(near, len(place))] != text] = -1
        left = np.flatnonzero(values[near] > own)
        while len(left):
            near[left] = near[near[left]]  # all between a node and its bound so far are greater than it
            left = left[values[near[left]] > own[left]]
        bounds.append(np.where(near >= 0, place[near], edge))
    return keys[place], place, bounds[0] + 1, bounds[1]


def _deal(common, length: int, blocks: int) -> Callable:
    """The compact windows of every text, packed by block of signatures."""

    def dealt(held: list[tuple]) -> pa.RecordBatch:
        keys, docs, places, reaches = (np.concatenate(x) for x in zip(*held, strict=True))
        block = ((keys >> np.uint64(40)) * np.uint64(blocks) >> np.uint64(24)).astype(np.int32)
        order = np.argsort(block, kind="stable")
        block = block[order]
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1, [len(block)]])
        packed = [
            pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())
            for x in (keys[order].astype(np.uint32), docs[order], places[order], reaches[order])
        ]
        return pa.RecordBatch.from_arrays([pa.array(block[cuts[:-1]], pa.int32()), *packed], ["block", "keys", "docs", "places", "reaches"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(np.frombuffer(common.value, np.uint8))
        held, n = [], 0
        for batch in batches:
            for docs, shingles, first in _shingle_chunks(batch):
                last = table[shingles >> np.uint64(64 - COMMON_BITS)].astype(np.int64) << 62
                for function in range(FUNCTIONS):
                    keys, places, starts, ends = compact_windows(shingles, first, last, length, function)
                    if len(keys):
                        text = np.searchsorted(first, places, "right") - 1
                        # How far a window reaches matters only up to the length of the shortest passage.
                        reaches = np.minimum(np.stack([places - starts, ends - 1 - places], 1), length).astype(np.uint16)
                        held.append((keys, docs[text], (places - first[text]).astype(np.int32), reaches))
                        n += len(keys)
                if n >= BUFFER:
                    yield dealt(held)
                    held, n = [], 0
        if held:
            yield dealt(held)

    return run


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of each signature that several documents have, with the document's turn and the next document."""
    held: list[list[np.ndarray]] = [[], [], [], []]
    for batch in batches:
        for block, keys, *rest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            held[0].append(np.frombuffer(keys, np.uint32).astype(np.int64) | block << 32)
            for rows, column, kind in zip(held[1:], rest, (np.int64, np.int32, np.uint16), strict=True):
                rows.append(np.frombuffer(column, kind))
    if not held[0]:
        return
    key, doc, place, reach = map(np.concatenate, held)
    reach = reach.reshape(-1, 2)
    del held
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    order = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
    order = order[np.lexsort((place[order], doc[order], key[order]))]
    key, doc, place, reach = key[order], doc[order], place[order], reach[order]
    if not len(key):
        return
    new_key = np.concatenate([[True], key[1:] != key[:-1]])
    lead = new_key | np.concatenate([[True], doc[1:] != doc[:-1]])
    entry, group = np.cumsum(lead) - 1, np.cumsum(new_key) - 1
    starts = entry[new_key]  # each key's first among the documents of all keys
    docs = np.diff(starts, append=entry[-1] + 1)
    turn = entry - starts[group]
    other = doc[lead][starts[group] + (turn + 1) % docs[group]]
    keep = docs[group] > 1
    numbers = (*reach.T, turn, docs[group])
    columns = (key, doc, place, *(x.astype(np.int32) for x in numbers), lead, other)
    names = [c.split()[0] for c in _MEMBER.split(", ")]
    whole = pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in columns], names)
    for at in range(0, len(whole), BUFFER):
        yield whole.slice(at, BUFFER)


def _agreeing(length: int) -> Callable:
    """Pairs of documents for which windows of two signatures can hold one passage: each has the other's place.

    A task gets all windows of its pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        doc, other, key, place, back, ahead = _all_rows(chain([first], batches))
        order = np.lexsort((place, other, doc))
        doc, other, key, place, back, ahead = (x[order] for x in (doc, other, key, place, back, ahead))
        pair, step, agreed = _numbered(doc, other), 1, []
        while step < len(doc):
            apart = place[step:] - place[:-step]
            near = (pair[step:] == pair[:-step]) & (apart < length)
            found = near & (key[step:] != key[:-step]) & (apart <= ahead[:-step]) & (apart <= back[step:])
            at = np.flatnonzero(found) + step
            at = at[np.diff(pair[at], prepend=-1) > 0]  # once a pair
            agreed.append((np.minimum(doc[at], other[at]), np.maximum(doc[at], other[at])))
            # Pairs are done with when they agree or have no windows near enough.
            open_pairs = np.zeros(pair[-1] + 1, bool)
            open_pairs[pair[step:][near]] = True
            open_pairs[pair[step:][found]] = False
            left = open_pairs[pair]
            doc, other, key, place, back, ahead, pair = (x[left] for x in (doc, other, key, place, back, ahead, pair))
            step += 1
        for pairs in agreed:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], ["doc", "other"])

    return run


def _reach(group: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For rows sorted by group, the largest ``end`` of the group's rows before each row, -1 for its first."""
    step = int(end.max()) + 2
    so_far = np.maximum.accumulate(end + group * step) - group * step
    return np.where(np.concatenate([[False], group[1:] == group[:-1]]), np.concatenate([[0], so_far[:-1]]), -1)


def _numbered(*columns: np.ndarray) -> np.ndarray:
    """Numbers for the groups of equal rows in sorted columns."""
    fresh = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.concatenate([[0], np.cumsum(fresh)])


def _all_rows(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """The columns of a task's rows; one task holds a bounded share of the runs."""
    table = pa.Table.from_batches(list(batches))
    return [c.to_numpy() for c in table.columns]


def _merge_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unite a document's overlapping passages; the first one's other document stands for all."""
    first = next(batches, None)
    if first is None:
        return
    doc, start, end, like = _all_rows(chain([first], batches))
    order = np.lexsort((like, -end, start, doc))
    doc, start, end, like = (x[order] for x in (doc, start, end, like))
    at = np.flatnonzero(start >= _reach(_numbered(doc), end))
    yield pa.RecordBatch.from_arrays(
        [pa.array(doc[at]), pa.array(start[at]), pa.array(np.maximum.reduceat(end, at)), pa.array(like[at])],
        ["doc_id", "start_word", "end_word", "like_doc"],
    )


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as 16-bit hashes of its words; shingles of five are told apart by 80 bits."""
    for batch in batches:
        for at, end, data, offsets in text_chunks(batch.column(1)):
            words = split_words(data, offsets)
            hashes = words.hashes.astype(np.uint16)
            rows = [hashes[a:b].tobytes() for a, b in zip(words.first, words.first[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, end - at), pa.array(rows, pa.binary())], ["doc", "words"])


def _shingles_of(words: bytes) -> np.ndarray:
    hashes = np.frombuffer(words, np.uint16).astype(np.uint64)
    n = max(0, len(hashes) - SHINGLE + 1)
    rolled = hashes[:n]
    for k in range(1, SHINGLE):
        rolled = mix(rolled) + hashes[k : k + n]
    return rolled


def _shingle_names(words: bytes) -> np.ndarray:
    """A number for each shingle that only tells it from others, for less work than a hash with an even spread."""
    hashes = np.frombuffer(words, np.uint16).astype(np.uint64)
    n = max(0, len(hashes) - SHINGLE + 1)
    named = hashes[:n]
    for k in range(1, SHINGLE):
        named = named * _FACTORS[0] + hashes[k : k + n]
    return named


def _places_in(own: np.ndarray, other: np.ndarray, least: int) -> np.ndarray:
    """The places of ``own`` whose shingle is in ``other``, or none when there are fewer than ``least``.

    A table of the low bits of ``other`` rules most shingles out, so only the rest are looked up.
    """
    low = np.uint64((1 << (len(other).bit_length() + 7)) - 1)
    table = np.zeros(int(low) + 1, bool)
    table[other & low] = True
    at = np.flatnonzero(table[own & low])
    if len(at) >= least:
        ordered = np.sort(other)
        at = at[ordered[np.minimum(np.searchsorted(ordered, own[at]), len(ordered) - 1)] == own[at]]
    return at if len(at) >= least else at[:0]


def shared_stretches(own: np.ndarray, other: np.ndarray, length: int, percent: int) -> list[tuple[int, int]]:
    """Stretches of at least ``length`` shingles of ``own`` of which at least ``percent`` occur in ``other``.

    They begin and end with one that does, and are as long as the threshold allows.  Those that overlap are one.
    """
    at = _places_in(own, other, max(1, -(-length * percent // 100)))
    if not len(at):
        return []
    count = np.arange(len(at))
    # From match a to match b the threshold is reached where after[b] >= before[a].
    before, after = 100 * count - percent * at, 100 * (count + 1) - percent * (at + 1)
    best = np.maximum.accumulate(after[::-1])  # over the last matches, ever more of them
    last = len(at) - 1 - np.searchsorted(best, before)
    ends = at[last] + 1
    fits = ends - at >= length
    starts, ends = at[fits], np.maximum.accumulate(ends[fits])
    if not len(starts):
        return []
    fresh = np.flatnonzero(np.concatenate([[True], starts[1:] >= ends[:-1]]))
    return list(zip(starts[fresh].tolist(), ends[np.append(fresh[1:], len(ends)) - 1].tolist(), strict=True))


def common_passages(a: np.ndarray, b: np.ndarray, length: int, percent: int) -> tuple[list, list]:
    """All stretches of ``a`` that are like stretches of ``b``, and those of ``b``."""

    def inside(text: np.ndarray, stretches: list) -> np.ndarray:
        return np.concatenate([text[start:end] for start, end in stretches])

    of_a = shared_stretches(a, b, length, percent)
    of_b = shared_stretches(b, inside(a, of_a), length, percent) if of_a else []
    return (shared_stretches(a, inside(b, of_b), length, percent), of_b) if of_b else ([], [])


def _compare(length: int, percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, int, int]] = []
            held, held_shingles = None, None  # rows with the same other document often follow each other
            for doc, other, own, others in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if other != held:
                    held, held_shingles = other, _shingle_names(others)
                sides = sorted([(doc, _shingle_names(own)), (other, held_shingles)], key=lambda side: side[0])
                found = common_passages(sides[0][1], sides[1][1], length, percent)
                for x, y, stretches in ((sides[0][0], sides[1][0], found[0]), (sides[1][0], sides[0][0], found[1])):
                    out += [(x, start, end + SHINGLE - 1, y) for start, end in stretches]
            columns = list(zip(*out, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in columns], ["doc_id", "start_word", "end_word", "like_doc"]
            )

    return run


def _shingle_chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(documents, shingles of all their texts, place of each text's first shingle and of the end) of (doc, words) rows."""
    docs, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
    ends = np.cumsum([len(t) // 2 for t in texts])
    at = 0
    while at < len(texts):
        before = int(ends[at - 1]) if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + CHUNK_WORDS, "right")))
        words = np.diff(ends[at:end], prepend=before)
        shingles = mix(_shingles_of(b"".join(texts[at:end])))
        # Shingles that reach into the next text are none.
        inside = np.ones(len(shingles), bool)
        for k in range(1, SHINGLE):
            edge = (ends[at:end] - before - k)[words >= k]
            inside[edge[edge < len(shingles)]] = False
        yield docs[at:end], shingles[inside], np.concatenate([[0], np.cumsum(np.maximum(words - SHINGLE + 1, 0))])
        at = end


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of a task's texts have each hash prefix, as parts of the table."""
    counts = np.zeros(1 << COMMON_BITS, np.uint32)
    for batch in batches:
        for _, shingles, _ in _shingle_chunks(batch):
            np.add.at(counts, (shingles >> np.uint64(64 - COMMON_BITS)).view(np.int64), np.uint32(1))
    if counts.any():
        parts = [x.tobytes() for x in np.split(counts, COMMON_SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(COMMON_SLICES), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
    if sums:
        columns = [pa.array(sums, pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["part", "counts"])


def common_entries(table: np.ndarray) -> np.ndarray:
    """Which counts are those of common shingles.

    Rare shingles add about the mean to every count.  Beyond that, what is common does not rise with the number of
    texts, since a shingle that comes first in many documents makes pairs of them all.
    """
    return table > COMMON_COUNT + table.mean()


def _common_shingles(texts: DataFrame) -> bytes:
    """A bit for each hash prefix that far more shingles of all texts have than most others.

    It only decides which shingles come last in the order.  The table has one size for any number of texts.
    """
    counted = texts.mapInArrow(_count_shingles, "part int, counts binary").repartition(COMMON_SLICES, "part")
    table = np.zeros((COMMON_SLICES, (1 << COMMON_BITS) // COMMON_SLICES), np.int64)
    for part, counts in counted.mapInArrow(_add_counts, "part int, counts binary").toLocalIterator():
        table[part] = np.frombuffer(counts, np.int64)
    return np.packbits(common_entries(table.ravel())).tobytes()


def repeated_passages(docs: DataFrame, min_words: int = 50, threshold: float = 0.75) -> DataFrame:
    """(doc_id, start_word, end_word, like_doc): passages of at least ``min_words`` that another document has.

    A passage counts when at least ``threshold`` of its shingles are in the other document's passage, and the
    other way round.  Every occurrence in a document is reported.  Passages of a document that overlap are
    one.  Each names one other document that has it or its first part, so very common passages do not expand
    into pairs.  An edited copy of a passage that about a hundred documents or more share can be missed: common
    shingles come last, so its edits are its signatures.  Words are counted from 0 and ``end_word`` is not included.  Rows without a doc_id are left
    out.  Rows with equal ids are one document.
    """
    spark, length, percent = docs.sparkSession, min_words - SHINGLE + 1, round(100 * threshold)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string")).where("doc IS NOT NULL")
    letters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(2 * spark.sparkContext.defaultParallelism, int(letters) // BLOCK_LETTERS + 1)
    texts = stored(spark, docs.mapInArrow(_words, "doc long, words binary"), "passage_words")
    sizes = texts.groupBy("doc").agg(F.max(F.length("words")).alias("size"))
    common = spark.sparkContext.broadcast(_common_shingles(texts))
    dealt = texts.mapInArrow(_deal(common, length, blocks), "block int, keys binary, docs binary, places binary, reaches binary")
    members = stored(spark, dealt.repartition(blocks, "block").mapInArrow(_members, _MEMBER), "passage_windows", "zstd")

    def compared(links: DataFrame, before: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        """The passages of pairs not compared ``before``, and all pairs compared."""
        links = links.select("doc", "other", "key", "place", "back", "ahead").where("doc <> other")
        pairs = links.repartition(blocks, "doc", "other").mapInArrow(_agreeing(length), "doc long, other long").distinct()
        pairs = stored(spark, pairs if before is None else pairs.join(before.hint("merge"), ["doc", "other"], "left_anti"), "passage_pairs")
        wanted = pairs.select(F.explode(F.array("doc", "other")).alias("doc")).distinct()
        own = texts.join(wanted.hint("merge"), "doc", "left_semi")
        others = own.select(F.col("doc").alias("other"), F.col("words").alias("other_words"))
        # The shorter text of a pair is sent to the longer one.
        sized = pairs.join(sizes.hint("merge"), "doc").join(sizes.toDF("other", "other_size").hint("merge"), "other")
        is_shorter = F.col("size") <= F.col("other_size")
        sent = sized.select(F.when(is_shorter, F.col("doc")).otherwise(F.col("other")).alias("doc"), F.when(is_shorter, F.col("other")).otherwise(F.col("doc")).alias("other"))
        both = sent.join(own.hint("merge"), "doc").join(others.hint("merge"), "other").select("doc", "other", "words", "other_words")
        found = both.mapInArrow(_compare(length, percent), "doc_id long, start_word long, end_word long, like_doc long")
        return stored(spark, found, "passages"), pairs if before is None else pairs.union(before)

    def unconfirmed(rows: DataFrame, found: DataFrame, tried: int) -> DataFrame:
        """Places outside all passages found whose shingle has documents not compared yet."""
        merged = found.repartition(blocks, "doc_id").mapInArrow(_merge_passages, found.schema)
        inside = (F.col("doc") == F.col("doc_id")) & F.col("place").between(F.col("start_word"), F.col("end_word") - SHINGLE)
        left = rows.where(F.col("docs") > tried).join(merged.hint("merge"), inside, "left_anti")
        return stored(spark, left.drop("lead", "other"), "passage_rest")

    found, pairs = compared(members, None)
    passages, tried = found, 2
    # The next document and the one before have been compared, which are all of three.
    rest = unconfirmed(members.where("docs > 3"), found, tried)
    leads = members.where("lead AND docs > 3").select("key", F.col("turn").alias("next"), F.col("doc").alias("other"))
    while not rest.isEmpty():
        until = tried * GROWTH
        steps = F.explode(F.sequence(F.lit(1), F.least(F.lit(until), F.col("docs")) - 1)).alias("step")
        ahead = rest.select("*", steps).withColumn("next", (F.col("turn") + F.col("step")) % F.col("docs"))
        found, pairs = compared(ahead.join(leads.hint("merge"), ["key", "next"]), pairs)
        passages, tried = passages.union(found), until
        rest = unconfirmed(rest, found, tried)
    return passages.distinct().repartition(blocks, "doc_id").mapInArrow(_merge_passages, passages.schema)
