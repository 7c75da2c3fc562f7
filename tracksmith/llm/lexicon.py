"""Word-level BPE through a minimal acyclic transducer of frequent words.

Frequent words and their ids are compiled into an automaton in which equal suffixes share states.
Transitions carry numbers whose sum along a word is the word's rank, and the rank finds its ids.  The
automaton is one flat file of 32-bit integers, sent to the executors by Spark and memory-mapped by
their workers.  Words it does not hold are merged by the tokenizers library.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.pieces import (
    LETTERS,
    NUMBERS,
    Ragged,
    each_once,
    encode_texts,
    load_tokenizer,
    ragged,
    remembered,
    take,
)
from tracksmith.session import shared_dir

LEXICON_WORDS = 32_768  # words compiled; all others are merged when met, with the same ids
COMMON_SHARE = 100_000  # a word is a candidate where it is at least this fraction of some task's words

# The split pattern of the vocabulary, for lower-case Latin texts.
_PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^\s{LETTERS}{NUMBERS}]+")


def cut_lower(text: str) -> list[str]:
    return _PIECES.findall(text.lower())


def _common_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words that make up a noticeable share of this task's, rare ones forgotten on the way."""
    counts: Counter[str] = Counter()
    total = 0
    for batch in batches:
        for text in batch.column(0).to_pylist():
            words = cut_lower(text or "")
            counts.update(words)
            total += len(words)
            if len(counts) > 4 * COMMON_SHARE:
                counts = Counter({w: n for w, n in counts.items() if n * COMMON_SHARE >= total})
    common = [(w, n) for w, n in counts.items() if n * COMMON_SHARE >= total]
    yield pa.RecordBatch.from_arrays(
        [pa.array([w for w, _ in common], pa.string()), pa.array([n for _, n in common], pa.int64())], ["word", "n"]
    )


def compile_lexicon(entries: dict[str, list[int]]) -> np.ndarray:
    """The transducer of ``entries`` (word to ids) as one array of 32-bit integers.

    Words are added in byte order.  When a word leaves the path of the one before it, the states left
    behind are final and are replaced by equal ones already known.
    """
    words = sorted((w.encode(), ids) for w, ids in entries.items())
    known: dict[tuple, int] = {}
    states: list[tuple] = []  # (is a word's end, ((byte, state), ...))
    path: list[list] = [[False, []]]  # of the last word: is a word's end, links so far

    def settle(depth: int, last: bytes) -> None:
        while len(path) > depth + 1:
            end, links = path.pop()
            key = (end, tuple(links))
            if key not in known:
                known[key] = len(states)
                states.append(key)
            path[-1][1].append((last[len(path) - 1], known[key]))

    before = b""
    for word, _ in words:
        same = next((i for i, (a, b) in enumerate(zip(before, word, strict=False)) if a != b), min(len(before), len(word)))
        settle(same, before)
        path.extend([False, []] for _ in word[same:])
        path[-1][0] = True
        before = word
    settle(0, before)
    states.append((path[0][0], tuple(path[0][1])))

    used = sorted({byte for _, links in states for byte, _ in links})
    class_of = np.zeros(256, np.int32)
    class_of[used] = np.arange(1, len(used) + 1)
    width = len(used) + 1
    to, rank = np.full((len(states) + 1, width), len(states), np.int32), np.zeros((len(states) + 1, width), np.int32)
    held = np.zeros(len(states), np.int64)
    for i, (end, links) in enumerate(states):  # a state's followers come before it
        below = int(end)
        for byte, state in links:
            to[i, class_of[byte]], rank[i, class_of[byte]] = state, below
            below += held[state]
        held[i] = below
    ends = np.array([*(end for end, _ in states), False], np.int32)
    ids, first = ragged([x for _, x in words])
    head = np.array([len(states), width, len(words), max((len(w) for w, _ in words), default=0)], np.int32)
    return np.concatenate(
        [head, class_of, to.ravel(), rank.ravel(), ends, first.astype(np.int32), ids.astype(np.int32)]
    )


class Lexicon:
    """Looks words up in a compiled transducer, many at a time."""

    def __init__(self, flat: np.ndarray):
        states, width, words, self.longest = (int(x) for x in flat[:4])
        sizes = [256, (states + 1) * width, (states + 1) * width, states + 1, words + 1]
        cuts = 4 + np.cumsum([0, *sizes])
        self.class_of, self.to, self.rank, self.ends, first = (flat[a:b] for a, b in zip(cuts, cuts[1:], strict=False))
        self.width, self.root, self.table = width, states - 1, (flat[cuts[-1] :].view(np.uint32), first.astype(np.int64))

    def ranks(self, words: list[str]) -> np.ndarray:
        """Each word's rank, -1 for words that are not held."""
        encoded = [w.encode() for w in words]
        lengths = np.array([len(w) for w in encoded], np.int64)
        data = self.class_of[np.frombuffer(b"".join(encoded), np.uint8)]
        order = np.argsort(-lengths, kind="stable")
        order = order[np.searchsorted(-lengths[order], -self.longest) :]
        starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
        state, rank = np.full(len(order), self.root), np.zeros(len(order), np.int64)
        for k in range(int(sizes.max(initial=0))):
            n = np.searchsorted(-sizes, -k)
            cell = state[:n] * self.width + data[starts[:n] + k]
            rank[:n] += self.rank[cell]
            state[:n] = self.to[cell]
        out = np.full(len(words), -1)
        out[order] = np.where(self.ends[state] == 1, rank, -1)
        return out


def _share_file(spark: SparkSession, flat: np.ndarray) -> str:
    """Put the transducer in the shared folder and have Spark copy it to every executor; returns its name."""
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    jvm, context = spark._jvm, spark.sparkContext
    target = jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/tracksmith/{name}")
    out = target.getFileSystem(context._jsc.hadoopConfiguration()).create(target)
    try:
        out.write(bytearray(flat.astype("<i4").tobytes()))
    finally:
        out.close()
    context.addFile(target.toString())
    return name


def _encode_words(definition, lexicon_file: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition.value)
        lexicon = Lexicon(np.memmap(SparkFiles.get(lexicon_file), "<i4", "r"))
        merged = remembered(lambda x: [e.ids for e in tokenizer.encode_batch_fast(x, add_special_tokens=False)])

        def of_pieces(pieces: list[str]) -> Ragged:
            ranks = lexicon.ranks(pieces)
            unseen = np.flatnonzero(ranks < 0)
            ids, first = merged([pieces[i] for i in unseen])
            held_ids, held_first = lexicon.table
            ranks[unseen] = len(held_first) - 1 + np.arange(len(unseen))
            return take((np.concatenate([held_ids, ids]), np.concatenate([held_first, first[1:] + held_first[-1]])), ranks)

        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for at, (ids, first) in encode_texts(texts, cut_lower, each_once(of_pieces), tokenizer):
                ids, n = ids.astype("<u4"), len(first) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, n),
                        pa.array([ids[first[i] : first[i + 1]].tobytes() for i in range(n)], pa.binary()),
                    ],
                    ["key", "ids"],
                )

    return run


def encode_with_lexicon(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids) of every row: the whole text's ids as little-endian 32-bit integers, without end ids.

    The ids are those of the tokenizers library for a lower-casing vocabulary with word ends.  A NULL
    text is empty and has no ids.  Rows are kept as they are, repeated and NULL keys included.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    docs = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    common = (
        docs.select("text")
        .mapInArrow(_common_words, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "word")
        .limit(LEXICON_WORDS)
        .collect()
    )
    words = [row["word"] for row in common]
    ids = [x.ids for x in load_tokenizer(definition).encode_batch(words, add_special_tokens=False)]
    name = _share_file(spark, compile_lexicon(dict(zip(words, ids, strict=True))))
    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(
        _encode_words(spark.sparkContext.broadcast(definition), name), f"key {kind}, ids binary"
    ).withColumnRenamed("key", key)


def _decode_words(definition) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition.value)
        words = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [np.frombuffer(x, "<u4").tolist() for x in part.column("ids").to_pylist()]
                texts = [" ".join(map(words.__getitem__, x)) for x in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return run


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the tokens of ``ids``, special ones included, joined by blanks.

    That is how the tokenizers library decodes for a vocabulary file without a decoder.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = encoded.sparkSession.sparkContext.broadcast(f.read())
    columns = ", ".join(f"`{c}` {kind}" for c, kind in encoded.dtypes)
    return encoded.mapInArrow(_decode_words(definition), f"{columns}, decoded string")
