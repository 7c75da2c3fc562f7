"""Quality rules from text shape and from how a public vocabulary cuts a text into tokens.

Text in a language that a vocabulary knows takes few tokens a word, few of its bytes fall back to
single-byte tokens, and its tokens vary.  Garbled text, encoded data and repetition show in these
measures whatever the language, but their usual values differ between languages.  So each language has
its own band for each measure, taken from all its documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksmith.llm.pieces import remembered, take
from tracksmith.llm.storage import stored
from tracksmith.llm.words import shingle_hashes, split_words, text_chunks

WINDOW = 8  # words in a window that counts as repeated
MANY = 30  # documents of a length class that are enough for a limit of its own
DEALS = 256  # copies of a language's band, so that no task judges a whole language
BLANK = " \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80

_COLUMNS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "n_tokens": "long",
    "n_byte_tokens": "long",
    "token_entropy": "double",
}


def _repeated_words(windows: np.ndarray) -> int:
    """Words inside windows (given by hash, one for each first word) that occur twice or more."""
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(len(windows) + WINDOW, np.int64)
    for k in np.unique(np.concatenate([order[1:][same], order[:-1][same]])):
        twice[k : k + WINDOW] = 1
    return int(twice.sum())


def _entropy(ids: np.ndarray) -> float:
    """Bits of Shannon entropy of the ids' own frequencies."""
    if not len(ids):
        return 0.0
    counts = np.diff(np.flatnonzero(np.diff(np.sort(ids), prepend=-1, append=-1)))
    return float(np.log2(len(ids)) - (counts * np.log2(counts)).sum() / len(ids))


def _measure(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model.value)
        is_byte = np.array([vocabulary.is_byte(i) for i in range(vocabulary.get_piece_size())])
        of_words = remembered(lambda words: vocabulary.encode(words, num_threads=1))
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for at, end, data, offsets in text_chunks(texts):
                words = split_words(data, offsets, lower=False)
                _, where, codes = np.unique(words.hashes, return_index=True, return_inverse=True)
                raw = data.tobytes()
                spans = zip(words.starts[where].tolist(), words.ends[where].tolist(), strict=True)
                ids, first = take(of_words([raw[a:b].decode("utf-8", "replace") for a, b in spans]), codes)
                first = first[words.first]
                bytes_so_far = np.concatenate([[0], np.cumsum(is_byte[ids])])
                characters = np.concatenate([[0], np.cumsum(_STARTS_CHARACTER[data])])
                word_chars = np.concatenate([[0], np.cumsum(characters[words.ends] - characters[words.starts])])
                symbols = np.concatenate([[0], np.cumsum(_IS_SYMBOL[data])])
                windows, window_first = shingle_hashes(words, WINDOW)
                lines = [[x for x in t.split("\n") if x.strip(BLANK)] for t in texts.slice(at, end - at).to_pylist()]
                columns = [
                    np.diff(words.first),
                    np.diff(word_chars[words.first]),
                    np.diff(symbols[offsets]),
                    np.array([len(x) - len(set(x)) for x in lines], np.int64),
                    np.array([_repeated_words(windows[a:b]) for a, b in zip(window_first, window_first[1:], strict=False)], np.int64),
                    np.diff(first),
                    np.diff(bytes_so_far[first]),
                    np.array([_entropy(ids[a:b].astype(np.int64)) for a, b in zip(first, first[1:], strict=False)]),
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, end - at),
                        batch.column(2).slice(at, end - at),
                        *(pa.array(x, pa.float64() if x.dtype.kind == "f" else pa.int64()) for x in columns),
                    ],
                    ["doc_id", "lang", *_COLUMNS],
                )

    return run


def measure_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Word, line and token measures of every whole text (NULL: no words), with doc_id and lang.

    ``model_file`` is a sentencepiece model.  Each word is encoded on its own.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    columns = ", ".join(f"{c} {kind}" for c, kind in _COLUMNS.items())
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string")
    ).mapInArrow(_measure(model), f"doc_id long, lang string, {columns}")


def _low_end(measure: str, width: float, least: float) -> F.Column:
    """``width`` times the distance from the median to the upper quartile, at least ``least``, below the median.

    Junk lies below the median, so even much of it does not widen the band.
    """
    median, quartile = (F.percentile_approx(measure, q, 10_000) for q in (0.5, 0.75))
    return median - F.greatest(width * (quartile - median), F.lit(least))


def _borrowed(by_length: DataFrame) -> DataFrame:
    """Entropy limits where classes of few documents take that of the nearest shorter class of many.

    Without one, the nearest longer class counts, less the most that entropy can fall with length: one bit for
    half the tokens, which is two classes.  A language without large classes keeps its own limits.
    """
    large = F.when(F.col("n") >= MANY, F.struct("length_class", "least_entropy"))
    order = Window.partitionBy("language").orderBy("length_class")
    shorter = F.last(large, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    longer = F.first(large, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    limits = by_length.withColumns({"shorter": shorter, "longer": longer})
    fall = (F.col("longer.length_class") - F.col("length_class")) / 2
    least = F.coalesce("shorter.least_entropy", F.col("longer.least_entropy") - fall, "least_entropy")
    return limits.select("language", "length_class", least.alias("least_entropy"))


def quality_rules(
    docs: DataFrame,
    model_file: str,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    width: float = 6.0,
) -> DataFrame:
    """``docs``' measures with ``base_failed`` and ``kept``, a row per row.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them in repeated
    windows.  Of the others, a document is rejected when, compared with the documents of its language (NULL
    is a language of its own) that do not fail,

    * it has far fewer characters per token,
    * its tokens have far less entropy than those of documents of about its length, or
    * more than a twentieth of its tokens, beyond what is usual, are single bytes.

    "Far" is ``width`` times the distance from the median to the upper quartile, with a least distance, so
    a language with few documents rejects hardly any.  Bands come from all documents.
    """
    spark = docs.sparkSession
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = measure_documents(docs, model_file).withColumns(
        {
            "base_failed": failed,
            "language": F.coalesce("lang", F.lit("")),
            "length_class": F.floor(2 * F.log2(F.col("n_tokens") + 1)).cast("int"),
            "chars_per_token": F.col("word_chars") / F.greatest("n_tokens", F.lit(1)),
            "byte_share": F.col("n_byte_tokens") / F.greatest("n_tokens", F.lit(1)),
        }
    )
    measured = stored(spark, measured, "token_fertility")
    judged = measured.where("NOT base_failed")
    by_language = judged.groupBy("language").agg(
        _low_end("chars_per_token", width, 0.2).alias("least_chars"),
        (F.percentile_approx("byte_share", 0.5) + 0.05).alias("most_bytes"),
    )
    by_length = judged.groupBy("language", "length_class").agg(
        _low_end("token_entropy", width, 0.3).alias("least_entropy"), F.count("*").alias("n")
    )
    by_length = _borrowed(by_length)
    fits = (
        (F.col("chars_per_token") >= F.col("least_chars"))
        & (F.col("byte_share") <= F.col("most_bytes"))
        & (F.col("token_entropy") >= F.col("least_entropy"))
    )
    # Most documents may share a language, so each is dealt to one of many copies of its band.
    bands = by_length.join(by_language, "language").withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1))))
    dealt = measured.withColumn("deal", F.pmod(F.xxhash64("doc_id", "n_tokens", "word_chars"), F.lit(DEALS)).cast("int"))
    return (
        dealt.join(bands, ["language", "length_class", "deal"], "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(False)))
        .drop("language", "length_class", "deal", "least_chars", "most_bytes", "least_entropy")
    )
