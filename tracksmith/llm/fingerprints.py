"""Fingerprints of texts whose bits agree the more, the more weighted terms two texts share.

Every term of a text, a pair of neighbouring words, is hashed to 128 bits, and each bit votes for or against
its place in the fingerprint with the term's weight.  Similar texts are found through permuted block
tables: two fingerprints that differ in at most r of 128 bits agree in at least 8 - r of their eight
blocks, so there is a table for every choice of that many blocks, and only fingerprints that agree in them
are compared.  Everything here is made of Spark's own column expressions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import pi

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracksmith.llm.storage import stored

BITS, HALVES, BLOCKS = 128, 2, 8
RADIUS = 6  # bits in which near copies differ; one word in a few hundred moves about five
LONGEST_TERM = 16  # letters of a term that add to its weight; longer terms say more than "of the"
LISTED = 4096  # fingerprints searched for that lie in one list of a table, on average at most
RANGES = 8  # ranges of keys for each shuffle partition
WHITE = r"[\x20\x09-\x0D]+"


def _word_pairs(text: Column) -> Column:
    """Lower-case words of a text, each joined to the one after it; the last stands alone."""
    words = F.filter(F.split(F.lower(text), WHITE), lambda w: w != "")
    return F.when(F.size(words) > 0, F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b)))


def simhash(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """One row per distinct ``keys`` with ``high`` and ``low``, the halves of the fingerprint of its texts.

    A text without words, or NULL, has a fingerprint of zeros.  Ties of votes give a zero bit.
    """
    terms = texts.select(*keys, F.explode_outer(_word_pairs(F.col(text))).alias("term"))
    # The least of NULL and a number is the number, so a text without words needs its own case.
    weight = F.when(F.col("term").isNotNull(), F.least(F.length("term"), F.lit(LONGEST_TERM)).cast("long"))
    hashed = terms.select(*keys, weight.alias("weight"), F.xxhash64("term").alias("h0"), F.xxhash64("term", F.lit(1)).alias("h1"))
    # Two votes are counted in each long: bit i in its lower half and bit i + 32 in its upper half.
    pairs = F.lit(1 + (1 << 32))
    votes = [
        F.sum(F.col("weight") * F.shiftrightunsigned(f"h{half}", i).bitwiseAND(pairs)).alias(f"votes_{half}_{i}")
        for half in range(HALVES)
        for i in range(32)
    ]
    counted = hashed.groupBy(*keys).agg(F.sum("weight").alias("all"), *votes)

    def bits(half: int) -> Column:
        won = []
        for i in range(32):
            both = F.col(f"votes_{half}_{i}")
            won.append(F.when(2 * both.bitwiseAND(F.lit((1 << 32) - 1)) > F.col("all"), F.lit(1 << i)).otherwise(F.lit(0)))
            upper = (1 << (i + 32)) - (1 << 64 if i == 31 else 0)
            won.append(F.when(2 * F.shiftrightunsigned(both, 32) > F.col("all"), F.lit(upper)).otherwise(F.lit(0)))
        return reduce(lambda a, b: a.bitwiseOR(b), [w.cast("long") for w in won])

    return counted.select(*keys, bits(0).alias("high"), bits(1).alias("low"))


def differing_bits(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    return F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))


def likeness(differing: Column) -> Column:
    """The estimated cosine of two texts' term weights, from 0 (nothing in common) to 1 (equal)."""
    return F.greatest(F.lit(0.0), F.cos(differing * (pi / BITS)))


def _tables(fingerprints: DataFrame, radius: int) -> DataFrame:
    """A row for each fingerprint and table, with the number of the table and a hash of its blocks."""
    blocks = [F.shiftrightunsigned(half, 16 * i).bitwiseAND(F.lit(0xFFFF)) for half in ("high", "low") for i in range(4)]
    chosen = combinations(range(BLOCKS), BLOCKS - radius)
    entries = [F.struct(F.lit(t).alias("table"), F.xxhash64(*[blocks[b] for b in c]).alias("blocks")) for t, c in enumerate(chosen)]
    return fingerprints.select("*", F.explode(F.array(*entries)).alias("_at")).select("*", "_at.*").drop("_at")


def near_fingerprints(fingerprints: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For each distinct fingerprint (``high``, ``low``), the distinct ones of ``queries`` within ``radius`` bits.

    The result has lists ``near``; a fingerprint can have several rows, in which nothing occurs twice.
    Lists keep a large family of copies from becoming a row per pair.
    """
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"the radius must be from 0 to {BLOCKS - 1} bits")
    queries = queries.select("high", "low").distinct()
    lists = 1 + queries.count() // LISTED
    listed = (
        _tables(queries, radius)
        .groupBy("table", "blocks", F.pmod(F.xxhash64("high", "low"), F.lit(lists)).alias("list"))
        .agg(F.collect_list(F.struct("high", "low")).alias("candidates"))
        .drop("list")
    )
    chosen = F.array(*[F.array(*map(F.lit, c)) for c in combinations(range(BLOCKS), BLOCKS - radius)])

    def first_shared(q: Column) -> Column:
        """Whether this is the first table that holds both, so that a pair is found once."""
        changed = [F.col("high").bitwiseXOR(q["high"]), F.col("low").bitwiseXOR(q["low"])]
        equal = [F.when(c.bitwiseAND(F.lit(0xFFFF).cast("long") if i == 0 else F.shiftleft(F.lit(0xFFFF).cast("long"), 16 * i)) == 0, 4 * h + i)
                 for h, c in enumerate(changed) for i in range(4)]
        return F.slice(F.array_compact(F.array(*equal)), 1, BLOCKS - radius) == F.get(chosen, F.col("table"))

    def close(q: Column) -> Column:
        return (differing_bits(F.col("high"), F.col("low"), q["high"], q["low"]) <= radius) & first_shared(q)

    found = _tables(fingerprints.select("high", "low").distinct(), radius).join(listed, ["table", "blocks"])
    return found.select("high", "low", F.filter("candidates", close).alias("near")).where(F.size("near") > 0)


def _range_of(key: str, lows: list) -> Column:
    """The number of the last of ``lows`` that ``key`` is not below, found by halving; -1 for NULL."""
    starts = F.array(*map(F.lit, lows))

    def halved(span: Column, _: Column) -> Column:
        middle = F.floor((span["first"] + span["end"]) / 2).cast("int")
        above = F.get(starts, middle) <= F.col(key)
        return F.struct(
            F.when(above, middle).otherwise(span["first"]).alias("first"),
            F.when(above, span["end"]).otherwise(middle).alias("end"),
        )

    whole = F.struct(F.lit(0).alias("first"), F.lit(len(lows)).alias("end"))
    steps = F.sequence(F.lit(1), F.lit(len(lows).bit_length()))
    return F.when(F.col(key).isNull(), -1).otherwise(F.aggregate(steps, whole, halved)["first"])


def with_next_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and ``text`` with ``next_text``, that of the next smaller key; the largest key follows the smallest.

    ``range`` and ``place`` tell rows apart.  Rows with equal keys follow each other.

    Documents are dealt to ranges of keys.  The first document of a range, from the top, follows the last of
    the range above and is sent there too, so texts are shuffled once and no range is looked up in another.
    A row without a key has no next text.
    """
    spark = docs.sparkSession
    ranges = RANGES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = docs.select(key).where(F.col(key).isNotNull()).repartitionByRange(ranges, key)
    ends = keys.groupBy(F.spark_partition_id()).agg(F.min(key).alias("low"), F.max(key).alias("high")).orderBy("low").collect()
    if not ends:
        return docs.select(key, text, F.lit(None).cast("string").alias("next_text"), F.lit(0).alias("range"), F.monotonically_increasing_id().alias("place"))
    placed = docs.select(key, text, _range_of(key, [e["low"] for e in ends]).alias("range"))
    is_first = F.get(F.array(*[F.lit(e["high"]) for e in ends]), F.col("range")) == F.col(key)
    own, above = F.struct(F.lit(False).alias("guest"), "range"), F.pmod(F.col("range") + 1, F.lit(len(ends)))
    homes = F.when(is_first, F.array(own, F.struct(F.lit(True).alias("guest"), above.alias("range")))).otherwise(F.array(own))
    dealt = placed.select(key, text, F.explode(homes).alias("home")).select(key, text, "home.*")
    downwards = Window.partitionBy("range").orderBy("guest", F.desc(key), F.desc(text))
    following = F.when(F.col(key).isNotNull(), F.lead(text).over(downwards)).alias("next_text")
    place = F.row_number().over(downwards).cast("long").alias("place")
    return dealt.select(key, text, following, "range", place, "guest").where(~F.col("guest")).drop("guest")


def edit_sensitivity(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How much every text's fingerprint changes when its second half is replaced, and how near other texts are.

    The edited text keeps its first half and ends like the next document (in descending order of keys)
    begins.  ``near_edited`` and ``near_next`` compare the text with the edited text and with that document.
    ``near_searched`` counts the different fingerprints of documents with keys divisible by 100 that lie within
    ``RADIUS`` bits, the document's own included.  NULL texts are empty.  Rows with equal keys
    are documents of their own, each the next of the one before.  A row without a key has no next document: the replaced half is left out.
    """
    followed = with_next_text(docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")), "key", "text")
    n_chars, following = F.length("text"), F.coalesce("next_text", F.lit(""))
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.left(F.col("text"), n_chars - half), F.left(following, half))
    changed = followed.select(
        "range",
        "place",
        "key",
        F.xxhash64("text").alias("content"),
        F.xxhash64(following).alias("next_content"),
        n_chars.cast("long").alias("n_chars"),
        "text",
        edited.alias("edited"),
    ).withColumn("edited_sha256", F.sha2("edited", 256))
    versions = F.array(F.struct(F.lit(False).alias("is_edited"), F.col("text")), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))
    row = ["range", "place", "key", "content", "next_content", "n_chars", "edited_sha256"]
    hashed = simhash(changed.select(*row, F.explode(versions).alias("v")).select(*row, "v.*"), [*row, "is_edited"], "text")
    halves = [F.max(F.when(F.col("is_edited") == e, F.col(h))).alias(name) for e, h, name in (
        (False, "high", "high"), (False, "low", "low"), (True, "high", "edited_high"), (True, "low", "edited_low"))]
    prints = stored(spark, hashed.groupBy(*row).agg(*halves).drop("range", "place"), "fingerprints")

    others = prints.select(F.col("content").alias("next_content"), F.col("high").alias("next_high"), F.col("low").alias("next_low")).distinct()
    searched = near_fingerprints(prints, prints.where(F.col("key") % 100 == 0))
    counts = searched.groupBy("high", "low").agg(F.sum(F.size("near")).alias("near_searched"))
    own = (F.col("high"), F.col("low"))
    return (
        prints.join(others, "next_content", "left")
        .join(counts, ["high", "low"], "left")
        .select(
            F.col("key").alias(key),
            "n_chars",
            "edited_sha256",
            _as_text("high", "low").alias("fingerprint"),
            _as_text("edited_high", "edited_low").alias("edited_fingerprint"),
            likeness(differing_bits(*own, F.col("edited_high"), F.col("edited_low"))).alias("near_edited"),
            F.coalesce(likeness(differing_bits(*own, F.col("next_high"), F.col("next_low"))), F.lit(0.0)).alias("near_next"),
            F.coalesce("near_searched", F.lit(0)).alias("near_searched"),
        )
    )


def _as_text(high: str, low: str) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))
