"""Order-dependent building blocks that stay distributed when one key is huge.

A plain ``lead`` over ``Window.partitionBy(user)`` sorts all rows of a user in
one task; a user holding a third of the archive would then run on one core.
``lead_across_bins`` partitions by the key *and* a time bin instead, takes the
``lead`` inside each bin, and bridges the last row of a bin to the first row
of the next non-empty bin through a per-bin summary that is tiny next to the
rows.  ``number_rows_by_bins`` does the same for consecutive numbering.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest id array built for one row while numbering repeated rows.
ID_CHUNK = 65536
# Rows that one task sorts on average; with their window they take a few hundred megabytes.
TASK_ROWS = 500_000


def task_count(lines: DataFrame) -> int | None:
    """Into how many tasks to deal ``lines``, so that each gets about ``TASK_ROWS``, however many there are.

    None when the cluster's cores alone make the shares that small.  Spark sizes tasks by compressed bytes,
    and track points compress so well that a task of the usual size needs gigabytes to sort them.
    """
    tasks = math.ceil(lines.count() / TASK_ROWS)
    return tasks if tasks > lines.sparkSession.sparkContext.defaultParallelism else None


def deal(df: DataFrame, tasks: int | None, *cols: str) -> DataFrame:
    """``df`` shuffled by ``cols`` into ``tasks`` tasks, or as many as Spark chooses."""
    return df.repartition(tasks, *cols) if tasks else df.repartition(*cols)


def _placeable(df: DataFrame, keys: Sequence[str], bin_col: str) -> DataFrame:
    """Rows with a key and a bin.

    Rows without them cannot be placed.  Filtering them up front also keeps
    the not-null filters Spark infers from the bridging join from reaching
    only one of the two branches, which would stop them sharing one shuffle.
    """
    df = df.where(F.col(bin_col).isNotNull())
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    return df


def lead_across_bins(
    df: DataFrame,
    keys: Sequence[str],
    bin_col: str,
    order_cols: Sequence[str],
    carry_cols: Sequence[str] | None = None,
    out: str = "_next",
) -> DataFrame:
    """Add ``out``: a struct of ``order_cols`` and ``carry_cols`` of the next row within ``keys``.

    Rows are ordered by ``order_cols``; ``bin_col`` must never decrease along
    that order within a key (a time bin of the leading timestamp does).  The
    last row of a key gets NULL.  ``carry_cols`` defaults to every other
    column.

    Each row is packed once into a struct before the window, and both the
    ``lead`` and the per-bin first rows read only the keys, the order columns
    and that struct.  The two branches therefore ask for the same shuffle,
    which Spark computes once and reuses.
    """
    if carry_cols is None:
        carry_cols = [c for c in df.columns if c not in (*keys, bin_col, *order_cols)]
    fields = [*order_cols, *carry_cols]
    packed = _placeable(df, keys, bin_col).select(
        *keys, bin_col, *order_cols, F.struct(*[F.col(c) for c in fields]).alias("_row")
    )
    w_in = Window.partitionBy(*keys, bin_col).orderBy(*order_cols)
    with_lead = packed.withColumn(out, F.lead("_row").over(w_in)).withColumn(
        "_first_in_bin", F.lag(F.lit(1)).over(w_in).isNull()
    )
    # A bin's first row is the one without a predecessor.  (A row_number() == 1
    # filter would be planned as a map-side group limit below the shuffle and
    # stop the two branches from sharing it.)
    firsts = with_lead.where(F.col("_first_in_bin")).select(*keys, bin_col, F.col("_row").alias("_bin_first"))
    w_bins = Window.partitionBy(*keys).orderBy(bin_col)
    bridges = firsts.select(*keys, bin_col, F.lead("_bin_first").over(w_bins).alias("_bridge"))
    joined = with_lead.join(bridges, [*keys, bin_col], "left")
    return joined.select(
        *keys,
        bin_col,
        *[F.col(f"_row.{c}").alias(c) for c in fields],
        F.coalesce(F.col(out), F.col("_bridge")).alias(out),
    )


def number_rows_by_bins(
    df: DataFrame,
    keys: Sequence[str],
    bin_col: str,
    order_cols: Sequence[str],
    weight_col: str,
    out: str,
) -> DataFrame:
    """Add ``out``: 1 + the total ``weight_col`` of all rows before this one within ``keys``.

    With weights equal to a row's number of copies this is the first of the
    consecutive numbers its copies take.  ``bin_col`` must never decrease along
    ``order_cols``; the running total is taken inside each bin and offset by
    the totals of the key's earlier bins, which come out of the same window
    pass.
    """
    df = _placeable(df, keys, bin_col)
    w_in = Window.partitionBy(*keys, bin_col).orderBy(*order_cols)
    w_bin = Window.partitionBy(*keys, bin_col)
    inside = (
        df.withColumn("_before", F.coalesce(F.sum(weight_col).over(w_in.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_bin_rows", F.sum(weight_col).over(w_bin))
        .withColumn("_first_in_bin", F.lag(F.lit(1)).over(w_in).isNull())
    )
    sizes = inside.where(F.col("_first_in_bin")).select(*keys, bin_col, "_bin_rows")
    w_bins = Window.partitionBy(*keys).orderBy(bin_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, bin_col, F.coalesce(F.sum("_bin_rows").over(w_bins), F.lit(0)).alias("_offset"))
    return (
        inside.join(offsets, [*keys, bin_col])
        .withColumn(out, (F.col("_offset") + F.col("_before") + 1).cast("long"))
        .drop("_before", "_offset", "_bin_rows", "_first_in_bin")
    )


def explode_ids(df: DataFrame, first_col: str, count_col: str, out: str) -> DataFrame:
    """One row per id ``first .. first + count - 1``, built in bounded chunks.

    Huge counts (a line repeated millions of times) never materialise one
    giant array: ids are generated ``ID_CHUNK`` at a time.
    """
    chunked = df.withColumn(
        "_chunk",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(count_col) - 1) / ID_CHUNK).cast("long"))),
    )
    lo = F.col(first_col) + F.col("_chunk") * ID_CHUNK
    hi = F.col(first_col) + F.least(F.col(count_col), (F.col("_chunk") + 1) * ID_CHUNK) - 1
    return chunked.withColumn(out, F.explode(F.sequence(lo.cast("long"), hi.cast("long")))).drop("_chunk")


def prior_max_by_bins(
    df: DataFrame,
    keys: Sequence[str],
    bin_col: str,
    order_cols: Sequence[str],
    value_col: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the largest ``value_col`` among rows strictly before this one within ``keys``.

    NULL for a key's first row.  ``bin_col`` must never decrease along
    ``order_cols``.  The running maximum is taken inside each bin and
    combined with the maxima of the key's earlier bins, which come from the
    same window pass.
    """
    df = _placeable(df, keys, bin_col)
    w_in = Window.partitionBy(*keys, bin_col).orderBy(*order_cols)
    inside = (
        df.withColumn("_prior_in_bin", F.max(value_col).over(w_in.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_bin_max", F.max(value_col).over(Window.partitionBy(*keys, bin_col)))
        .withColumn("_first_in_bin", F.lag(F.lit(1)).over(w_in).isNull())
    )
    maxima = inside.where(F.col("_first_in_bin")).select(*keys, bin_col, "_bin_max")
    w_bins = Window.partitionBy(*keys).orderBy(bin_col).rowsBetween(Window.unboundedPreceding, -1)
    earlier = maxima.select(*keys, bin_col, F.max("_bin_max").over(w_bins).alias("_prior_bins"))
    return (
        inside.join(earlier, [*keys, bin_col])
        .withColumn(out, F.greatest(F.col("_prior_in_bin"), F.col("_prior_bins")))
        .drop("_prior_in_bin", "_prior_bins", "_bin_max", "_first_in_bin")
    )
