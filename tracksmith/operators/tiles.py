"""Map tiles that are small where there are many points.

A point's place on the finest grid is written as 20 digits, each naming a quarter of the tile before it.
The first digits name the larger tiles that hold the point, so crowded tiles are found by counting beginnings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksmith.operators.sequence import deal, task_count
from tracksmith.session import fresh_dir

LEVELS = 20
AREA_LEVEL = 15
TILE_POINTS = 10_000


def _digits() -> Column:
    """The quarters of a point's place, from the whole map down: 0 south-west, 1 south-east, 2 north-west, 3 north-east."""
    side = 1 << LEVELS
    north = F.least(F.floor((F.col("latitude") + 90) / 180 * side), F.lit(side - 1))
    east = F.least(F.floor((F.col("longitude") + 180) / 360 * side), F.lit(side - 1))
    # Read in base 10, the binary digits of both add up to the quarters.
    return F.lpad((2 * F.bin(north).cast("decimal(20,0)") + F.bin(east).cast("decimal(20,0)")).cast("string"), LEVELS, "0")


def _crowded_around(cells: DataFrame, first: int, last: int, most: int) -> DataFrame:
    """For each of ``cells``, how many tiles of the levels ``first`` to ``last`` around it hold more than ``most`` points."""
    level = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("level")
    around = cells.select("cell", "held", level).select("cell", "held", F.left("cell", "level").alias("beginning"))
    crowded = around.groupBy("beginning").agg(F.sum("held").alias("all")).where(F.col("all") > most)
    return around.join(crowded, "beginning").groupBy("cell").agg(F.count("*").cast("int").alias("crowded"))


def with_tiles(points: DataFrame, most: int = TILE_POINTS, tasks: int | None = None) -> DataFrame:
    """``points`` with ``tile``: the largest tile around each that holds no more than ``most``.

    Tiles at the finest level can hold more.  A point on a dividing line belongs to the north or east.
    Large tiles are counted from areas of a kilometre or so, which are few; only areas that are crowded
    themselves are looked at more closely.
    """
    placed = points.withColumn("_digits", _digits())
    held = F.count("*").alias("held")
    cells = deal(placed.select(F.col("_digits").alias("cell")), tasks, "cell").groupBy("cell").agg(held)
    cells = cells.withColumn("area", F.left("cell", F.lit(AREA_LEVEL)))
    areas = placed.groupBy(F.left("_digits", F.lit(AREA_LEVEL)).alias("cell")).agg(held)
    wide = _crowded_around(areas, 0, AREA_LEVEL, most).select(F.col("cell").alias("area"), F.col("crowded").alias("wide"))
    packed = wide.where(F.col("wide") > AREA_LEVEL)
    narrow = _crowded_around(cells.join(packed, "area", "left_semi"), AREA_LEVEL + 1, LEVELS - 1, most)
    splits = deal(cells.join(wide, "area"), tasks, "cell").join(narrow, "cell", "left").select(
        F.col("cell").alias("_digits"), (F.col("wide") + F.coalesce("crowded", F.lit(0))).alias("splits")
    )
    tile = F.concat(F.lit("t"), F.left("_digits", F.coalesce("splits", F.lit(0))))
    return deal(placed, tasks, "_digits").join(splits, "_digits", "left").withColumn("tile", tile).drop("_digits", "splits")


def write_tiles(points: DataFrame, path: str, most: int = TILE_POINTS) -> None:
    """Write ``points`` with their tiles, each tile's points next to each other.

    Files hold ranges of tiles, and their statistics let a reader of one area skip all others.  A tile's name
    begins with the names of those around it, so an area is a range of names.  The points are read several
    times, so they are first stored as they are.
    """
    spark = points.sparkSession
    unsorted = fresh_dir(spark, "untiled_points")
    points.write.parquet(unsorted)
    points = spark.read.schema(points.schema).parquet(unsorted)
    tasks = task_count(points)
    tiled = with_tiles(points, most, tasks)
    ranges = tiled.repartitionByRange(tasks, "tile") if tasks else tiled.repartitionByRange("tile")
    ranges.sortWithinPartitions("tile", "datetime").write.parquet(path)


def tile_summary(archive: DataFrame) -> DataFrame:
    """Points, first and last time of each tile."""
    return archive.groupBy("tile").agg(
        F.count("*").alias("points"), F.min("datetime").alias("first_time"), F.max("datetime").alias("last_time")
    )
