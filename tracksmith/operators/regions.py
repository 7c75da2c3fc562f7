"""How people move between parts of the map: areas reached in order, and travel times from the busiest spot."""

from __future__ import annotations

import heapq
import sys
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.functions.geo import grid_cell, seconds_between, time_bin
from tracksmith.operators.sequence import lead_across_bins
from tracksmith.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need pandas, not this package

TRACK = ["user_id", "trajectory_id"]
FIX = ["datetime", "latitude", "longitude"]
CELL = ["lat_cell", "lon_cell"]
TILE = ["lat_tile", "lon_tile"]
TILE_CELLS = 128  # width of the squares of cells that one task searches
BIN_SECONDS = 3600


def _frequent(rows: DataFrame, key: str, least: int) -> DataFrame:
    """The keys that at least ``least`` users have, with the number of users."""
    users = rows.select(key, "user_id").distinct().groupBy(key).agg(F.count("*").alias("users"))
    return users.where(F.col("users") >= least)


def area_sequences(spark: SparkSession, points: DataFrame, cells_per_degree: int = 20, min_users: int = 3, min_percent: int = 1) -> DataFrame:
    """Areas that many users reach one after another in a day, as sequences of any length.

    A day counts each area once, when it is first reached, and areas may lie between those of a sequence.
    Sequences need ``min_users`` users and ``min_percent`` of all users.  They grow by one area at a time.  A
    part of a frequent sequence is frequent too, so only frequent sequences grow, and only by areas that often
    follow their last one.  A sequence occurs once a day at most, so its last area says where it goes on.
    """
    users = points.select("user_id").distinct().count()
    least = max(min_users, -(-users * min_percent // 100))
    area = F.concat_ws(":", *(grid_cell(F.col(c), cells_per_degree).cast("string") for c in ("latitude", "longitude")))
    days = points.groupBy("user_id", "date", area.alias("area")).agg(F.min(F.struct(*FIX)).alias("reached"))
    days = materialize(spark, days)
    days = days.join(_frequent(days, "area", least), "area", "left_semi")

    later = days.select("user_id", "date", F.col("area").alias("next"), F.col("reached").alias("next_reached"))
    pairs = days.join(later, ["user_id", "date"]).where("reached < next_reached")
    pattern = F.concat_ws(">", "area", "next").alias("pattern")
    grown = materialize(spark, pairs.select("user_id", "date", "area", "next", pattern))
    frequent = materialize(spark, _frequent(grown, "pattern", least))
    steps = materialize(spark, grown.join(frequent, "pattern", "left_semi").select("user_id", "date", "area", "next"))

    found, length = [frequent.withColumn("areas", F.lit(2))], 2
    while not frequent.isEmpty():
        kept = grown.join(frequent, "pattern", "left_semi").select("user_id", "date", F.col("next").alias("area"), "pattern")
        longer = kept.join(steps, ["user_id", "date", "area"])
        longer = longer.select("user_id", "date", "next", F.concat_ws(">", "pattern", "next").alias("pattern"))
        grown, length = materialize(spark, longer), length + 1
        frequent = materialize(spark, _frequent(grown, "pattern", least))
        found.append(frequent.withColumn("areas", F.lit(length)))
    return reduce(DataFrame.unionByName, found).select("pattern", "areas", "users")


def cell_links(points: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Mean seconds from each cell to its neighbours, over all moves of all tracks.

    A visit is an unbroken run of a track's fixes in one cell.  A move takes the time from the start of one
    visit to the start of the next, when that is in a neighbouring cell.
    """
    cells = {c: grid_cell(F.col(v), cells_per_degree) for c, v in zip(CELL, FIX[1:], strict=True)}
    fixes = points.select(*TRACK, *FIX).distinct().withColumns(cells | {"_bin": time_bin(F.col("datetime"), BIN_SECONDS)})
    steps = lead_across_bins(fixes, TRACK, "_bin", FIX, CELL)
    moved = (F.col("_next.lat_cell") != F.col("lat_cell")) | (F.col("_next.lon_cell") != F.col("lon_cell"))
    first = fixes.groupBy(*TRACK).agg(F.min(F.struct(*FIX, *CELL)).alias("_next"))
    visits = steps.where(moved).select(*TRACK, "_next").union(first).select(*TRACK, "_next.*")
    visits = visits.withColumn("_bin", time_bin(F.col("datetime"), BIN_SECONDS))
    moves = lead_across_bins(visits, TRACK, "_bin", FIX, CELL)
    for c in CELL:
        moves = moves.where(F.abs(F.col(f"_next.{c}") - F.col(c)) <= 1)
    seconds = F.avg(seconds_between(F.col("datetime"), F.col("_next.datetime"))).alias("seconds")
    return moves.groupBy(*CELL, *(F.col(f"_next.{c}").alias(f"next_{c}") for c in CELL)).agg(seconds)


def _search_tile(links: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """The least seconds to all cells of a tile, and to those just outside, by Dijkstra's search.

    ``known`` has the times found so far for cells of the tile.  Cells outside are reached but not left.
    """
    after: dict = {}
    for lat, lon, next_lat, next_lon, seconds in links[[*CELL, "next_lat_cell", "next_lon_cell", "seconds"]].itertuples(index=False):
        after.setdefault((lat, lon), []).append(((next_lat, next_lon), seconds))
    best = {(lat, lon): seconds for lat, lon, seconds in known[[*CELL, "seconds"]].itertuples(index=False)}
    queue = [(seconds, cell) for cell, seconds in best.items()]
    heapq.heapify(queue)
    while queue:
        seconds, cell = heapq.heappop(queue)
        if seconds == best[cell]:
            for other, step in after.get(cell, ()):
                if seconds + step < best.get(other, float("inf")):
                    best[other] = seconds + step
                    heapq.heappush(queue, (seconds + step, other))
    tile = tuple(known[TILE].iloc[0])
    rows = [(*cell, seconds, (cell[0] // TILE_CELLS, cell[1] // TILE_CELLS) != tile) for cell, seconds in best.items()]
    return pd.DataFrame(rows, columns=[*CELL, "seconds", "fresh"])


def travel_times(spark: SparkSession, links: DataFrame, start: tuple[int, int]) -> DataFrame:
    """The least seconds from ``start`` to every cell that links lead to, start included.

    The map is cut into square tiles.  Each turn searches the tiles that were entered faster than before, all
    at the same time, and hands the times just outside on to their neighbours.  So there are about as many
    turns as tiles on the longest way, and a task holds one tile.
    """
    tile = {t: F.floor(F.col(c) / TILE_CELLS).cast("int") for t, c in zip(TILE, CELL, strict=True)}
    links = materialize(spark, links.withColumns(tile))
    times = spark.createDataFrame([(*start, 0.0, True)], "lat_cell int, lon_cell int, seconds double, fresh boolean")
    while not times.where("fresh").isEmpty():
        times = times.withColumns(tile)
        entered = times.where("fresh").select(*TILE).distinct()
        known = times.join(entered, TILE, "left_semi").groupBy(*TILE)
        found = (
            links.join(entered, TILE, "left_semi")
            .groupBy(*TILE)
            .cogroup(known)
            .applyInPandas(_search_tile, "lat_cell int, lon_cell int, seconds double, fresh boolean")
        )
        # At equal times the old one counts, so a tile is searched again only for a shorter way.
        both = times.select(*CELL, "seconds", F.lit(False).alias("fresh")).union(found)
        best = both.groupBy(*CELL).agg(F.min(F.struct("seconds", "fresh")).alias("best"))
        times = materialize(spark, best.select(*CELL, "best.*"))
    return times.select(*CELL, "seconds")


def travel_time_map(spark: SparkSession, points: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Minutes from the cell with the most points to every cell that can be reached from it, as people really moved.

    Of several busiest cells, the one with the smallest numbers is the start.  Without points there are no rows.
    """
    cells = [grid_cell(F.col(v), cells_per_degree).alias(c) for c, v in zip(CELL, FIX[1:], strict=True)]
    busiest = points.groupBy(*cells).count().orderBy(F.desc("count"), *CELL).select(*CELL).first()
    if busiest is None:
        return spark.createDataFrame([], "lat_cell int, lon_cell int, minutes double")
    times = travel_times(spark, cell_links(points, cells_per_degree), tuple(busiest))
    return times.select(*CELL, (F.col("seconds") / 60).alias("minutes"))
