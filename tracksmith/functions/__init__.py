"""Column-level building blocks: parsing of raw text fields and geodesy."""

from tracksmith.functions.geo import (
    EARTH_RADIUS_KM,
    grid_cell,
    great_circle_km,
    haversine_km,
    seconds_between,
    speed_kmh,
    time_bin,
)
from tracksmith.functions.parse import (
    label_path_user,
    parse_date,
    parse_label_time,
    parse_number,
    parse_timestamp,
    track_path_ids,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "grid_cell",
    "great_circle_km",
    "haversine_km",
    "seconds_between",
    "speed_kmh",
    "time_bin",
    "label_path_user",
    "parse_date",
    "parse_label_time",
    "parse_number",
    "parse_timestamp",
    "track_path_ids",
]
