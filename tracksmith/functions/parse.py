"""Parsing of raw track and label fields into typed columns.

All parsers are ANSI-safe: malformed text becomes NULL instead of failing the
job, because the archive is dirty on purpose (preamble lines, junk
coordinates, impossible dates) and one bad line must not stop a whole run.

Dates and times are checked against their exact layout with a regular
expression and then cast.  This accepts exactly what the strict patterns
(``yyyy-MM-dd``, ``HH:mm:ss``, ``yyyy/MM/dd HH:mm:ss``) accept, impossible
days such as 2019-02-30 included as NULL, and costs about half of a
formatter-based parse per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Track file paths end in /<user digits>/Trajectory/<file digits>.plt.
TRACK_PATH_PATTERN = r"/(\d+)/Trajectory/(\d+)\.plt$"
# Label file paths end in /<user digits>/labels.txt.
LABEL_PATH_PATTERN = r"/(\d+)/labels\.txt$"

# Exact layouts of the text fields: yyyy-MM-dd, HH:mm:ss and yyyy/MM/dd HH:mm:ss.
DATE_LAYOUT = r"^\d{4}-\d{2}-\d{2}\z"
TIME_LAYOUT = r"^\d{2}:\d{2}:\d{2}\z"
LABEL_TIME_LAYOUT = r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}\z"

# Numbers only Java reads: a digit or point with a type suffix at the end, or base 16.
JAVA_LITERAL = r"[0-9.][dDfF][\x00-\x20]*\z|[xX]"


def parse_number(text: Column) -> Column:
    """Text to double, ignoring surrounding white space; NULL when not a number.

    ``NaN`` parses to NaN, which range checks later reject.  Java's literals with a type suffix (``39.9d``)
    or in base 16 (``0x1p3``), which a cast accepts, are not numbers here.
    """
    return F.when(~text.rlike(JAVA_LITERAL), F.trim(text).try_cast("double"))


def parse_date(date_text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL when invalid (e.g. ``2019-02-30``)."""
    return F.when(date_text.rlike(DATE_LAYOUT), date_text.try_cast("date"))


def parse_timestamp(date_text: Column, time_text: Column) -> Column:
    """Date and time text joined by a space, read as ``yyyy-MM-dd HH:mm:ss`` in the session zone.

    NULL when either part is missing or the result is not a real instant.
    """
    layout_ok = date_text.rlike(DATE_LAYOUT) & time_text.rlike(TIME_LAYOUT)
    return F.when(layout_ok, F.concat(date_text, F.lit(" "), time_text).try_cast("timestamp"))


def parse_label_time(text: Column) -> Column:
    """A label bound ``yyyy/MM/dd HH:mm:ss`` to a timestamp in the session zone; NULL when invalid."""
    return F.when(text.rlike(LABEL_TIME_LAYOUT), F.translate(text, "/", "-").try_cast("timestamp"))


def track_path_ids(path: Column) -> tuple[Column, Column]:
    """User and trajectory digit strings of a track file path, '' when it does not match."""
    return (
        F.regexp_extract(path, TRACK_PATH_PATTERN, 1),
        F.regexp_extract(path, TRACK_PATH_PATTERN, 2),
    )


def label_path_user(path: Column) -> Column:
    """User digit string of a label file path, '' when it does not match."""
    return F.regexp_extract(path, LABEL_PATH_PATTERN, 1)
