"""Reference SQL for the queries, in DuckDB's dialect, over views named after the line tables.

Each constant states what one query returns in the most direct way: a plain
join on the user with a range test, a ``lead`` over each whole trip, plain
``row_number`` ids.  The tests run them on DuckDB and compare with the Spark
plans, which compute the same results with binned joins and split windows.
The shared steps are common table expressions composed below.
"""

from __future__ import annotations

# Typed points from track lines (path regex, trimmed numbers, strict date/time text).
_SCANNED_POINTS = r"""
scanned_points AS (
  SELECT user_id, trajectory_id, date, datetime, latitude, longitude
  FROM (
    SELECT regexp_extract(path, '/(\d+)/Trajectory/(\d+)\.plt$', 1) AS user_id,
           regexp_extract(path, '/(\d+)/Trajectory/(\d+)\.plt$', 2) AS trajectory_id,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}')
                THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS date,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}')
                 AND regexp_full_match(time_text, '\d{2}:\d{2}:\d{2}')
                THEN try_strptime(date_text || ' ' || time_text, '%Y-%m-%d %H:%M:%S') END AS datetime,
           TRY_CAST(trim(latitude) AS DOUBLE) AS latitude,
           TRY_CAST(trim(longitude) AS DOUBLE) AS longitude,
           date_text, time_text
    FROM track_points
    WHERE suffix(path, '.plt')
  ) AS s
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND date_text IS NOT NULL AND time_text IS NOT NULL
)"""

_VALID_POINTS = r"""
valid_points AS (
  SELECT * FROM scanned_points
  WHERE NOT isnan(latitude) AND NOT isnan(longitude)
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND date IS NOT NULL AND datetime IS NOT NULL AND user_id <> ''
)"""

_LABEL_TIME = r"regexp_full_match({c}, '\d{{4}}/\d{{2}}/\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') AND try_strptime({c}, '%Y/%m/%d %H:%M:%S') IS NOT NULL"

_SCANNED_INTERVALS = (
    r"""
scanned_intervals AS (
  SELECT regexp_extract(path, '/(\d+)/labels\.txt$', 1) AS user_id,
         try_strptime(start_time, '%Y/%m/%d %H:%M:%S') AS start_ts,
         try_strptime(end_time, '%Y/%m/%d %H:%M:%S') AS end_ts,
         transportation_mode AS label
  FROM trip_labels
  WHERE (suffix(path, '/labels.txt') OR path = 'labels.txt')
    AND start_time IS NOT NULL AND end_time IS NOT NULL AND transportation_mode IS NOT NULL
    AND extra IS NULL
    AND """
    + _LABEL_TIME.format(c="start_time")
    + "\n    AND "
    + _LABEL_TIME.format(c="end_time")
    + "\n)"
)

_VALID_INTERVALS = r"""
valid_intervals AS (
  SELECT * FROM scanned_intervals WHERE user_id <> '' AND label <> ''
)"""

_TRIPS = r"""
trips AS (
  SELECT user_id,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY start_ts, end_ts, label) AS BIGINT) AS label_id,
         start_ts, end_ts, label
  FROM valid_intervals
)"""

_LABELLED = r"""
labelled AS (
  SELECT p.user_id, p.trajectory_id, p.date, p.datetime, p.latitude, p.longitude,
         t.label_id, t.start_ts, t.end_ts, t.label
  FROM valid_points p JOIN trips t
    ON p.user_id = t.user_id AND p.datetime BETWEEN t.start_ts AND t.end_ts
)"""

_SEGMENTS = r"""
paired AS (
  SELECT user_id, label, label_id, latitude, longitude, date, datetime,
         lead(latitude) OVER w AS next_latitude,
         lead(longitude) OVER w AS next_longitude,
         lead(datetime) OVER w AS next_datetime
  FROM labelled
  WINDOW w AS (PARTITION BY user_id, label, label_id ORDER BY datetime, latitude, longitude)
),
measured AS (
  SELECT *,
         sin(radians(latitude)) * sin(radians(next_latitude))
           + cos(radians(latitude)) * cos(radians(next_latitude))
             * cos(radians(longitude) - radians(next_longitude)) AS cosine,
         epoch(next_datetime) - epoch(datetime) AS secs
  FROM paired
  WHERE next_datetime IS NOT NULL AND (latitude <> next_latitude OR longitude <> next_longitude)
),
segments AS (
  SELECT user_id, label, label_id, latitude, longitude, date, datetime,
         next_latitude, next_longitude, next_datetime,
         6371.0 * acos(cosine) AS dist_part_km,
         secs / 3600.0 AS time_part_h,
         secs
  FROM measured
  WHERE cosine BETWEEN -1 AND 1 AND NOT isnan(cosine)
)"""

_DAILY = r"""
daily AS (
  SELECT user_id, label, date,
         sum(dist_part_km) AS daily_distance_km,
         sum(secs) / 3600.0 AS daily_duration_h,
         sum(secs) AS daily_s
  FROM segments GROUP BY user_id, label, date
)"""

_TRIP_TOTALS = r"""
trip_totals AS (
  SELECT user_id, label, label_id,
         sum(dist_part_km) AS total_distance_km,
         sum(secs) / 3600.0 AS total_duration_h,
         sum(secs) AS total_s
  FROM segments GROUP BY user_id, label, label_id
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_POINT_CHAIN = (_SCANNED_POINTS, _VALID_POINTS)
_INTERVAL_CHAIN = (_SCANNED_INTERVALS, _VALID_INTERVALS, _TRIPS)
_SEGMENT_CHAIN = (*_POINT_CHAIN, *_INTERVAL_CHAIN, _LABELLED, _SEGMENTS)

SCANNED_POINTS_SQL = _with(_SCANNED_POINTS) + "SELECT * FROM scanned_points"
VALID_POINTS_SQL = _with(*_POINT_CHAIN) + "SELECT * FROM valid_points"
SCANNED_INTERVALS_SQL = _with(_SCANNED_INTERVALS) + "SELECT * FROM scanned_intervals"
VALID_INTERVALS_SQL = _with(_SCANNED_INTERVALS, _VALID_INTERVALS) + "SELECT * FROM valid_intervals"
TRIP_IDS_SQL = _with(*_INTERVAL_CHAIN) + "SELECT * FROM trips"
LABELLED_POINTS_SQL = _with(*_POINT_CHAIN, *_INTERVAL_CHAIN, _LABELLED) + "SELECT * FROM labelled"
SEGMENTS_SQL = _with(*_SEGMENT_CHAIN) + (
    "SELECT user_id, label, label_id, latitude, longitude, date, datetime, next_latitude, next_longitude,"
    " next_datetime, dist_part_km, time_part_h FROM segments"
)
SEGMENT_SPEED_SQL = _with(*_SEGMENT_CHAIN) + (
    "SELECT user_id, label, label_id, datetime, next_datetime, dist_part_km, time_part_h,"
    " CASE WHEN time_part_h <> 0 THEN dist_part_km / time_part_h END AS speed_kmh FROM segments"
)
DAILY_TOTALS_SQL = _with(*_SEGMENT_CHAIN, _DAILY) + (
    "SELECT user_id, label, date, daily_distance_km, daily_duration_h FROM daily"
)
TRIP_TOTALS_SQL = _with(*_SEGMENT_CHAIN, _TRIP_TOTALS) + (
    "SELECT user_id, label, label_id, total_distance_km, total_duration_h FROM trip_totals"
)
DAILY_STATISTICS_SQL = _with(*_SEGMENT_CHAIN, _DAILY) + """
SELECT user_id, label,
       max(daily_distance_km) AS max_daily_distance_km,
       min(daily_distance_km) AS min_daily_distance_km,
       avg(daily_distance_km) AS avg_daily_distance_km,
       max(daily_s) / 3600.0 AS max_daily_duration_h,
       min(daily_s) / 3600.0 AS min_daily_duration_h,
       sum(daily_s) / (count(*) * 3600.0) AS avg_daily_duration_h
FROM daily GROUP BY user_id, label ORDER BY user_id, label"""
TRIP_STATISTICS_SQL = _with(*_SEGMENT_CHAIN, _TRIP_TOTALS) + """
SELECT user_id, label,
       count(label_id) AS number_of_trips,
       min(total_distance_km) AS min_trip_km,
       max(total_distance_km) AS max_trip_km,
       avg(total_distance_km) AS avg_trip_km,
       max(total_s) / 3600.0 AS max_trip_duration_h,
       min(total_s) / 3600.0 AS min_trip_duration_h,
       sum(total_s) / (count(*) * 3600.0) AS avg_trip_duration_h
FROM trip_totals GROUP BY user_id, label ORDER BY user_id, label"""
TRIP_STATISTICS_PREVIEW_SQL = TRIP_STATISTICS_SQL + "\nLIMIT 5"
MODE_CATALOGUE_SQL = _with(_SCANNED_INTERVALS, _VALID_INTERVALS) + (
    "SELECT DISTINCT label FROM valid_intervals ORDER BY label"
)

_JOB_CLASS = """CASE WHEN job IN ('daily_statistics', 'ds') THEN 'DailyStatisticsJob'
            WHEN job IN ('transportation_statistics', 'ts') THEN 'TransportationStatisticsJob'
            WHEN job IN ('transportation_modes', 'tm') THEN 'TransportationModesJob' END"""

JOB_DISPATCH_SQL = f"""
SELECT run_id, {_JOB_CLASS} AS job_class, input_dir, output_dir, debug FROM job_runs"""

RUN_FOLDERS_SQL = f"""
WITH d AS (
  SELECT run_id, {_JOB_CLASS} AS job_class, output_dir, requested_at FROM job_runs
), f AS (
  SELECT run_id, job_class, requested_at,
         regexp_replace(output_dir || '/' || job_class || '_'
                        || strftime(timezone('UTC', requested_at), '%y_%m_%dT%H_%M_%S'), '/{{2,}}', '/', 'g') AS folder
  FROM d WHERE job_class IS NOT NULL
)
SELECT run_id, job_class, folder,
       CASE WHEN row_number() OVER (PARTITION BY folder ORDER BY requested_at, run_id) = 1
            THEN 'written' ELSE 'exists' END AS status
FROM f"""

_SPEEDS = r"""
speeds AS (
  SELECT user_id, label, label_id, datetime, next_datetime, dist_part_km, time_part_h,
         CASE WHEN time_part_h <> 0 THEN dist_part_km / time_part_h END AS speed_kmh
  FROM segments
)"""

_ENDPOINTS = r"""
ordered AS (
  SELECT *,
         row_number() OVER (PARTITION BY user_id, label, label_id ORDER BY datetime, latitude, longitude) AS r_first,
         row_number() OVER (PARTITION BY user_id, label, label_id
                            ORDER BY datetime DESC, latitude DESC, longitude DESC) AS r_last
  FROM labelled
),
endpoints AS (
  SELECT o.user_id, o.label, o.label_id,
         o.datetime AS origin_time, o.latitude AS origin_lat, o.longitude AS origin_lon,
         d.datetime AS dest_time, d.latitude AS dest_lat, d.longitude AS dest_lon
  FROM ordered o JOIN ordered d
    ON o.user_id = d.user_id AND o.label_id = d.label_id AND o.label = d.label
  WHERE o.r_first = 1 AND d.r_last = 1
)"""

_WITH_SEGMENTS = _with(*_SEGMENT_CHAIN, _TRIP_TOTALS, _DAILY, _SPEEDS)

TRIP_IDLE_TIME_SQL = _WITH_SEGMENTS + """
SELECT t.user_id, t.label, t.label_id,
       (epoch(i.end_ts) - epoch(i.start_ts)) / 3600.0 AS span_h,
       t.total_s / 3600.0 AS moving_h,
       (epoch(i.end_ts) - epoch(i.start_ts) - t.total_s) / 3600.0 AS idle_h
FROM trip_totals t JOIN trips i ON t.user_id = i.user_id AND t.label_id = i.label_id"""

TRIP_DURATION_HISTOGRAM_SQL = _WITH_SEGMENTS + """
SELECT label,
       CASE WHEN total_s / 60.0 >= 120 THEN '120+' WHEN total_s / 60.0 >= 60 THEN '60-120'
            WHEN total_s / 60.0 >= 30 THEN '30-60' WHEN total_s / 60.0 >= 15 THEN '15-30'
            WHEN total_s / 60.0 >= 5 THEN '05-15' ELSE '00-05' END AS band,
       count(*) AS trips
FROM trip_totals GROUP BY 1, 2"""

TRIP_SPEEDS_SQL = _WITH_SEGMENTS + """
SELECT t.user_id, t.label, t.label_id, t.total_distance_km, t.total_duration_h,
       CASE WHEN t.total_s <> 0 THEN t.total_distance_km / t.total_duration_h END AS avg_speed_kmh,
       (SELECT max(s.speed_kmh) FROM speeds s
         WHERE s.user_id = t.user_id AND s.label = t.label AND s.label_id = t.label_id) AS max_segment_speed_kmh
FROM trip_totals t"""

TRIP_BOUNDING_BOXES_SQL = _with(*_POINT_CHAIN, *_INTERVAL_CHAIN, _LABELLED) + """
SELECT user_id, label, label_id, count(*) AS points,
       min(latitude) AS min_lat, max(latitude) AS max_lat, min(longitude) AS min_lon, max(longitude) AS max_lon
FROM labelled GROUP BY user_id, label, label_id"""

TRIP_ENDPOINTS_SQL = _with(*_POINT_CHAIN, *_INTERVAL_CHAIN, _LABELLED, _ENDPOINTS) + "SELECT * FROM endpoints"

OD_CELL_COUNTS_SQL = _with(*_SEGMENT_CHAIN, _TRIP_TOTALS, _ENDPOINTS) + """
SELECT e.label,
       CAST(floor(e.origin_lat * 100) AS INTEGER) AS origin_lat_cell,
       CAST(floor(e.origin_lon * 100) AS INTEGER) AS origin_lon_cell,
       CAST(floor(e.dest_lat * 100) AS INTEGER) AS dest_lat_cell,
       CAST(floor(e.dest_lon * 100) AS INTEGER) AS dest_lon_cell,
       count(*) AS trips
FROM endpoints e JOIN trip_totals t ON e.user_id = t.user_id AND e.label = t.label AND e.label_id = t.label_id
GROUP BY 1, 2, 3, 4, 5"""

CELL_ACTIVITY_SQL = _with(*_POINT_CHAIN) + """
SELECT CAST(floor(latitude * 100) AS INTEGER) AS lat_cell, CAST(floor(longitude * 100) AS INTEGER) AS lon_cell,
       count(*) AS points, count(DISTINCT user_id) AS users, min(datetime) AS first_seen, max(datetime) AS last_seen
FROM valid_points GROUP BY 1, 2"""

MODE_SPEED_PERCENTILES_SQL = _WITH_SEGMENTS + """
, ranked AS (
  SELECT label, speed_kmh,
         row_number() OVER (PARTITION BY label ORDER BY speed_kmh) AS rn,
         count(*) OVER (PARTITION BY label) AS n
  FROM speeds WHERE speed_kmh IS NOT NULL
)
SELECT label, max(n) AS segments,
       min(speed_kmh) FILTER (WHERE rn >= (n + 1) // 2) AS p50_kmh,
       min(speed_kmh) FILTER (WHERE rn >= (9 * n + 9) // 10) AS p90_kmh
FROM ranked GROUP BY label"""

IMPLAUSIBLE_SEGMENTS_SQL = _WITH_SEGMENTS + "SELECT * FROM speeds WHERE speed_kmh > 1000"

REPORT_RECONCILIATION_SQL = _WITH_SEGMENTS + """
, d AS (SELECT user_id, label, sum(daily_distance_km) AS daily_km, sum(daily_s) AS daily_s FROM daily GROUP BY 1, 2),
t AS (SELECT user_id, label, sum(total_distance_km) AS trip_km, sum(total_s) AS trip_s FROM trip_totals GROUP BY 1, 2)
SELECT coalesce(d.user_id, t.user_id) AS user_id, coalesce(d.label, t.label) AS label,
       d.daily_km, t.trip_km, d.daily_s / 3600.0 AS daily_h, t.trip_s / 3600.0 AS trip_h
FROM d FULL OUTER JOIN t ON d.user_id = t.user_id AND d.label = t.label"""

DISTANCE_ROLLUP_SQL = _WITH_SEGMENTS + """
SELECT CASE grouping(user_id, label) WHEN 0 THEN 'user_mode' WHEN 1 THEN 'user' ELSE 'all' END AS level,
       user_id, label, count(*) AS segments, sum(dist_part_km) AS km, sum(secs) / 3600.0 AS hours
FROM segments GROUP BY ROLLUP (user_id, label)"""

MONTHLY_MODE_SHARE_SQL = _WITH_SEGMENTS + """
, m AS (
  SELECT user_id, CAST(date_trunc('month', date) AS DATE) AS month, label, sum(dist_part_km) AS km
  FROM segments GROUP BY 1, 2, 3
)
SELECT user_id, month, label, km,
       CASE WHEN sum(km) OVER (PARTITION BY user_id, month) <> 0
            THEN km / sum(km) OVER (PARTITION BY user_id, month) END AS share
FROM m"""

ACTIVE_DAYS_SQL = _WITH_SEGMENTS + """
, d AS (SELECT DISTINCT user_id, date FROM segments),
r AS (SELECT user_id, date, date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY date) AS INTEGER) AS run FROM d),
s AS (SELECT user_id, run, count(*) AS streak FROM r GROUP BY 1, 2)
SELECT d2.user_id, d2.days, d2.first_day, d2.last_day, s2.longest_streak
FROM (SELECT user_id, count(*) AS days, min(date) AS first_day, max(date) AS last_day FROM d GROUP BY 1) d2
JOIN (SELECT user_id, max(streak) AS longest_streak FROM s GROUP BY 1) s2 ON d2.user_id = s2.user_id"""

CUMULATIVE_DISTANCE_SQL = _WITH_SEGMENTS + """
, d AS (SELECT user_id, date, sum(dist_part_km) AS day_km FROM segments GROUP BY 1, 2)
SELECT user_id, date, day_km,
       sum(day_km) OVER (PARTITION BY user_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_km
FROM d"""

HOURLY_MODE_PROFILE_SQL = _WITH_SEGMENTS + """
SELECT label, CAST(hour(datetime) AS INTEGER) AS hour, count(*) AS segments,
       sum(dist_part_km) AS km, sum(secs) / 3600.0 AS hours
FROM segments GROUP BY 1, 2"""

MONTHLY_TRIP_STATISTICS_SQL = _WITH_SEGMENTS + """
, first_days AS (SELECT user_id, label, label_id, min(date) AS first_date FROM segments GROUP BY 1, 2, 3)
SELECT t.user_id, t.label, CAST(date_trunc('month', f.first_date) AS DATE) AS month,
       count(*) AS number_of_trips, avg(t.total_distance_km) AS avg_trip_km,
       max(t.total_distance_km) AS max_trip_km, sum(t.total_s) / (count(*) * 3600.0) AS avg_trip_duration_h
FROM trip_totals t JOIN first_days f ON t.user_id = f.user_id AND t.label = f.label AND t.label_id = f.label_id
GROUP BY 1, 2, 3"""

LONGEST_TRIPS_SQL = _WITH_SEGMENTS + """
SELECT label, rank, user_id, label_id, total_distance_km, total_duration_h FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY label ORDER BY total_distance_km DESC, user_id, label_id) AS INTEGER) AS rank
  FROM trip_totals
) AS r WHERE rank <= 10"""

TOP_USERS_BY_DISTANCE_SQL = _WITH_SEGMENTS + """
, u AS (SELECT label, user_id, sum(dist_part_km) AS total_km, sum(secs) / 3600.0 AS total_h FROM segments GROUP BY 1, 2)
SELECT label, rank, user_id, total_km, total_h FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY label ORDER BY total_km DESC, user_id) AS INTEGER) AS rank FROM u
) AS r WHERE rank <= 10"""

CO_LOCATED_USERS_SQL = _with(*_POINT_CHAIN) + """
, c AS (
  SELECT DISTINCT CAST(floor(latitude * 1000) AS INTEGER) AS lat_cell, CAST(floor(longitude * 1000) AS INTEGER) AS lon_cell,
         date_trunc('minute', datetime) AS minute, user_id
  FROM valid_points
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_minutes
FROM c a JOIN c b ON a.lat_cell = b.lat_cell AND a.lon_cell = b.lon_cell AND a.minute = b.minute AND a.user_id < b.user_id
GROUP BY 1, 2"""

DUPLICATE_POINTS_SQL = _with(*_POINT_CHAIN) + """
SELECT user_id, trajectory_id, datetime, latitude, longitude, count(*) AS copies
FROM valid_points GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 2"""

TRACKING_GAPS_SQL = _with(*_POINT_CHAIN) + """
, t AS (SELECT DISTINCT user_id, trajectory_id, datetime FROM valid_points),
n AS (SELECT user_id, trajectory_id, datetime AS gap_start,
             lead(datetime) OVER (PARTITION BY user_id, trajectory_id ORDER BY datetime) AS gap_end FROM t)
SELECT user_id, trajectory_id, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_s
FROM n WHERE gap_end IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 300"""

TRAJECTORY_SUMMARY_SQL = _with(*_POINT_CHAIN) + r"""
, n AS (
  SELECT user_id, trajectory_id, datetime, latitude, longitude,
         lead(latitude) OVER w AS nlat, lead(longitude) OVER w AS nlon, lead(datetime) OVER w AS ndt
  FROM valid_points WINDOW w AS (PARTITION BY user_id, trajectory_id ORDER BY datetime, latitude, longitude)
),
m AS (
  SELECT user_id, trajectory_id,
         sin(radians(latitude)) * sin(radians(nlat))
           + cos(radians(latitude)) * cos(radians(nlat)) * cos(radians(longitude) - radians(nlon)) AS cosine,
         epoch(ndt) - epoch(datetime) AS secs
  FROM n WHERE ndt IS NOT NULL AND (latitude <> nlat OR longitude <> nlon)
),
mv AS (
  SELECT user_id, trajectory_id, sum(6371.0 * acos(cosine)) AS km, sum(secs) AS s
  FROM m WHERE cosine BETWEEN -1 AND 1 GROUP BY 1, 2
),
c AS (
  SELECT user_id, trajectory_id, count(*) AS points, min(datetime) AS first_time, max(datetime) AS last_time
  FROM valid_points GROUP BY 1, 2
)
SELECT c.user_id, c.trajectory_id, c.points, c.first_time, c.last_time,
       coalesce(mv.km, 0.0) AS moving_km, coalesce(mv.s / 3600.0, 0.0) AS moving_h
FROM c LEFT JOIN mv ON c.user_id = mv.user_id AND c.trajectory_id = mv.trajectory_id"""

UNLABELLED_POINTS_SQL = _with(*_POINT_CHAIN, _SCANNED_INTERVALS, _VALID_INTERVALS) + """
SELECT * FROM valid_points p WHERE NOT EXISTS (
  SELECT 1 FROM valid_intervals i WHERE i.user_id = p.user_id AND p.datetime BETWEEN i.start_ts AND i.end_ts)"""

LABEL_COVERAGE_SQL = _with(*_POINT_CHAIN, _SCANNED_INTERVALS, _VALID_INTERVALS) + """
, k AS (
  SELECT p.user_id, (SELECT count(*) FROM valid_intervals i
                      WHERE i.user_id = p.user_id AND p.datetime BETWEEN i.start_ts AND i.end_ts) AS k
  FROM valid_points p
)
SELECT user_id, count(*) AS points, count(*) FILTER (WHERE k >= 1) AS covered,
       count(*) FILTER (WHERE k >= 2) AS multiple,
       count(*) FILTER (WHERE k >= 1) / count(*) AS share
FROM k GROUP BY user_id"""

INVERTED_INTERVALS_SQL = _with(*_INTERVAL_CHAIN) + "SELECT * FROM trips WHERE start_ts > end_ts"

INTERVAL_CONFLICTS_SQL = _with(*_INTERVAL_CHAIN) + """
, f AS (SELECT * FROM trips WHERE start_ts <= end_ts)
SELECT a.user_id, a.label_id AS label_id_a, b.label_id AS label_id_b, a.label AS label_a, b.label AS label_b,
       CASE WHEN a.start_ts = b.start_ts AND a.end_ts = b.end_ts AND a.label = b.label THEN 'duplicate'
            WHEN a.end_ts = b.start_ts OR b.end_ts = a.start_ts THEN 'touching'
            ELSE 'overlapping' END AS kind
FROM f a JOIN f b ON a.user_id = b.user_id AND a.label_id < b.label_id
 AND a.start_ts <= b.end_ts AND b.start_ts <= a.end_ts"""

TRIP_CHAINS_SQL = _with(*_INTERVAL_CHAIN) + """
, f AS (SELECT * FROM trips WHERE start_ts <= end_ts),
p AS (SELECT *, max(end_ts) OVER (PARTITION BY user_id, label ORDER BY start_ts, end_ts, label_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM f),
g AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR start_ts > prev_end THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id, label ORDER BY start_ts, end_ts, label_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain FROM p)
SELECT user_id, label, min(start_ts) AS chain_start, max(end_ts) AS chain_end, count(*) AS trips
FROM g GROUP BY user_id, label, chain"""

MODE_TRANSITIONS_SQL = _with(*_INTERVAL_CHAIN) + """
, f AS (SELECT *, lead(label) OVER (PARTITION BY user_id ORDER BY start_ts, end_ts, label_id) AS to_label
        FROM trips WHERE start_ts <= end_ts)
SELECT label AS from_label, to_label, count(*) AS transitions FROM f WHERE to_label IS NOT NULL GROUP BY 1, 2"""

REJECTED_POINTS_SQL = r"""
WITH t AS (
  SELECT path, latitude, longitude, date_text, time_text,
         TRY_CAST(trim(latitude) AS DOUBLE) AS lat, TRY_CAST(trim(longitude) AS DOUBLE) AS lon,
         regexp_extract(path, '/(\d+)/Trajectory/(\d+)\.plt$', 1) AS user_id,
         CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(date_text, '%Y-%m-%d') END AS d,
         CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}')
               AND regexp_full_match(time_text, '\d{2}:\d{2}:\d{2}')
              THEN try_strptime(date_text || ' ' || time_text, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM track_points
), r AS (
  SELECT path, latitude, longitude, date_text, time_text,
         CASE WHEN NOT suffix(path, '.plt') THEN 'not_track_file'
              WHEN lat IS NULL OR lon IS NULL OR date_text IS NULL OR time_text IS NULL THEN 'unreadable'
              WHEN user_id = '' THEN 'no_user'
              WHEN d IS NULL OR ts IS NULL THEN 'bad_time'
              WHEN isnan(lat) OR isnan(lon) OR NOT (lat BETWEEN -90 AND 90) OR NOT (lon BETWEEN -180 AND 180)
                THEN 'out_of_range' END AS reason
  FROM t
)
SELECT * FROM r WHERE reason IS NOT NULL"""

REJECTED_INTERVALS_SQL = (
    r"""
WITH r AS (
  SELECT path, start_time, end_time, transportation_mode,
         CASE WHEN NOT (suffix(path, '/labels.txt') OR path = 'labels.txt') THEN 'not_label_file'
              WHEN start_time IS NULL OR end_time IS NULL OR transportation_mode IS NULL OR extra IS NOT NULL
                OR NOT ("""
    + _LABEL_TIME.format(c="start_time")
    + ") OR NOT ("
    + _LABEL_TIME.format(c="end_time")
    + r""") THEN 'malformed'
              WHEN regexp_extract(path, '/(\d+)/labels\.txt$', 1) = '' THEN 'no_user'
              WHEN transportation_mode = '' THEN 'empty_mode' END AS reason
  FROM trip_labels
)
SELECT * FROM r WHERE reason IS NOT NULL"""
)

INGEST_AUDIT_SQL = _with(_SCANNED_POINTS, _SCANNED_INTERVALS) + """
, p AS (
  SELECT user_id, count(*) AS point_lines,
         count(*) FILTER (WHERE NOT isnan(latitude) AND NOT isnan(longitude) AND latitude BETWEEN -90 AND 90
                          AND longitude BETWEEN -180 AND 180 AND date IS NOT NULL AND datetime IS NOT NULL
                          AND user_id <> '') AS valid_points
  FROM scanned_points GROUP BY 1
), i AS (
  SELECT user_id, count(*) AS interval_lines, count(*) FILTER (WHERE user_id <> '' AND label <> '') AS valid_intervals
  FROM scanned_intervals GROUP BY 1
)
SELECT coalesce(p.user_id, i.user_id) AS user_id, coalesce(point_lines, 0) AS point_lines,
       coalesce(valid_points, 0) AS valid_points, coalesce(interval_lines, 0) AS interval_lines,
       coalesce(valid_intervals, 0) AS valid_intervals
FROM p FULL OUTER JOIN i ON p.user_id = i.user_id"""

HOURLY_ACTIVITY_SQL = _with(*_POINT_CHAIN) + """
SELECT user_id, date_trunc('hour', datetime) AS window_start, count(*) AS points,
       min(datetime) AS first_time, max(datetime) AS last_time
FROM valid_points GROUP BY 1, 2"""

POINT_SESSIONS_SQL = _with(*_POINT_CHAIN) + """
, g AS (
  SELECT user_id, datetime,
         CASE WHEN lag(datetime) OVER (PARTITION BY user_id ORDER BY datetime) IS NULL
                OR epoch(datetime) - epoch(lag(datetime) OVER (PARTITION BY user_id ORDER BY datetime)) >= 1800
              THEN 1 ELSE 0 END AS starts
  FROM valid_points
), s AS (
  SELECT user_id, datetime,
         sum(starts) OVER (PARTITION BY user_id ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM g
)
SELECT user_id, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS points
FROM s GROUP BY user_id, session"""

STREAM_MODE_CATALOGUE_SQL = _with(_SCANNED_INTERVALS, _VALID_INTERVALS) + (
    "SELECT label, min(start_ts) AS first_seen FROM valid_intervals GROUP BY label"
)

POINT_PATH_IDS_SQL = r"""
SELECT DISTINCT path,
       regexp_extract(path, '/(\d+)/Trajectory/(\d+)\.plt$', 1) AS user_id,
       regexp_extract(path, '/(\d+)/Trajectory/(\d+)\.plt$', 2) AS trajectory_id
FROM track_points"""

INTERVAL_PATH_USER_SQL = r"""
SELECT DISTINCT path, regexp_extract(path, '/(\d+)/labels\.txt$', 1) AS user_id FROM trip_labels"""

PARSE_DATE_SQL = r"""
SELECT DISTINCT date_text,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}')
            THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS date
FROM track_points WHERE date_text IS NOT NULL"""

PARSE_TIMESTAMP_SQL = r"""
SELECT DISTINCT date_text, time_text,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') AND regexp_full_match(time_text, '\d{2}:\d{2}:\d{2}')
            THEN try_strptime(date_text || ' ' || time_text, '%Y-%m-%d %H:%M:%S') END AS datetime
FROM track_points WHERE date_text IS NOT NULL AND time_text IS NOT NULL"""

NEXT_POINT_SQL = _with(*_SEGMENT_CHAIN) + "SELECT * FROM paired"

VALID_MEASURES_SQL = _with(*_SEGMENT_CHAIN) + """
SELECT user_id, label, label_id, latitude, longitude, date, datetime, next_latitude, next_longitude, next_datetime,
       CASE WHEN cosine BETWEEN -1 AND 1 THEN 6371.0 * acos(cosine) ELSE CAST('NaN' AS DOUBLE) END AS dist_part_km,
       secs / 3600.0 AS time_part_h,
       cosine BETWEEN -1 AND 1 AS measures_valid
FROM measured"""

MOVING_PAIRS_SQL = _with(*_SEGMENT_CHAIN) + """
SELECT user_id, label, label_id, latitude, longitude, date, datetime, next_latitude, next_longitude, next_datetime,
       CASE WHEN cosine BETWEEN -1 AND 1 THEN 6371.0 * acos(cosine) ELSE CAST('NaN' AS DOUBLE) END AS dist_part_km,
       secs / 3600.0 AS time_part_h
FROM measured"""

SEGMENT_DISTANCE_SQL = _with(*_SEGMENT_CHAIN) + (
    "SELECT user_id, label, label_id, datetime, next_datetime, dist_part_km FROM segments"
)
SEGMENT_DURATION_SQL = _with(*_SEGMENT_CHAIN) + (
    "SELECT user_id, label, label_id, datetime, next_datetime, time_part_h FROM segments"
)

TRIP_SEGMENT_GAPS_SQL = _with(*_SEGMENT_CHAIN) + """
, p AS (
  SELECT user_id, label, label_id, next_datetime,
         epoch(lead(datetime) OVER (PARTITION BY user_id, label, label_id ORDER BY datetime, next_datetime))
           - epoch(next_datetime) AS pause_s
  FROM segments
)
, m AS (SELECT user_id, label, label_id, count(*) AS segments, max(pause_s) AS max_pause FROM p GROUP BY 1, 2, 3)
SELECT m.user_id, m.label, m.label_id, m.segments, CAST(m.max_pause AS BIGINT) AS max_pause_s,
       (SELECT min(p.next_datetime) FROM p WHERE p.user_id = m.user_id AND p.label = m.label
          AND p.label_id = m.label_id AND p.pause_s = m.max_pause) AS max_pause_start
FROM m"""

JOURNEYS_SQL = _with(*_SEGMENT_CHAIN, _TRIP_TOTALS, """
forward AS (
  SELECT *, max(end_ts) OVER (PARTITION BY user_id ORDER BY start_ts, end_ts, label_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended
  FROM trips WHERE start_ts <= end_ts
)""", """
placed AS (
  SELECT *, sum(CASE WHEN start_ts <= ended + INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
              OVER (PARTITION BY user_id ORDER BY start_ts, end_ts, label_id) AS journey
  FROM forward
)""", """
changes AS (
  SELECT *, lag(label) OVER (PARTITION BY user_id, journey ORDER BY start_ts, end_ts, label_id) AS label_before
  FROM placed
)""") + """
SELECT c.user_id, min(start_ts) AS journey_start, max(end_ts) AS journey_end, count(*) AS trips,
       string_agg(c.label, '>' ORDER BY start_ts, end_ts, c.label_id)
         FILTER (WHERE label_before IS DISTINCT FROM c.label) AS modes,
       coalesce(sum(total_distance_km), 0.0) AS km, coalesce(sum(total_s), 0) / 3600.0 AS moving_h
FROM changes c LEFT JOIN trip_totals t ON c.user_id = t.user_id AND c.label_id = t.label_id
GROUP BY c.user_id, journey"""

_FLOW_CELLS = "[" + ", ".join(
    f"CAST(floor({place} * {{n}}) AS INTEGER)" for place in ("origin_lat", "origin_lon", "dest_lat", "dest_lon")
) + "]"
_FLOWS = "SELECT {n} AS cells_per_degree, c{n}[1], c{n}[2], c{n}[3], c{n}[4], trips, users FROM flows{n}"
_FLOW_STEP = """
flows{n} AS (
  SELECT c{n}, count(*) AS trips, count(DISTINCT user_id) AS users FROM {source} GROUP BY c{n} HAVING users >= 5
),
left{n} AS (SELECT * FROM {source} ANTI JOIN flows{n} USING (c{n}))"""
PUBLISHABLE_FLOWS_SQL = _with(
    *_POINT_CHAIN,
    *_INTERVAL_CHAIN,
    _LABELLED,
    _ENDPOINTS,
    "\nends AS (SELECT user_id, "
    + ", ".join(f"{_FLOW_CELLS.format(n=n)} AS c{n}" for n in (100, 10, 1))
    + " FROM endpoints)",
    _FLOW_STEP.format(n=100, source="ends"),
    _FLOW_STEP.format(n=10, source="left100"),
    _FLOW_STEP.format(n=1, source="left10"),
) + " UNION ALL ".join(_FLOWS.format(n=n) for n in (100, 10, 1))

HABITUAL_ROUTES_SQL = _with(*_POINT_CHAIN, *_INTERVAL_CHAIN, _LABELLED, """
ground AS (
  SELECT DISTINCT user_id, label_id, label, floor(latitude * 200) AS a, floor(longitude * 200) AS b FROM labelled
)""", """
sizes AS (SELECT user_id, label_id, label, count(*) AS cells FROM ground GROUP BY ALL)""", """
shared AS (
  SELECT x.user_id, x.label_id AS l, y.label_id AS r, count(*) AS n
  FROM ground x JOIN ground y ON x.user_id = y.user_id AND x.a = y.a AND x.b = y.b GROUP BY ALL
)""", """
alike AS (
  SELECT s.user_id, l, r FROM shared s
  JOIN sizes x ON s.user_id = x.user_id AND l = x.label_id
  JOIN sizes y ON s.user_id = y.user_id AND r = y.label_id
  WHERE 2 * n >= x.cells + y.cells - n
)""", """
reach AS (
  SELECT * FROM alike
  UNION SELECT p.user_id, p.l, q.r FROM reach p JOIN alike q ON p.user_id = q.user_id AND p.r = q.l
)""").replace("WITH", "WITH RECURSIVE", 1) + """
SELECT s.user_id, s.label_id, s.label, min(r) AS route_id, count(*) AS trips, any_value(cells) AS cells
FROM reach JOIN sizes s ON reach.user_id = s.user_id AND l = s.label_id
GROUP BY s.user_id, s.label_id, s.label HAVING count(*) >= 2"""

# A quarter of the tile before for each digit: 0 south-west, 1 south-east, 2 north-west, 3 north-east.
TILED_ARCHIVE_SQL = _with(*_POINT_CHAIN, """
placed AS (
  SELECT datetime, lpad(CAST(
    2 * CAST(bin(least(CAST(floor((latitude + 90) / 180 * 1048576) AS BIGINT), 1048575)) AS HUGEINT)
    + CAST(bin(least(CAST(floor((longitude + 180) / 360 * 1048576) AS BIGINT), 1048575)) AS HUGEINT) AS VARCHAR), 20, '0') AS digits
  FROM valid_points
)""", """
crowded AS (
  SELECT level, left(digits, level) AS beginning
  FROM placed, range(0, 20) AS levels(level) GROUP BY 1, 2 HAVING count(*) > 10000
)""", """
tiled AS (
  SELECT 't' || left(digits, (SELECT count(*) FROM crowded WHERE left(digits, level) = beginning)) AS tile, datetime FROM placed
)""") + """
SELECT tile, count(*) AS points, min(datetime) AS first_time, max(datetime) AS last_time FROM tiled GROUP BY tile
"""

LIVE_DAILY_DISTANCE_SQL = _with(_SCANNED_POINTS.replace("FROM track_points", "FROM track_feed"), _VALID_POINTS, """
followed AS (
  SELECT *, lead(struct_pack(t := datetime, lat := latitude, lon := longitude))
            OVER (PARTITION BY user_id, trajectory_id ORDER BY datetime, latitude, longitude) AS n
  FROM (SELECT DISTINCT user_id, trajectory_id, date, datetime, latitude, longitude FROM valid_points)
)""", """
measured AS (
  SELECT user_id, date, epoch(n.t) - epoch(datetime) AS seconds,
         sin(radians(latitude)) * sin(radians(n.lat))
         + cos(radians(latitude)) * cos(radians(n.lat)) * cos(radians(longitude) - radians(n.lon)) AS cosine
  FROM followed WHERE n IS NOT NULL AND (latitude <> n.lat OR longitude <> n.lon)
)""") + """
SELECT user_id, date, sum(6371 * acos(cosine)) AS km, sum(seconds) / 3600 AS moving_h
FROM measured WHERE cosine <= 1 GROUP BY user_id, date
"""
