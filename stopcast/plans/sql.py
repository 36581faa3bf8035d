"""Independent SQL (DuckDB dialect) of the queries whose result SQL can state.

Each statement reads the raw text tables ``vehicle_positions`` and
``route_stops`` (and ``position_updates``) and spells out the same semantics
as the DataFrame code: cleaning, haversine distance, tie rules and local time.
They exist to test the Spark queries against an independent engine.
Differences between the engines are handled explicitly: integers are only
cast from integer text (DuckDB would round '12.7'), day of week is shifted to
1 = Sunday, NULL ordering is always spelled out.
"""

from __future__ import annotations


def _txt(c: str) -> str:
    return f"NULLIF(TRIM(REPLACE({c}, '\"', ''), ' '), '')"


def _int(c: str) -> str:
    t = _txt(c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def _dbl(c: str) -> str:
    return f"TRY_CAST({_txt(c)} AS DOUBLE)"


def _ts(c: str) -> str:
    t = _txt(c)
    s = f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"
    return f"CASE WHEN {s} BETWEEN -62135596800 AND 253402300799 THEN make_timestamp({s} * 1000000) END"


def _hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin(radians({lon2} - {lon1}) / 2), 2))")
    return f"(12742000.0 * asin(sqrt(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)))"


def _clean_pings(table: str) -> str:
    return f"""SELECT {_txt('id')} AS id, {_txt('system_time')} AS system_time, {_int('trip_id')} AS trip_id,
  {_int('stop_id')} AS stop_id, {_int('route_id')} AS route_id, {_int('start_date')} AS start_date,
  {_txt('start_time')} AS start_time, {_int('vehicle_id')} AS vehicle_id, {_txt('label')} AS label,
  {_dbl('latitude')} AS latitude, {_dbl('longitude')} AS longitude, {_dbl('bearing')} AS bearing,
  {_txt('current_status')} AS current_status, {_txt('schedule_relationship')} AS schedule_relationship,
  {_ts('vehicle_timestamp')} AS vehicle_timestamp
FROM {table}"""


CLEAN_STOPS = f"""SELECT {_int('route_id')} AS route_id, {_int('stop_id')} AS stop_id, {_int('sequence')} AS sequence,
  {_dbl('stop_lat')} AS stop_lat, {_dbl('stop_lon')} AS stop_lon, {_txt('stop_name')} AS stop_name
FROM route_stops"""

PING_COLS = ("id, system_time, trip_id, stop_id, route_id, start_date, start_time, vehicle_id, label, "
             "latitude, longitude, bearing, current_status, schedule_relationship, vehicle_timestamp")
SNAP_PING_COLS = ("id, system_time, trip_id, route_id, start_date, start_time, vehicle_id, label, "
                  "latitude, longitude, bearing, current_status, schedule_relationship, vehicle_timestamp")
TIE = ", ".join(f"p.{c} ASC NULLS LAST" for c in [
    "id", "system_time", "route_id", "start_date", "start_time", "vehicle_id", "label", "latitude",
    "longitude", "bearing", "current_status", "schedule_relationship"])

BASE = f"WITH pings AS ({_clean_pings('vehicle_positions')}),\nstops AS ({CLEAN_STOPS})"


def _snap_ctes(source: str = "pings", radius: float | None = None) -> str:
    limit = f" AND d <= {radius}" if radius is not None else ""
    cand = f"""cand AS (
  SELECT p.id, p.system_time, p.trip_id, p.route_id, p.start_date, p.start_time, p.vehicle_id, p.label,
    p.latitude, p.longitude, p.bearing, p.current_status, p.schedule_relationship, p.vehicle_timestamp,
    s.stop_id, s.sequence, s.stop_lat, s.stop_lon, s.stop_name,
    {_hav('p.latitude', 'p.longitude', 's.stop_lat', 's.stop_lon')} AS d
  FROM {source} p JOIN stops s ON p.route_id = s.route_id
  WHERE p.trip_id IS NOT NULL AND p.vehicle_timestamp IS NOT NULL)"""
    snapped = f"""snapped AS (
  SELECT {SNAP_PING_COLS}, stop_id, sequence, stop_lat, stop_lon, stop_name, d AS distance_to_stop FROM (
    SELECT p.*, row_number() OVER (PARTITION BY p.trip_id, p.vehicle_timestamp
      ORDER BY p.d ASC, p.sequence ASC NULLS LAST, {TIE}, p.stop_id ASC NULLS LAST,
        p.stop_lat ASC NULLS LAST, p.stop_lon ASC NULLS LAST, p.stop_name ASC NULLS LAST) AS rn
    FROM cand p WHERE p.d IS NOT NULL AND NOT isnan(p.d){limit}) WHERE rn = 1)"""
    return f"{cand},\n{snapped}"


ARRIVALS_CTE = """arrivals AS (
  SELECT trip_id, route_id, sequence, stop_id, stop_name, stop_lat, stop_lon, distance_to_stop,
         vehicle_timestamp AS arrival_time FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id, sequence
      ORDER BY distance_to_stop ASC, vehicle_timestamp ASC) AS rn
    FROM snapped WHERE distance_to_stop <= 200.0) WHERE rn = 1)"""

LINKS_CTE = """paired AS (
  SELECT *, lead(sequence) OVER (PARTITION BY trip_id ORDER BY sequence) AS to_sequence,
            lead(arrival_time) OVER (PARTITION BY trip_id ORDER BY sequence) AS next_time
  FROM arrivals WHERE sequence IS NOT NULL),
links AS (
  SELECT trip_id, route_id, arrival_time, distance_to_stop, sequence AS from_sequence, to_sequence,
         CAST(to_sequence - sequence AS INTEGER) AS sequence_gap,
         CAST(epoch(next_time) - epoch(arrival_time) AS DOUBLE) / (to_sequence - sequence) AS link_travel_time
  FROM paired WHERE to_sequence IS NOT NULL AND epoch(next_time) - epoch(arrival_time) >= 0)"""

HISTORY_CTE = """history AS (
  SELECT route_id, from_sequence, to_sequence, avg(link_travel_time) AS avg_travel_time,
         stddev_samp(link_travel_time) AS std_travel_time, min(link_travel_time) AS min_travel_time,
         max(link_travel_time) AS max_travel_time, count(*) AS sample_count
  FROM links GROUP BY route_id, from_sequence, to_sequence)"""

# Local time of the feed is UTC+05:30 (19,800 s).
TEMPORAL_CTE = """timed AS (
  SELECT *, CAST(floor(((epoch(arrival_time) + 19800) % 86400 + 86400) % 86400 / 3600) AS INTEGER) AS hour,
         CAST(((floor((epoch(arrival_time) + 19800) / 86400) + 4) % 7 + 7) % 7 + 1 AS INTEGER) AS weekday
  FROM links),
temporal AS (
  SELECT *, CASE WHEN weekday IN (1, 7) THEN 1 ELSE 0 END AS is_weekend FROM timed)"""

FEATURES_CTE = """features AS (
  SELECT t.trip_id, t.route_id, t.from_sequence, t.to_sequence, t.hour, t.weekday, t.is_weekend,
         t.distance_to_stop, h.avg_travel_time,
         CASE WHEN h.std_travel_time IS NULL OR isnan(h.std_travel_time) THEN 0.0 ELSE h.std_travel_time END
           AS std_travel_time,
         h.min_travel_time, h.max_travel_time, h.sample_count, t.link_travel_time
  FROM temporal t LEFT JOIN history h
    ON t.route_id = h.route_id AND t.from_sequence = h.from_sequence AND t.to_sequence = h.to_sequence)"""

# Trip split: first 8 hex digits of md5('42:<trip_id>') below 0.8 * 2^32.
SPLIT_EXPR = ("CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(trip_id AS VARCHAR)), 1, 8)) AS UBIGINT) "
              "< 0.8 * 4294967296 THEN 'train' ELSE 'test' END")

CHAIN = f"{BASE},\n{_snap_ctes()},\n{ARRIVALS_CTE},\n{LINKS_CTE}"
FULL_CHAIN = f"{CHAIN},\n{HISTORY_CTE},\n{TEMPORAL_CTE},\n{FEATURES_CTE}"

EXPLORATION_PINGS = """filtered AS (
  SELECT DISTINCT * FROM pings
  WHERE schedule_relationship IN ('SCHEDULED', 'ADDED')
    AND route_id IN (SELECT route_id FROM stops WHERE route_id IS NOT NULL))"""

STANDARDIZE_PINGS_SQL = _clean_pings("vehicle_positions")
STANDARDIZE_STOPS_SQL = CLEAN_STOPS
FILTER_SCHEDULE_SQL = f"{BASE}\nSELECT * FROM pings WHERE schedule_relationship IN ('SCHEDULED', 'ADDED')"
FILTER_VALID_ROUTES_SQL = f"{BASE}\nSELECT * FROM pings WHERE route_id IN (SELECT route_id FROM stops WHERE route_id IS NOT NULL)"
DEDUP_PINGS_SQL = f"{BASE}\nSELECT DISTINCT * FROM pings"
DUPLICATE_KEYS_SQL = f"""{BASE}
SELECT trip_id, vehicle_timestamp, count(*) AS count FROM pings GROUP BY trip_id, vehicle_timestamp HAVING count(*) > 1"""
ROW_AND_DISTINCT_COUNTS_SQL = f"""{BASE}
SELECT count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM pings)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pings)) AS duplicate_rows,
       count(DISTINCT route_id) AS distinct_routes FROM pings"""
SCHEDULE_STATUS_COUNTS_SQL = f"""{BASE}
SELECT start_date, schedule_relationship, count(*) AS rows, count(DISTINCT trip_id) AS trips
FROM pings GROUP BY start_date, schedule_relationship"""
TRIP_ID_REUSE_SQL = f"""{BASE}
SELECT trip_id, count(DISTINCT start_date) AS service_days, min(start_date) AS first_date,
       max(start_date) AS last_date, count(*) AS rows
FROM pings WHERE trip_id IS NOT NULL AND start_date IS NOT NULL GROUP BY trip_id HAVING count(DISTINCT start_date) > 1"""
UNKNOWN_ROUTE_PINGS_SQL = f"""{BASE}
SELECT route_id, count(*) AS rows, count(DISTINCT trip_id) AS trips, min(vehicle_timestamp) AS first_seen,
       max(vehicle_timestamp) AS last_seen
FROM pings WHERE route_id IS NULL OR route_id NOT IN (SELECT route_id FROM stops WHERE route_id IS NOT NULL)
GROUP BY route_id"""
TRIP_REPORT_GAPS_SQL = f"""{BASE},
ts AS (SELECT DISTINCT trip_id, vehicle_timestamp FROM pings WHERE trip_id IS NOT NULL AND vehicle_timestamp IS NOT NULL),
nx AS (SELECT trip_id, vehicle_timestamp AS gap_start,
              lead(vehicle_timestamp) OVER (PARTITION BY trip_id ORDER BY vehicle_timestamp) AS gap_end FROM ts)
SELECT trip_id, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds
FROM nx WHERE gap_end IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 300"""
ROUTE_STOP_GEOMETRY_SQL = f"""{BASE},
located AS (SELECT DISTINCT * FROM stops WHERE route_id IS NOT NULL AND stop_id IS NOT NULL AND sequence IS NOT NULL
            AND stop_lat IS NOT NULL AND stop_lon IS NOT NULL),
nx AS (SELECT *, lead(sequence) OVER w AS to_sequence, lead(stop_id) OVER w AS to_stop_id,
              lead(stop_lat) OVER w AS lat2, lead(stop_lon) OVER w AS lon2
       FROM located WINDOW w AS (PARTITION BY route_id ORDER BY sequence, stop_id, stop_lat, stop_lon, stop_name))
SELECT route_id, sequence AS from_sequence, to_sequence, stop_id AS from_stop_id, to_stop_id,
       {_hav('stop_lat', 'stop_lon', 'lat2', 'lon2')} AS metres
FROM nx WHERE to_sequence IS NOT NULL"""
CANDIDATE_STOPS_SQL = f"""{BASE}
SELECT p.id, p.system_time, p.trip_id, p.route_id, p.start_date, p.start_time, p.vehicle_id, p.label,
  p.latitude, p.longitude, p.bearing, p.current_status, p.schedule_relationship, p.vehicle_timestamp,
  s.stop_id, s.sequence, s.stop_lat, s.stop_lon, s.stop_name,
  {_hav('p.latitude', 'p.longitude', 's.stop_lat', 's.stop_lon')} AS distance_to_stop
FROM pings p JOIN stops s ON p.route_id = s.route_id"""
SNAP_TO_STOPS_SQL = f"{BASE},\n{_snap_ctes()}\nSELECT * FROM snapped"
CLEAN_AND_SNAP_SQL = f"{BASE},\n{EXPLORATION_PINGS},\n{_snap_ctes('filtered')}\nSELECT * FROM snapped"
EXTRACT_ARRIVALS_SQL = f"{BASE},\n{_snap_ctes()},\n{ARRIVALS_CTE}\nSELECT * FROM arrivals"
ARRIVALS_JOB_SQL = f"{BASE},\n{EXPLORATION_PINGS},\n{_snap_ctes('filtered')},\n{ARRIVALS_CTE}\nSELECT * FROM arrivals"
LINK_TRAVEL_TIMES_SQL = f"{CHAIN}\nSELECT * FROM links"
LINK_HISTORY_SQL = f"{CHAIN},\n{HISTORY_CTE}\nSELECT * FROM history"
LINK_HISTORY_JOB_SQL = (
    f"{BASE},\nsched AS (SELECT * FROM pings WHERE schedule_relationship IN ('SCHEDULED', 'ADDED')),\n"
    f"{_snap_ctes('sched')},\n{ARRIVALS_CTE},\n{LINKS_CTE},\n{HISTORY_CTE}\nSELECT * FROM history"
)
ORDERED_PREVIEW_SQL = (f"{BASE},\n{_snap_ctes()},\n{ARRIVALS_CTE}\nSELECT trip_id, route_id, sequence, stop_id, "
                       "stop_name, arrival_time FROM arrivals ORDER BY trip_id, sequence LIMIT 20")
TRIP_TRAVEL_TIMES_SQL = f"""{BASE},\n{_snap_ctes()},\n{ARRIVALS_CTE}
SELECT trip_id, route_id, min(sequence) AS first_sequence, max(sequence) AS last_sequence,
       arg_min(arrival_time, sequence) AS first_arrival, arg_max(arrival_time, sequence) AS last_arrival,
       count(*) AS arrivals,
       CAST(epoch(arg_max(arrival_time, sequence)) - epoch(arg_min(arrival_time, sequence)) AS BIGINT) AS running_seconds
FROM arrivals GROUP BY trip_id, route_id"""
STOP_HEADWAYS_SQL = f"""{BASE},\n{_snap_ctes()},\n{ARRIVALS_CTE},
hw AS (SELECT route_id, sequence, trip_id, arrival_time,
              lag(trip_id) OVER w AS prev_trip_id, lag(arrival_time) OVER w AS prev_time
       FROM arrivals WINDOW w AS (PARTITION BY route_id, sequence ORDER BY arrival_time, trip_id))
SELECT route_id, sequence, trip_id, arrival_time, prev_trip_id,
       CAST(epoch(arrival_time) - epoch(prev_time) AS BIGINT) AS headway_seconds
FROM hw WHERE prev_time IS NOT NULL"""
TRIP_STOP_COVERAGE_SQL = f"""{BASE},\n{_snap_ctes()},\n{ARRIVALS_CTE},
rs AS (SELECT route_id, count(DISTINCT sequence) AS route_stops FROM stops
       WHERE route_id IS NOT NULL AND sequence IS NOT NULL GROUP BY route_id),
pt AS (SELECT trip_id, route_id, count(*) AS arrivals FROM arrivals GROUP BY trip_id, route_id)
SELECT pt.trip_id, pt.route_id, pt.arrivals, coalesce(rs.route_stops, 0) AS route_stops,
       CAST(pt.arrivals AS DOUBLE) / rs.route_stops AS coverage
FROM pt LEFT JOIN rs ON pt.route_id = rs.route_id"""
STOP_DWELL_TIMES_SQL = f"""{BASE},\n{_snap_ctes()}
SELECT trip_id, sequence, arg_min(route_id, vehicle_timestamp) AS route_id, arg_min(stop_id, vehicle_timestamp) AS stop_id,
       min(vehicle_timestamp) AS first_seen, max(vehicle_timestamp) AS last_seen, count(*) AS pings,
       CAST(epoch(max(vehicle_timestamp)) - epoch(min(vehicle_timestamp)) AS BIGINT) AS dwell_seconds
FROM snapped WHERE distance_to_stop <= 50.0 GROUP BY trip_id, sequence"""
ROUTE_DAILY_LINKS_SQL = f"""{CHAIN}
SELECT route_id, CAST(make_timestamp((CAST(epoch(arrival_time) AS BIGINT) + 19800) * 1000000) AS DATE) AS service_day,
       count(DISTINCT trip_id) AS trips, count(*) AS links, avg(link_travel_time) AS mean_link_time,
       max(link_travel_time) AS max_link_time
FROM links GROUP BY ALL"""
TEMPORAL_FEATURES_SQL = f"{CHAIN},\n{TEMPORAL_CTE}\nSELECT * FROM temporal"
LINK_HOURLY_PROFILE_SQL = f"""{CHAIN},\n{TEMPORAL_CTE}
SELECT route_id, from_sequence, to_sequence, hour, count(*) AS samples, avg(link_travel_time) AS avg_travel_time,
       stddev_samp(link_travel_time) AS std_travel_time, min(link_travel_time) AS min_travel_time,
       max(link_travel_time) AS max_travel_time
FROM temporal GROUP BY route_id, from_sequence, to_sequence, hour"""
JOIN_HISTORY_SQL = f"""{CHAIN},\n{HISTORY_CTE}
SELECT l.*, h.avg_travel_time, h.std_travel_time, h.min_travel_time, h.max_travel_time, h.sample_count
FROM links l LEFT JOIN history h
  ON l.route_id = h.route_id AND l.from_sequence = h.from_sequence AND l.to_sequence = h.to_sequence"""
FEATURE_TABLE_SQL = f"{FULL_CHAIN}\nSELECT * FROM features"
SPLIT_BY_TRIP_SQL = f"{FULL_CHAIN}\nSELECT DISTINCT trip_id, {SPLIT_EXPR} AS split FROM features WHERE trip_id IS NOT NULL"
PREPARE_TRAIN_TEST_SQL = f"""{FULL_CHAIN}
SELECT route_id, from_sequence, to_sequence, hour, weekday, is_weekend, distance_to_stop, avg_travel_time,
       std_travel_time, min_travel_time, max_travel_time, sample_count, link_travel_time, {SPLIT_EXPR} AS split
FROM (SELECT DISTINCT * FROM features WHERE trip_id IS NOT NULL)"""
NUMERIC_SUMMARY_SQL = f"""{FULL_CHAIN}
SELECT 'link_travel_time' AS subject, count(link_travel_time) AS count, avg(link_travel_time) AS mean,
       stddev_samp(link_travel_time) AS stddev, min(link_travel_time) AS min, max(link_travel_time) AS max FROM features
UNION ALL
SELECT 'distance_to_stop', count(distance_to_stop), avg(distance_to_stop), stddev_samp(distance_to_stop),
       min(distance_to_stop), max(distance_to_stop) FROM features"""
SAMPLE_COUNT_DISTRIBUTION_SQL = f"{FULL_CHAIN}\nSELECT sample_count, count(*) AS rows FROM features GROUP BY sample_count"
LINK_DELAY_ANOMALIES_SQL = f"""{FULL_CHAIN}
SELECT trip_id, route_id, from_sequence, to_sequence, link_travel_time, avg_travel_time, std_travel_time,
       (link_travel_time - avg_travel_time) / std_travel_time AS z
FROM features WHERE sample_count >= 5 AND std_travel_time > 0
  AND link_travel_time > avg_travel_time + 3 * std_travel_time"""
REGRESSION_METRICS_SQL = f"""{FULL_CHAIN},
test AS (SELECT * FROM (SELECT DISTINCT * FROM features WHERE trip_id IS NOT NULL) WHERE {SPLIT_EXPR} = 'test'
         AND avg_travel_time IS NOT NULL AND link_travel_time IS NOT NULL)
SELECT sqrt(avg(pow(avg_travel_time - link_travel_time, 2))) AS rmse,
       avg(abs(avg_travel_time - link_travel_time)) AS mae,
       CASE WHEN var_pop(link_travel_time) > 0
            THEN 1 - sum(pow(avg_travel_time - link_travel_time, 2)) / (var_pop(link_travel_time) * count(*)) END AS r2,
       count(*) AS n
FROM test"""
FEED_LATENCY_PROFILE_SQL = f"""{BASE},
lagged AS (SELECT route_id,
  epoch(try_strptime(system_time || ' +05:30', '%Y-%m-%d %H:%M:%S %z')) - epoch(vehicle_timestamp) AS lag
  FROM (SELECT DISTINCT * FROM pings))
SELECT route_id, count(*) AS rows, count(*) FILTER (WHERE lag > 600) AS late_rows, avg(lag) AS mean_lag,
       CAST(max(lag) AS BIGINT) AS max_lag
FROM lagged WHERE lag IS NOT NULL GROUP BY route_id"""
GPS_JUMP_PINGS_SQL = f"""{BASE},
pts AS (SELECT DISTINCT trip_id, vehicle_timestamp, latitude, longitude FROM pings
        WHERE trip_id IS NOT NULL AND vehicle_timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
          AND NOT (latitude = 0 AND longitude = 0)),
single AS (SELECT * FROM pts WHERE (trip_id, vehicle_timestamp) IN (
           SELECT (trip_id, vehicle_timestamp) FROM pts GROUP BY trip_id, vehicle_timestamp HAVING count(*) = 1)),
prev AS (SELECT *, lag(vehicle_timestamp) OVER w AS pt, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
         FROM single WINDOW w AS (PARTITION BY trip_id ORDER BY vehicle_timestamp)),
sp AS (SELECT trip_id, vehicle_timestamp, latitude, longitude,
              CAST(epoch(vehicle_timestamp) - epoch(pt) AS BIGINT) AS gap_seconds,
              {_hav('plat', 'plon', 'latitude', 'longitude')} AS metres
       FROM prev WHERE pt IS NOT NULL)
SELECT *, metres / gap_seconds AS speed_mps FROM sp WHERE metres / gap_seconds > 120 / 3.6"""
VEHICLE_DAILY_DISTANCE_SQL = f"""{BASE},
pts AS (SELECT DISTINCT vehicle_id, start_date, vehicle_timestamp, latitude, longitude FROM pings
        WHERE vehicle_id IS NOT NULL AND start_date IS NOT NULL AND vehicle_timestamp IS NOT NULL
          AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)),
single AS (SELECT * FROM pts WHERE (vehicle_id, vehicle_timestamp) IN (
           SELECT (vehicle_id, vehicle_timestamp) FROM (SELECT DISTINCT vehicle_id, vehicle_timestamp, latitude, longitude FROM pts)
           GROUP BY vehicle_id, vehicle_timestamp HAVING count(*) = 1)),
steps AS (SELECT *, {_hav('lag(latitude) OVER w', 'lag(longitude) OVER w', 'latitude', 'longitude')} AS m
          FROM single WINDOW w AS (PARTITION BY vehicle_id, start_date ORDER BY vehicle_timestamp))
SELECT vehicle_id, start_date, coalesce(sum(m), 0) / 1000.0 AS km, count(*) AS fixes,
       min(vehicle_timestamp) AS first_fix, max(vehicle_timestamp) AS last_fix
FROM steps GROUP BY vehicle_id, start_date"""
OFF_ROUTE_PINGS_SQL = f"""{BASE},
located AS (SELECT DISTINCT * FROM pings WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
ls AS (SELECT * FROM stops WHERE route_id IS NOT NULL AND stop_lat IS NOT NULL AND stop_lon IS NOT NULL),
md AS (SELECT p.id, p.trip_id, p.route_id, p.vehicle_timestamp, p.latitude, p.longitude,
              min({_hav('p.latitude', 'p.longitude', 's.stop_lat', 's.stop_lon')}) AS min_distance
       FROM located p JOIN ls s ON p.route_id = s.route_id
       GROUP BY p.id, p.system_time, p.trip_id, p.stop_id, p.route_id, p.start_date, p.start_time, p.vehicle_id,
                p.label, p.latitude, p.longitude, p.bearing, p.current_status, p.schedule_relationship,
                p.vehicle_timestamp)
SELECT * FROM md WHERE min_distance > 500"""
ROUTE_STOP_CHECKS_SQL = f"""{BASE},
d AS (SELECT DISTINCT * FROM stops),
base AS (SELECT route_id, count(*) AS stop_rows, count(DISTINCT sequence) AS distinct_sequences,
                min(sequence) AS min_sequence, max(sequence) AS max_sequence,
                count(*) FILTER (WHERE stop_lat IS NULL OR stop_lon IS NULL) AS null_coordinate_rows
         FROM stops GROUP BY route_id),
dup AS (SELECT route_id, count(*) AS distinct_rows FROM d GROUP BY route_id),
conf AS (SELECT route_id, count(*) FILTER (WHERE v > 1) AS conflicting_sequences FROM (
           SELECT route_id, sequence, count(DISTINCT (stop_id, stop_lat, stop_lon, stop_name)) AS v
           FROM d WHERE sequence IS NOT NULL GROUP BY route_id, sequence) GROUP BY route_id),
rep AS (SELECT route_id, count(*) FILTER (WHERE n > 1) AS repeated_stops FROM (
          SELECT route_id, stop_id, count(DISTINCT sequence) AS n FROM stops
          WHERE stop_id IS NOT NULL AND sequence IS NOT NULL GROUP BY route_id, stop_id) GROUP BY route_id)
SELECT b.route_id, b.stop_rows, b.stop_rows - dup.distinct_rows AS exact_duplicate_rows, b.distinct_sequences,
       coalesce(conf.conflicting_sequences, 0) AS conflicting_sequences, b.min_sequence, b.max_sequence,
       b.max_sequence - b.min_sequence + 1 - b.distinct_sequences AS missing_sequences,
       b.null_coordinate_rows, coalesce(rep.repeated_stops, 0) AS repeated_stops
FROM base b LEFT JOIN dup ON b.route_id IS NOT DISTINCT FROM dup.route_id
LEFT JOIN conf ON b.route_id IS NOT DISTINCT FROM conf.route_id
LEFT JOIN rep ON b.route_id IS NOT DISTINCT FROM rep.route_id"""


def oracle_statements() -> dict[str, str]:
    """Query name -> DuckDB SQL over the raw tables."""
    return {
        "standardize_pings": STANDARDIZE_PINGS_SQL,
        "standardize_stops": STANDARDIZE_STOPS_SQL,
        "filter_schedule": FILTER_SCHEDULE_SQL,
        "filter_valid_routes": FILTER_VALID_ROUTES_SQL,
        "dedup_pings": DEDUP_PINGS_SQL,
        "duplicate_keys": DUPLICATE_KEYS_SQL,
        "row_and_distinct_counts": ROW_AND_DISTINCT_COUNTS_SQL,
        "schedule_status_counts": SCHEDULE_STATUS_COUNTS_SQL,
        "trip_id_reuse": TRIP_ID_REUSE_SQL,
        "unknown_route_pings": UNKNOWN_ROUTE_PINGS_SQL,
        "trip_report_gaps": TRIP_REPORT_GAPS_SQL,
        "route_stop_geometry": ROUTE_STOP_GEOMETRY_SQL,
        "route_stop_checks": ROUTE_STOP_CHECKS_SQL,
        "candidate_stops": CANDIDATE_STOPS_SQL,
        "snap_to_stops": SNAP_TO_STOPS_SQL,
        "clean_and_snap": CLEAN_AND_SNAP_SQL,
        "extract_arrivals": EXTRACT_ARRIVALS_SQL,
        "arrivals_job": ARRIVALS_JOB_SQL,
        "link_travel_times": LINK_TRAVEL_TIMES_SQL,
        "link_history": LINK_HISTORY_SQL,
        "link_history_job": LINK_HISTORY_JOB_SQL,
        "ordered_preview": ORDERED_PREVIEW_SQL,
        "trip_travel_times": TRIP_TRAVEL_TIMES_SQL,
        "stop_headways": STOP_HEADWAYS_SQL,
        "trip_stop_coverage": TRIP_STOP_COVERAGE_SQL,
        "stop_dwell_times": STOP_DWELL_TIMES_SQL,
        "route_daily_links": ROUTE_DAILY_LINKS_SQL,
        "temporal_features": TEMPORAL_FEATURES_SQL,
        "link_hourly_profile": LINK_HOURLY_PROFILE_SQL,
        "join_history": JOIN_HISTORY_SQL,
        "feature_table": FEATURE_TABLE_SQL,
        "split_by_trip": SPLIT_BY_TRIP_SQL,
        "prepare_train_test": PREPARE_TRAIN_TEST_SQL,
        "numeric_summary": NUMERIC_SUMMARY_SQL,
        "sample_count_distribution": SAMPLE_COUNT_DISTRIBUTION_SQL,
        "link_delay_anomalies": LINK_DELAY_ANOMALIES_SQL,
        "regression_metrics": REGRESSION_METRICS_SQL,
        "feed_latency_profile": FEED_LATENCY_PROFILE_SQL,
        "gps_jump_pings": GPS_JUMP_PINGS_SQL,
        "vehicle_daily_distance": VEHICLE_DAILY_DISTANCE_SQL,
        "off_route_pings": OFF_ROUTE_PINGS_SQL,
    }
