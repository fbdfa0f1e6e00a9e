"""DuckDB SQL stating what each job in :mod:`tripmart.plans.jobs` returns.

The statements run over views named after the input tables (``yellow_trips``,
``yellow_trips_prior``, ``zone_lookup``) and follow each report's definition directly,
with no Spark involved, so tests can compare every job with an independent computation.
Money is handled as in the jobs: whole hundredths, exact integer sums, quotients rounded
half away from zero. Approximate quantiles have no statement here; their tests check the
rank error instead.
"""

from __future__ import annotations


def _h(x: str) -> str:
    """Whole hundredths of an amount; NULL when it is not finite."""
    return f"(CASE WHEN isfinite({x}) THEN CAST(round({x} * 100) AS BIGINT) END)"


def _q(num: str, den: str, digits: int, scale: int = 1) -> str:
    """``scale * num / den`` rounded half away from zero to ``digits`` decimals, as DOUBLE."""
    n = f"(CAST({num} AS HUGEINT) * {scale * 10**digits})"
    d = f"CAST({den} AS HUGEINT)"
    return (
        f"(CAST(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // NULLIF(2 * abs({d}), 0)) AS DOUBLE)"
        f" / {10**digits})"
    )


def _valid(start: str, end: str) -> str:
    return f"""tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND tpep_dropoff_datetime > tpep_pickup_datetime
    AND trip_distance > 0 AND trip_distance < 'infinity'::DOUBLE
    AND fare_amount > 0 AND fare_amount < 'infinity'::DOUBLE
    AND total_amount > 0 AND total_amount < 'infinity'::DOUBLE
    AND passenger_count >= 1 AND passenger_count <= 6
    AND pulocationid >= 1 AND pulocationid <= 263 AND dolocationid >= 1 AND dolocationid <= 263
    AND tpep_pickup_datetime >= TIMESTAMP '{start}' AND tpep_pickup_datetime < TIMESTAMP '{end}'"""


def _reason(start: str, end: str) -> str:
    return f"""CASE
      WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_timestamp'
      WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'invalid_time_order'
      WHEN trip_distance <= 0 THEN 'nonpositive_distance'
      WHEN fare_amount <= 0 THEN 'nonpositive_fare'
      WHEN total_amount <= 0 THEN 'nonpositive_total'
      WHEN passenger_count IS NULL OR passenger_count < 1 OR passenger_count > 6 THEN 'invalid_passenger_count'
      WHEN pulocationid NOT BETWEEN 1 AND 263 OR dolocationid NOT BETWEEN 1 AND 263 THEN 'invalid_location_id'
      WHEN tpep_pickup_datetime < TIMESTAMP '{start}' OR tpep_pickup_datetime >= TIMESTAMP '{end}' THEN 'outside_period'
      ELSE 'missing_required_value' END"""


JAN = ("2025-01-01 00:00:00", "2025-02-01 00:00:00")
DEC = ("2024-12-01 00:00:00", "2025-01-01 00:00:00")


def _silver_select(source: str, start: str, end: str) -> str:
    return f"""SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
    CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance, pulocationid, dolocationid,
    payment_type, fare_amount, tip_amount, tolls_amount, total_amount,
    CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
    CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS pickup_dow,
    CAST(date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE) / 60 AS trip_minutes,
    {_q(_h('tip_amount'), _h('fare_amount'), 2, 100)} AS tip_pct_of_fare,
    CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
    CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month
  FROM {source} WHERE {_valid(start, end)}"""


# The prior file stores passenger count and rate code as doubles holding whole numbers.
_PRIOR = """prior_raw AS (
  SELECT * REPLACE (CAST(round(passenger_count) AS BIGINT) AS passenger_count,
                    CAST(round(ratecodeid) AS BIGINT) AS ratecodeid)
  FROM yellow_trips_prior)"""

_SILVER = f"silver AS ({_silver_select('yellow_trips', *JAN)})"

_REJECTED = f"""rejected AS (
  SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    pulocationid, dolocationid, payment_type, fare_amount, tip_amount, total_amount,
    {_reason(*JAN)} AS rejection_reason
  FROM yellow_trips WHERE ({_valid(*JAN)}) IS NOT TRUE)"""

_HOURLY = f"""hourly AS (
  SELECT pickup_date, pickup_hour, pickup_dow, CAST(count(*) AS BIGINT) AS trip_count,
    {_q(f"sum({_h('fare_amount')})", 'count(*) * 100', 2)} AS avg_fare,
    {_q(f"sum({_h('trip_distance')})", 'count(*) * 100', 2)} AS avg_distance,
    {_q("sum(date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime))", 'count(*) * 60', 2)} AS avg_trip_minutes,
    CAST(sum({_h('total_amount')}) AS DOUBLE) / 100 AS total_revenue
  FROM silver GROUP BY pickup_date, pickup_hour, pickup_dow)"""

_ZONES = f"""zone_perf AS (
  SELECT z.borough, z.zone, s.pulocationid AS location_id, CAST(count(*) AS BIGINT) AS trip_count,
    CAST(sum({_h('s.total_amount')}) AS DOUBLE) / 100 AS total_revenue,
    {_q(f"sum({_h('s.fare_amount')})", 'count(*) * 100', 2)} AS avg_fare,
    {_q(f"sum({_h('s.tip_amount')})", 'count(s.tip_amount) * 100', 2)} AS avg_tip,
    {_q(f"sum({_h('s.trip_distance')})", 'count(*) * 100', 2)} AS avg_distance,
    {_q(f"sum({_h('s.total_amount')})", 'count(*) * 100', 2)} AS revenue_per_trip
  FROM silver s JOIN zone_lookup z ON z.locationid = s.pulocationid
  GROUP BY z.borough, z.zone, s.pulocationid)"""

_PAYMENTS = f"""payments AS (
  SELECT payment_type,
    CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
      WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'Undocumented code' END AS payment_label,
    CAST(count(*) AS BIGINT) AS trip_count,
    {_q('count(*)', '(SELECT count(*) FROM silver)', 2, 100)} AS pct_of_trips,
    {_q(f"sum({_h('fare_amount')})", 'count(*) * 100', 2)} AS avg_fare,
    {_q(f"sum({_h('tip_amount')})", 'count(tip_amount) * 100', 2)} AS avg_tip,
    {_q(f"sum({_h('tip_amount')})", f"sum({_h('fare_amount')})", 2, 100)} AS tip_pct_of_fare,
    CAST(sum({_h('total_amount')}) AS DOUBLE) / 100 AS total_revenue
  FROM silver GROUP BY payment_type)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_BY_HOUR = f"""by_hour AS (
  SELECT pickup_hour, CAST(sum(trip_count) AS BIGINT) AS total_trips,
    {_q('sum(trip_count)', '31', 0)} AS avg_trips_per_day,
    CAST(sum({_h('total_revenue')}) AS DOUBLE) / 100 AS total_revenue,
    {_q(f"sum({_h('total_revenue')})", 'sum(trip_count) * 100', 2)} AS revenue_per_trip
  FROM hourly GROUP BY pickup_hour)"""

GOLD_HOURLY_DEMAND = _with(_SILVER, _HOURLY) + "SELECT * FROM hourly"
GOLD_ZONE_PERFORMANCE = _with(_SILVER, _ZONES) + "SELECT * FROM zone_perf"
GOLD_PAYMENT_ANALYSIS = _with(_SILVER, _PAYMENTS) + "SELECT * FROM payments"

DEMAND_BY_HOUR = _with(_SILVER, _HOURLY, _BY_HOUR) + "SELECT * FROM by_hour ORDER BY pickup_hour"

HOUR_DEMAND_RANK = _with(_SILVER, _HOURLY) + """SELECT pickup_hour, total_trips,
  CAST(1 + (SELECT count(*) FROM (SELECT sum(trip_count) AS t FROM hourly GROUP BY pickup_hour) o
            WHERE o.t > h.total_trips) AS INTEGER) AS demand_rank
FROM (SELECT pickup_hour, CAST(sum(trip_count) AS BIGINT) AS total_trips FROM hourly GROUP BY pickup_hour) h
ORDER BY demand_rank, pickup_hour"""

WEEKDAY_WEEKEND_DEMAND = _with(_SILVER, _HOURLY) + f"""SELECT
  CASE WHEN pickup_dow IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type, pickup_hour,
  {_q('sum(trip_count)', 'count(*)', 0)} AS avg_trips
FROM hourly GROUP BY 1, 2 ORDER BY 1, 2"""

DEMAND_BY_HOUR_FROM_SILVER = _with(_SILVER) + f"""SELECT pickup_hour, CAST(count(*) AS BIGINT) AS total_trips,
  CAST(sum({_h('total_amount')}) AS DOUBLE) / 100 AS total_revenue
FROM silver GROUP BY pickup_hour ORDER BY pickup_hour"""

HOUR_BAND_SHARE = _with(_SILVER, _HOURLY) + f"""SELECT band_trips, total_trips,
  {_q('band_trips', 'NULLIF(total_trips, 0)', 1, 100)} AS pct_of_trips
FROM (SELECT CAST(coalesce(sum(trip_count) FILTER (WHERE pickup_hour BETWEEN 15 AND 21), 0) AS BIGINT) AS band_trips,
             CAST(coalesce(sum(trip_count), 0) AS BIGINT) AS total_trips FROM hourly)"""

PEAK_HOURS = _with(_SILVER, _HOURLY, _BY_HOUR) + """SELECT
  (SELECT pickup_hour FROM by_hour ORDER BY total_trips DESC, pickup_hour LIMIT 1) AS busiest_hour,
  (SELECT total_trips FROM by_hour ORDER BY total_trips DESC, pickup_hour LIMIT 1) AS busiest_hour_trips,
  (SELECT pickup_hour FROM by_hour ORDER BY revenue_per_trip DESC, pickup_hour LIMIT 1) AS best_revenue_hour,
  (SELECT revenue_per_trip FROM by_hour ORDER BY revenue_per_trip DESC, pickup_hour LIMIT 1) AS best_revenue_per_trip"""

DAILY_DEMAND = _with(_SILVER, _HOURLY) + f"""SELECT pickup_date, pickup_dow, CAST(sum(trip_count) AS BIGINT) AS trips,
  CAST(sum({_h('total_revenue')}) AS DOUBLE) / 100 AS total_revenue,
  {_q(f"sum({_h('total_revenue')})", 'sum(trip_count) * 100', 2)} AS revenue_per_trip
FROM hourly GROUP BY pickup_date, pickup_dow ORDER BY pickup_date"""

HOURLY_DEMAND_FROM_RAW = DEMAND_BY_HOUR

LAND_BRONZE_TRIPS = """SELECT CAST((SELECT count(*) FROM yellow_trips) AS BIGINT) AS bronze_trip_count,
  CAST((SELECT count(*) FROM zone_lookup) AS BIGINT) AS bronze_lookup_count"""

_SPARK_TYPE = """CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
    WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DATE' THEN 'date'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'FLOAT' THEN 'float' WHEN 'SMALLINT' THEN 'smallint' ELSE lower(data_type) END"""

BRONZE_COLUMN_LISTING = f"""SELECT CAST(ordinal_position AS INTEGER) AS ordinal, lower(column_name) AS column_name,
  {_SPARK_TYPE} AS data_type
FROM information_schema.columns WHERE table_name = 'yellow_trips' ORDER BY ordinal_position"""

SCHEMA_DRIFT_REPORT = f"""WITH cur AS (SELECT lower(column_name) AS c, {_SPARK_TYPE} AS t FROM information_schema.columns WHERE table_name = 'yellow_trips'),
old AS (SELECT lower(column_name) AS c, {_SPARK_TYPE} AS t FROM information_schema.columns WHERE table_name = 'yellow_trips_prior')
SELECT coalesce(cur.c, old.c) AS column_name, cur.t AS current_type, old.t AS prior_type,
  CASE WHEN old.t IS NULL THEN 'added' WHEN cur.t IS NULL THEN 'dropped' WHEN cur.t = old.t THEN 'same' ELSE 'retyped' END AS status
FROM cur FULL OUTER JOIN old ON cur.c = old.c"""

BUILD_SILVER_TRIPS = _with(_SILVER) + "SELECT * FROM silver"
BUILD_REJECTED_TRIPS = _with(_REJECTED) + "SELECT * FROM rejected"

_RECONCILE = """SELECT b AS bronze_rows, s AS silver_rows, r AS rejected_rows, s + r AS silver_plus_rejected,
  CASE WHEN b = s + r THEN 'PASS' ELSE 'FAIL' END AS reconciliation_status
FROM (SELECT CAST((SELECT count(*) FROM yellow_trips) AS BIGINT) AS b,
             CAST((SELECT count(*) FROM silver) AS BIGINT) AS s,
             CAST((SELECT count(*) FROM rejected) AS BIGINT) AS r)"""
RECONCILE_LAYERS = _with(_SILVER, _REJECTED) + _RECONCILE
STREAM_VALIDATE_SPLIT = RECONCILE_LAYERS
STREAM_HOURLY_DEMAND = GOLD_HOURLY_DEMAND

TRIP_MONTH_BUILD = _with(_SILVER, _REJECTED, _HOURLY, _ZONES, _PAYMENTS) + """
SELECT 'silver_trips' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM silver
UNION ALL SELECT 'rejected_trips', count(*) FROM rejected
UNION ALL SELECT 'gold_hourly_demand', count(*) FROM hourly
UNION ALL SELECT 'gold_zone_performance', count(*) FROM zone_perf
UNION ALL SELECT 'gold_payment_analysis', count(*) FROM payments"""

MONTHLY_INCREMENTAL_LOAD = _with(
    _PRIOR,
    f"prior_silver AS ({_silver_select('prior_raw', *DEC)})",
    f"cur_silver AS ({_silver_select('yellow_trips', *JAN)})",
) + """SELECT '2024-12' AS source_month, CAST((SELECT count(*) FROM prior_raw) AS BIGINT) AS bronze_rows,
  CAST((SELECT count(*) FROM prior_silver) AS BIGINT) AS silver_rows,
  CAST((SELECT count(*) FROM prior_raw) - (SELECT count(*) FROM prior_silver) AS BIGINT) AS rejected_rows
UNION ALL
SELECT '2025-01', (SELECT count(*) FROM yellow_trips), (SELECT count(*) FROM cur_silver),
  (SELECT count(*) FROM yellow_trips) - (SELECT count(*) FROM cur_silver)"""

EXPORT_REPORT_CSV = _with(_SILVER, _HOURLY, _ZONES, _PAYMENTS) + """
SELECT 'demand_by_hour' AS report_name, CAST(count(DISTINCT pickup_hour) AS BIGINT) AS data_rows FROM hourly
UNION ALL SELECT 'top_zones_by_volume', least(15, count(*)) FROM zone_perf
UNION ALL SELECT 'top_zones_by_revenue', least(15, count(*)) FROM zone_perf
UNION ALL SELECT 'borough_rollup', count(DISTINCT coalesce(borough, chr(0))) FROM zone_perf
UNION ALL SELECT 'payment_analysis', count(*) FROM payments"""

PAYMENT_SUMMARY = _with(_SILVER, _PAYMENTS) + "SELECT * FROM payments ORDER BY trip_count DESC, payment_type"

_PERIOD = "CASE WHEN pickup_date < DATE '2025-01-05' THEN 'Before congestion pricing (Jan 1-4)' ELSE 'After congestion pricing (Jan 5-31)' END"

BEFORE_AFTER_COMPARISON = _with(_SILVER, _HOURLY) + f"""SELECT {_PERIOD} AS period,
  CAST(count(DISTINCT pickup_date) AS BIGINT) AS days, CAST(sum(trip_count) AS BIGINT) AS trips,
  {_q('sum(trip_count)', 'count(DISTINCT pickup_date)', 0)} AS trips_per_day,
  {_q(f"sum({_h('total_revenue')})", 'sum(trip_count) * 100', 2)} AS revenue_per_trip
FROM hourly GROUP BY 1"""

BEFORE_AFTER_BY_BOROUGH = _with(_SILVER) + f""", days AS (
  SELECT {_PERIOD} AS period, count(DISTINCT pickup_date) AS days FROM silver GROUP BY 1)
SELECT z.borough, {_PERIOD.replace('pickup_date', 's.pickup_date')} AS period, CAST(d.days AS BIGINT) AS days,
  CAST(count(*) AS BIGINT) AS trips, {_q('count(*)', 'd.days', 0)} AS trips_per_day,
  {_q(f"sum({_h('s.total_amount')})", 'count(*) * 100', 2)} AS revenue_per_trip
FROM silver s JOIN zone_lookup z ON z.locationid = s.pulocationid
JOIN days d ON d.period = {_PERIOD.replace('pickup_date', 's.pickup_date')}
GROUP BY z.borough, 2, d.days"""

TIP_RATE_BY_HOUR = _with(_SILVER) + f"""SELECT pickup_hour, CAST(count(*) AS BIGINT) AS card_trips,
  {_q(f"sum({_h('tip_amount')})", 'count(tip_amount) * 100', 2)} AS avg_tip,
  {_q(f"sum({_h('tip_amount')})", f"sum({_h('fare_amount')})", 2, 100)} AS tip_pct_of_fare
FROM silver WHERE payment_type = 1 GROUP BY pickup_hour ORDER BY pickup_hour"""

DOW_HOUR_DEMAND = _with(_SILVER, _HOURLY) + f""", cal AS (
  SELECT CAST(isodow(d) AS INTEGER) AS dow, count(*) AS n
  FROM range(DATE '2025-01-01', DATE '2025-02-01', INTERVAL 1 DAY) t(d) GROUP BY 1)
SELECT h.pickup_dow, h.pickup_hour, CAST(sum(h.trip_count) AS BIGINT) AS trips, CAST(c.n AS BIGINT) AS calendar_days,
  {_q('sum(h.trip_count)', 'c.n', 0)} AS avg_trips_per_day
FROM hourly h JOIN cal c ON c.dow = h.pickup_dow GROUP BY h.pickup_dow, h.pickup_hour, c.n
ORDER BY 1, 2"""

BOROUGH_HOUR_DEMAND = _with(_SILVER) + f""", t AS (
  SELECT z.borough, s.pickup_hour, count(*) AS trips
  FROM silver s JOIN zone_lookup z ON z.locationid = s.pulocationid GROUP BY 1, 2)
SELECT borough, pickup_hour, CAST(trips AS BIGINT) AS trips,
  {_q('trips', 'sum(trips) OVER (PARTITION BY pickup_hour)', 2, 100)} AS pct_of_hour
FROM t"""

MONTH_OVER_MONTH_DEMAND = _with(
    _PRIOR,
    f"prior_silver AS ({_silver_select('prior_raw', *DEC)})",
    f"cur_silver AS ({_silver_select('yellow_trips', *JAN)})",
) + f""", p AS (SELECT pickup_hour, count(*) AS n FROM prior_silver GROUP BY 1),
c AS (SELECT pickup_hour, count(*) AS n FROM cur_silver GROUP BY 1)
SELECT coalesce(p.pickup_hour, c.pickup_hour) AS pickup_hour,
  CAST(coalesce(p.n, 0) AS BIGINT) AS prior_trips, CAST(coalesce(c.n, 0) AS BIGINT) AS current_trips,
  {_q('coalesce(p.n, 0)', '31', 0)} AS prior_per_day, {_q('coalesce(c.n, 0)', '31', 0)} AS current_per_day,
  {_q('coalesce(c.n, 0) - coalesce(p.n, 0)', 'coalesce(p.n, 0)', 1, 100)} AS pct_change
FROM p FULL OUTER JOIN c ON p.pickup_hour = c.pickup_hour ORDER BY 1"""

_FAIL_COUNTS = f"""count(*) FILTER (WHERE tpep_dropoff_datetime <= tpep_pickup_datetime) AS bad_time_order,
  count(*) FILTER (WHERE trip_distance <= 0) AS nonpositive_distance,
  count(*) FILTER (WHERE fare_amount <= 0) AS nonpositive_fare,
  count(*) FILTER (WHERE total_amount <= 0) AS nonpositive_total,
  count(*) FILTER (WHERE passenger_count IS NULL OR passenger_count < 1 OR passenger_count > 6) AS bad_passenger_count,
  count(*) FILTER (WHERE pulocationid NOT BETWEEN 1 AND 263 OR dolocationid NOT BETWEEN 1 AND 263) AS bad_location_id,
  count(*) FILTER (WHERE tpep_pickup_datetime < TIMESTAMP '{JAN[0]}' OR tpep_pickup_datetime >= TIMESTAMP '{JAN[1]}') AS outside_period"""

QUALITY_PROFILE = f"""SELECT count(*) AS total_records,
  count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS missing_pickup_ts,
  count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS missing_dropoff_ts,
  {_FAIL_COUNTS}
FROM yellow_trips"""

_FLAGS = f"""(CASE WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 1 ELSE 0 END
   + CASE WHEN trip_distance <= 0 THEN 1 ELSE 0 END
   + CASE WHEN fare_amount <= 0 THEN 1 ELSE 0 END
   + CASE WHEN total_amount <= 0 THEN 1 ELSE 0 END
   + CASE WHEN passenger_count IS NULL OR passenger_count < 1 OR passenger_count > 6 THEN 1 ELSE 0 END
   + CASE WHEN pulocationid NOT BETWEEN 1 AND 263 OR dolocationid NOT BETWEEN 1 AND 263 THEN 1 ELSE 0 END
   + CASE WHEN tpep_pickup_datetime < TIMESTAMP '{JAN[0]}' OR tpep_pickup_datetime >= TIMESTAMP '{JAN[1]}' THEN 1 ELSE 0 END)"""

RULE_OVERLAP = f"""SELECT count(*) AS total_records, count(*) FILTER (WHERE f = 0) AS would_pass,
  count(*) FILTER (WHERE f > 0) AS would_reject, count(*) FILTER (WHERE f > 1) AS fails_multiple_rules
FROM (SELECT {_FLAGS} AS f FROM yellow_trips)"""

REJECTION_BREAKDOWN = _with(_REJECTED) + f"""SELECT rejection_reason, CAST(count(*) AS BIGINT) AS records,
  {_q('count(*)', '(SELECT count(*) FROM yellow_trips)', 3, 100)} AS pct_of_bronze
FROM rejected GROUP BY 1 ORDER BY records DESC, rejection_reason"""

NULL_PREDICATE_LOSS = f"""SELECT count(*) AS bronze_rows, count(*) FILTER (WHERE v) AS valid_rows,
  count(*) FILTER (WHERE NOT v) AS invalid_rows, count(*) FILTER (WHERE v IS NULL) AS unknown_rows
FROM (SELECT ({_valid(*JAN)}) AS v FROM yellow_trips)"""

REJECTION_BY_VENDOR = _with(_REJECTED) + f""", v AS (SELECT vendorid, count(*) AS n FROM yellow_trips GROUP BY 1)
SELECT r.vendorid, r.rejection_reason, CAST(count(*) AS BIGINT) AS records, CAST(v.n AS BIGINT) AS vendor_rows,
  {_q('count(*)', 'v.n', 3, 100)} AS pct_of_vendor_rows
FROM rejected r JOIN v ON r.vendorid IS NOT DISTINCT FROM v.vendorid
GROUP BY r.vendorid, r.rejection_reason, v.n"""

REPEATED_ROW_PROFILE = """SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows, CAST(count(*) AS BIGINT) AS distinct_rows,
  CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_copies, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_contents,
  CAST(coalesce(max(n), 0) AS BIGINT) AS largest_copy_count
FROM (SELECT *, count(*) AS n FROM yellow_trips GROUP BY ALL)"""

COLUMN_NULL_PROFILE = f"""WITH n AS (SELECT count(*) - count(COLUMNS(*)) FROM yellow_trips),
u AS (UNPIVOT n ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
SELECT lower(column_name) AS column_name, CAST(null_rows AS BIGINT) AS null_rows,
  coalesce({_q('null_rows', 'NULLIF((SELECT count(*) FROM yellow_trips), 0)', 2, 100)}, 0.0) AS pct_null
FROM u"""

LOOKUP_JOIN_COVERAGE = _with(_SILVER) + """, t AS (SELECT pulocationid, count(*) AS n FROM silver GROUP BY 1),
l AS (SELECT locationid, count(*) AS k FROM zone_lookup GROUP BY 1)
SELECT t.pulocationid AS location_id, CAST(coalesce(l.k, 0) AS BIGINT) AS lookup_rows, CAST(t.n AS BIGINT) AS silver_trips,
  CAST(t.n * coalesce(l.k, 0) AS BIGINT) AS joined_trips
FROM t LEFT JOIN l ON l.locationid = t.pulocationid"""

GOLD_TOTALS_AGREEMENT = _with(_SILVER, _HOURLY, _ZONES, _PAYMENTS) + f""", t AS (
  SELECT 'silver_trips' AS table_name, count(*) AS trips, sum({_h('total_amount')}) AS rev FROM silver
  UNION ALL SELECT 'gold_hourly_demand', sum(trip_count), sum({_h('total_revenue')}) FROM hourly
  UNION ALL SELECT 'gold_zone_performance', sum(trip_count), sum({_h('total_revenue')}) FROM zone_perf
  UNION ALL SELECT 'gold_payment_analysis', sum(trip_count), sum({_h('total_revenue')}) FROM payments)
SELECT table_name, CAST(coalesce(trips, 0) AS BIGINT) AS trips, CAST(coalesce(rev, 0) AS DOUBLE) / 100 AS revenue,
  coalesce(trips, 0) = (SELECT count(*) FROM silver)
    AND coalesce(rev, 0) = (SELECT coalesce(sum({_h('total_amount')}), 0) FROM silver) AS matches_silver
FROM t"""

ZONE_DEMAND_15MIN = _with(_SILVER) + f"""SELECT pulocationid AS location_id,
  time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) AS window_start,
  CAST(count(*) AS BIGINT) AS trips, CAST(sum({_h('total_amount')}) AS DOUBLE) / 100 AS total_revenue
FROM silver GROUP BY 1, 2"""

SILVER_TRIPS_WITH_ZONES = _with(_SILVER) + """SELECT s.*, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
  dz.borough AS dropoff_borough, dz.zone AS dropoff_zone
FROM silver s LEFT JOIN zone_lookup pz ON pz.locationid = s.pulocationid
LEFT JOIN zone_lookup dz ON dz.locationid = s.dolocationid"""

ZONE_VOLUME_REVENUE_RANKS = _with(_SILVER, _ZONES) + """SELECT location_id, borough, zone, trip_count, total_revenue,
  CAST(rank() OVER (ORDER BY trip_count DESC) AS INTEGER) AS volume_rank,
  CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank,
  CAST(rank() OVER (ORDER BY trip_count DESC) - rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS rank_shift
FROM zone_perf"""

OUTSIDE_PERIOD_BY_MONTH = f"""SELECT '2025-01' AS source_month, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
  CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, CAST(count(*) AS BIGINT) AS trips_rows
FROM yellow_trips WHERE tpep_pickup_datetime < TIMESTAMP '{JAN[0]}' OR tpep_pickup_datetime >= TIMESTAMP '{JAN[1]}'
GROUP BY 1, 2, 3
UNION ALL
SELECT '2024-12', year(tpep_pickup_datetime), month(tpep_pickup_datetime), count(*)
FROM yellow_trips_prior WHERE tpep_pickup_datetime < TIMESTAMP '{DEC[0]}' OR tpep_pickup_datetime >= TIMESTAMP '{DEC[1]}'
GROUP BY 1, 2, 3"""

SILVER_PARTITION_COUNTS = _with(_SILVER) + """SELECT pickup_year, pickup_month, CAST(count(*) AS BIGINT) AS rows,
  min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup
FROM silver GROUP BY 1, 2"""

ZONE_LOOKUP_AUDIT = """SELECT zone, CAST(count(*) AS BIGINT) AS lookup_rows, CAST(count(DISTINCT locationid) AS BIGINT) AS distinct_ids,
  CAST(count(DISTINCT borough) AS BIGINT) AS distinct_boroughs
FROM zone_lookup GROUP BY zone HAVING zone IS NULL OR count(*) > 1"""

TOP_ZONES_BY_VOLUME = _with(_SILVER, _ZONES) + """SELECT borough, zone, trip_count, total_revenue, avg_fare, avg_tip, revenue_per_trip
FROM zone_perf ORDER BY trip_count DESC, location_id LIMIT 15"""

TOP_ZONES_BY_REVENUE = _with(_SILVER, _ZONES) + """SELECT borough, zone, total_revenue, trip_count, revenue_per_trip, avg_distance
FROM zone_perf ORDER BY total_revenue DESC, location_id LIMIT 15"""

REVENUE_CONCENTRATION = _with(_SILVER, _ZONES) + f""", r AS (SELECT {_h('total_revenue')} AS rev FROM zone_perf),
cuts AS (SELECT unnest([5, 10, 20, 50, 100]) AS n),
ranked AS (SELECT rev, row_number() OVER (ORDER BY rev DESC) AS rn FROM r),
nth AS (SELECT c.n, k.rev AS v FROM cuts c JOIN ranked k ON k.rn = c.n)
SELECT CAST(n AS INTEGER) AS zones_included,
  {_q('(SELECT sum(rev) FROM r WHERE rev >= nth.v)', '(SELECT sum(rev) FROM r)', 1, 100)} AS pct_of_total_revenue
FROM nth"""

BOROUGH_ROLLUP = _with(_SILVER, _ZONES) + f"""SELECT borough, CAST(sum(trip_count) AS BIGINT) AS trips,
  CAST(sum({_h('total_revenue')}) AS DOUBLE) / 100 AS revenue,
  {_q(f"sum({_h('total_revenue')})", 'sum(trip_count) * 100', 2)} AS revenue_per_trip
FROM zone_perf GROUP BY borough ORDER BY trips DESC, borough"""

ZONE_GROUP_SHARE = _with(_SILVER, _ZONES) + f"""SELECT CAST(g AS BIGINT) AS group_trips, CAST(gr AS DOUBLE) / 100 AS group_revenue,
  {_q('g', 'a', 1, 100)} AS pct_of_trips, {_q('gr', 'ar', 1, 100)} AS pct_of_revenue
FROM (SELECT coalesce(sum(trip_count) FILTER (WHERE location_id IN (58, 211)), 0) AS g,
             coalesce(sum({_h('total_revenue')}) FILTER (WHERE location_id IN (58, 211)), 0) AS gr,
             coalesce(sum(trip_count), 0) AS a, coalesce(sum({_h('total_revenue')}), 0) AS ar FROM zone_perf)"""

CARD_TIPPING_BY_ZONE = _with(_SILVER) + f"""SELECT * FROM (
  SELECT z.borough, z.zone, CAST(count(*) AS BIGINT) AS card_trips,
    {_q(f"sum({_h('s.tip_amount')})", 'count(s.tip_amount) * 100', 2)} AS avg_tip,
    {_q(f"sum({_h('s.tip_amount')})", f"sum({_h('s.fare_amount')})", 2, 100)} AS tip_pct_of_fare
  FROM silver s JOIN zone_lookup z ON z.locationid = s.pulocationid
  WHERE s.payment_type = 1 GROUP BY z.borough, z.zone HAVING count(*) >= 5000)
ORDER BY tip_pct_of_fare DESC NULLS LAST, borough NULLS FIRST, zone NULLS FIRST LIMIT 15"""

ZONE_HOUR_DEMAND = _with(_SILVER) + f"""SELECT pulocationid AS location_id, pickup_hour, CAST(count(*) AS BIGINT) AS trips,
  CAST(sum({_h('total_amount')}) AS DOUBLE) / 100 AS total_revenue,
  {_q(f"sum({_h('total_amount')})", 'count(*) * 100', 2)} AS revenue_per_trip
FROM silver GROUP BY 1, 2"""

TOP_ZONES_PER_BOROUGH = _with(_SILVER, _ZONES) + """SELECT borough, zone_rank, location_id, zone, trip_count FROM (
  SELECT borough, CAST(row_number() OVER (PARTITION BY borough ORDER BY trip_count DESC, location_id) AS INTEGER) AS zone_rank,
    location_id, zone, trip_count FROM zone_perf) WHERE zone_rank <= 3
ORDER BY borough NULLS FIRST, zone_rank"""

OD_ZONE_FLOWS = _with(_SILVER) + f"""SELECT pulocationid, dolocationid, CAST(count(*) AS BIGINT) AS trips,
  CAST(sum({_h('total_amount')}) AS DOUBLE) / 100 AS total_revenue,
  {_q(f"sum({_h('trip_distance')})", 'count(*) * 100', 2)} AS avg_distance
FROM silver GROUP BY 1, 2"""

AIRPORT_SHARE_BY_HOUR = _with(_SILVER) + f"""SELECT pickup_hour, CAST(count(*) AS BIGINT) AS trips,
  CAST(count(*) FILTER (WHERE pulocationid IN (58, 211)) AS BIGINT) AS airport_trips,
  {_q('count(*) FILTER (WHERE pulocationid IN (58, 211))', 'count(*)', 1, 100)} AS pct_airport_trips,
  {_q(f"coalesce(sum({_h('total_amount')}) FILTER (WHERE pulocationid IN (58, 211)), 0)", f"sum({_h('total_amount')})", 1, 100)} AS pct_airport_revenue
FROM silver GROUP BY 1 ORDER BY 1"""


_COMPONENTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
               "congestion_surcharge", "airport_fee", "cbd_congestion_fee")

FARE_COMPONENT_MISMATCH = f"""WITH g AS (
  SELECT vendorid, payment_type,
    {_h('total_amount')} - ({' + '.join(f"coalesce({_h(c)}, 0)" for c in _COMPONENTS)}) AS gap
  FROM yellow_trips)
SELECT vendorid, payment_type, CAST(count(*) AS BIGINT) AS compared_rows,
  CAST(count(*) FILTER (WHERE gap != 0) AS BIGINT) AS mismatched_rows,
  {_q('count(*) FILTER (WHERE gap != 0)', 'count(*)', 3, 100)} AS pct_mismatched,
  CAST(sum(gap) AS DOUBLE) / 100 AS net_difference, CAST(max(abs(gap)) AS DOUBLE) / 100 AS max_abs_difference
FROM g WHERE gap IS NOT NULL GROUP BY 1, 2"""

TRIP_DURATION_BANDS = _with(_SILVER) + f""", b AS (
  SELECT vendorid, CASE WHEN s >= 86400 THEN 5 WHEN s >= 10800 THEN 4 WHEN s >= 3600 THEN 3 WHEN s >= 60 THEN 2
    ELSE 1 END AS band_order
  FROM (SELECT vendorid, date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS s FROM silver)),
t AS (SELECT vendorid, band_order, count(*) AS trips FROM b GROUP BY 1, 2)
SELECT vendorid, CASE band_order WHEN 1 THEN 'under 1 min' WHEN 2 THEN '1 to 60 min' WHEN 3 THEN '1 to 3 h'
    WHEN 4 THEN '3 to 24 h' ELSE '24 h and over' END AS duration_band,
  CAST(band_order AS INTEGER) AS band_order, CAST(trips AS BIGINT) AS trips,
  {_q('trips', 'sum(trips) OVER (PARTITION BY vendorid)', 2, 100)} AS pct_of_vendor_trips
FROM t ORDER BY vendorid, band_order"""


STREET_HAIL_SHARE_BY_HOUR = f"""SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
  CAST(count(*) AS BIGINT) AS raw_trips,
  CAST(count(*) FILTER (WHERE payment_type = 0) AS BIGINT) AS street_hail_trips,
  {_q('count(*) FILTER (WHERE payment_type = 0)', 'count(*)', 1, 100)} AS pct_street_hail,
  CAST(count(*) FILTER (WHERE payment_type = 0 AND ({_valid(*JAN)}) IS NOT TRUE) AS BIGINT) AS street_hail_rejected
FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '{JAN[0]}' AND tpep_pickup_datetime < TIMESTAMP '{JAN[1]}'
GROUP BY 1 ORDER BY 1"""


CONGESTION_FEE_BY_BOROUGH = f"""WITH v AS (SELECT pulocationid, {_h('cbd_congestion_fee')} AS fee FROM yellow_trips WHERE {_valid(*JAN)}),
t AS (SELECT z.borough, count(*) AS trips, count(*) FILTER (WHERE v.fee > 0) AS fee_trips, coalesce(sum(v.fee), 0) AS fee_h
      FROM v JOIN zone_lookup z ON z.locationid = v.pulocationid GROUP BY z.borough)
SELECT borough, CAST(trips AS BIGINT) AS trips, CAST(fee_trips AS BIGINT) AS fee_trips,
  {_q('fee_trips', 'trips', 1, 100)} AS pct_trips_with_fee, CAST(fee_h AS DOUBLE) / 100 AS fee_revenue
FROM t ORDER BY fee_trips DESC, borough NULLS FIRST"""


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for every job whose result SQL can state exactly."""
    names = [
        "gold_hourly_demand", "gold_zone_performance", "gold_payment_analysis", "demand_by_hour",
        "hour_demand_rank", "weekday_weekend_demand", "demand_by_hour_from_silver", "hour_band_share",
        "peak_hours", "daily_demand", "trip_month_build", "hourly_demand_from_raw", "land_bronze_trips",
        "bronze_column_listing", "build_silver_trips", "build_rejected_trips", "reconcile_layers",
        "monthly_incremental_load", "export_report_csv", "schema_drift_report", "payment_summary",
        "before_after_comparison", "before_after_by_borough", "tip_rate_by_hour", "dow_hour_demand",
        "borough_hour_demand", "month_over_month_demand", "quality_profile", "rule_overlap",
        "rejection_breakdown", "null_predicate_loss", "rejection_by_vendor", "repeated_row_profile",
        "column_null_profile", "lookup_join_coverage", "gold_totals_agreement", "stream_validate_split",
        "stream_hourly_demand", "zone_demand_15min", "silver_trips_with_zones", "zone_volume_revenue_ranks",
        "outside_period_by_month", "silver_partition_counts", "zone_lookup_audit", "top_zones_by_volume",
        "top_zones_by_revenue", "revenue_concentration", "borough_rollup", "zone_group_share",
        "card_tipping_by_zone", "zone_hour_demand", "top_zones_per_borough", "od_zone_flows",
        "airport_share_by_hour", "fare_component_mismatch", "trip_duration_bands",
        "street_hail_share_by_hour", "congestion_fee_by_borough",
    ]
    return {n: globals()[n.upper()] for n in names}
