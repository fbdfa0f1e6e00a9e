"""Split raw trips into the validated (silver) and rejected tables, and check the split.

The two tables partition the raw rows: a row is validated when every rule is provably
satisfied and rejected otherwise, including rows whose validity is unknown because a tested
field is NULL. Repeated raw rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.config import MonthConfig
from tripmart.functions.calendar import iso_weekday_sql, whole_seconds_sql
from tripmart.functions.exact import hundredths_sql, row_ratio_sql
from tripmart.operators.rules import DROPOFF, PICKUP, all_valid, all_valid_sql, first_failure, trip_rules

# Validated table: the kept raw columns, then the derived ones.
SILVER_EXPRESSIONS = (
    ("vendorid", "CAST(vendorid AS INT)"),
    (PICKUP, PICKUP),
    (DROPOFF, DROPOFF),
    ("passenger_count", "CAST(passenger_count AS INT)"),
    ("trip_distance", "trip_distance"),
    ("pulocationid", "CAST(pulocationid AS INT)"),
    ("dolocationid", "CAST(dolocationid AS INT)"),
    ("payment_type", "CAST(payment_type AS BIGINT)"),
    ("fare_amount", "fare_amount"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("total_amount", "total_amount"),
    ("pickup_date", f"to_date({PICKUP})"),
    ("pickup_hour", f"hour({PICKUP})"),
    ("pickup_dow", iso_weekday_sql(PICKUP)),
    ("trip_minutes", f"CAST({whole_seconds_sql(PICKUP, DROPOFF)} AS DOUBLE) / 60.0"),
    # hundredths are missing for amounts too large for them, where a double is as exact
    (
        "tip_pct_of_fare",
        f"CASE WHEN tip_h IS NOT NULL AND fare_h IS NOT NULL THEN {row_ratio_sql('tip_h', 'fare_h', 2, 100)}"
        " WHEN abs(tip_amount) < double('infinity') THEN round(tip_amount / fare_amount * 100, 2) END",
    ),
    ("pickup_year", f"year({PICKUP})"),
    ("pickup_month", f"month({PICKUP})"),
)
SILVER_COLUMNS = tuple(name for name, _ in SILVER_EXPRESSIONS)

REJECTED_COLUMNS = (
    "vendorid",
    PICKUP,
    DROPOFF,
    "passenger_count",
    "trip_distance",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "rejection_reason",
)


def valid_trips(trips: DataFrame, cfg: MonthConfig = MonthConfig()) -> DataFrame:
    """Raw rows for which every rule is provably satisfied, unchanged."""
    return trips.filter(all_valid(trip_rules(cfg)))


def silver_trips(trips: DataFrame, cfg: MonthConfig = MonthConfig()) -> DataFrame:
    """The validated trip table: 12 raw columns, passengers as int, calendar and tip fields.

    Tip and fare hundredths are computed once in their own projection, so the per-trip tip
    rate refers to two plain columns and stays small enough for whole-stage code generation.
    """
    valid = valid_trips(trips, cfg).selectExpr(
        "*", f"{hundredths_sql('tip_amount')} AS tip_h", f"{hundredths_sql('fare_amount')} AS fare_h"
    )
    return valid.selectExpr(*[f"{expr} AS {name}" for name, expr in SILVER_EXPRESSIONS])


def rejected_trips(trips: DataFrame, cfg: MonthConfig = MonthConfig()) -> DataFrame:
    """Every raw row that is not validated, with the first failing rule as its reason."""
    rules = trip_rules(cfg)
    return trips.filter(F.expr(f"NOT coalesce({all_valid_sql(rules)}, false)")).select(
        *[c for c in REJECTED_COLUMNS if c != "rejection_reason"],
        first_failure(rules).alias("rejection_reason"),
    )


def reconcile(bronze: DataFrame, silver: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row comparing raw rows with validated plus rejected rows: PASS or FAIL."""
    counts = bronze.select(
        F.count(F.lit(1)).cast("bigint").alias("bronze_rows"),
        silver.select(F.count(F.lit(1))).scalar().cast("bigint").alias("silver_rows"),
        rejected.select(F.count(F.lit(1))).scalar().cast("bigint").alias("rejected_rows"),
    )
    return counts.selectExpr(
        "bronze_rows",
        "silver_rows",
        "rejected_rows",
        "silver_rows + rejected_rows AS silver_plus_rejected",
        "CASE WHEN bronze_rows = silver_rows + rejected_rows THEN 'PASS' ELSE 'FAIL' END AS reconciliation_status",
    )


def null_predicate_loss(trips: DataFrame, cfg: MonthConfig = MonthConfig()) -> DataFrame:
    """One row splitting raw rows by the three-valued outcome of the validity conjunction."""
    v = all_valid_sql(trip_rules(cfg))
    return trips.selectExpr(
        "CAST(count(1) AS BIGINT) AS bronze_rows",
        f"CAST(count_if({v}) AS BIGINT) AS valid_rows",
        f"CAST(count_if(NOT {v}) AS BIGINT) AS invalid_rows",
        f"CAST(count_if({v} IS NULL) AS BIGINT) AS unknown_rows",
    )
