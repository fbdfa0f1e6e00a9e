"""The ordered quality rules for raw trips.

With NULLs a rule has three outcomes, so each rule carries two predicates:

* ``valid`` is TRUE only when the row provably satisfies the rule. The validated table keeps
  rows for which every ``valid`` is TRUE; their conjunction is a plain AND of comparisons,
  which Spark pushes into the Parquet scan.
* ``fails`` is TRUE only when the row provably breaks the rule (a comparison with a NULL
  operand is not a failure). Profiles count ``fails``; the rejection reason is the first
  rule whose ``fails`` is TRUE.

A row can be neither, for example a NULL fare: it is rejected with the catch-all reason.
Amounts must also be finite to be valid: NaN and infinity are treated like a missing value.
Predicates are Spark SQL text, so a whole rule list becomes one parsed expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.config import MonthConfig

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Reason for a row that fails no rule but is not provably valid either.
MISSING_REQUIRED_VALUE = "missing_required_value"


@dataclass(frozen=True)
class Rule:
    """One quality rule: its rejection reason, its two predicates and its profile counters."""

    reason: str
    valid: str
    fails: str
    counters: tuple[tuple[str, str], ...]
    in_overlap: bool = True


def _ts(day) -> str:
    return f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'"


def period_bounds(cfg: MonthConfig) -> tuple[str, str]:
    """The period as zone-free timestamp literals ``[start, end)``."""
    return _ts(cfg.period.start), _ts(cfg.period.end)


def outside_period_sql(cfg: MonthConfig, pickup: str = PICKUP) -> str:
    """TRUE when a non-null pickup lies outside the period."""
    start, end = period_bounds(cfg)
    return f"({pickup} < {start} OR {pickup} >= {end})"


def _positive(column: str, reason: str) -> Rule:
    fails = f"{column} <= 0"
    return Rule(reason, valid=f"{column} > 0 AND {column} < double('inf')", fails=fails, counters=((reason, fails),))


def trip_rules(cfg: MonthConfig = MonthConfig()) -> list[Rule]:
    """The rules in priority order; the first failing rule names the rejection."""
    lo_p, hi_p = cfg.passengers
    lo_l, hi_l = cfg.location_ids
    start, end = period_bounds(cfg)
    bad_pax = f"passenger_count IS NULL OR passenger_count < {lo_p} OR passenger_count > {hi_p}"
    bad_location = f"pulocationid NOT BETWEEN {lo_l} AND {hi_l} OR dolocationid NOT BETWEEN {lo_l} AND {hi_l}"
    outside = outside_period_sql(cfg)
    return [
        Rule(
            "missing_timestamp",
            valid=f"{PICKUP} IS NOT NULL AND {DROPOFF} IS NOT NULL",
            fails=f"{PICKUP} IS NULL OR {DROPOFF} IS NULL",
            counters=(("missing_pickup_ts", f"{PICKUP} IS NULL"), ("missing_dropoff_ts", f"{DROPOFF} IS NULL")),
            in_overlap=False,
        ),
        Rule(
            "invalid_time_order",
            valid=f"{DROPOFF} > {PICKUP}",
            fails=f"{DROPOFF} <= {PICKUP}",
            counters=(("bad_time_order", f"{DROPOFF} <= {PICKUP}"),),
        ),
        _positive("trip_distance", "nonpositive_distance"),
        _positive("fare_amount", "nonpositive_fare"),
        _positive("total_amount", "nonpositive_total"),
        Rule(
            "invalid_passenger_count",
            valid=f"passenger_count >= {lo_p} AND passenger_count <= {hi_p}",
            fails=bad_pax,
            counters=(("bad_passenger_count", bad_pax),),
        ),
        Rule(
            "invalid_location_id",
            valid=(
                f"pulocationid >= {lo_l} AND pulocationid <= {hi_l}"
                f" AND dolocationid >= {lo_l} AND dolocationid <= {hi_l}"
            ),
            fails=bad_location,
            counters=(("bad_location_id", bad_location),),
        ),
        Rule(
            "outside_period",
            valid=f"{PICKUP} >= {start} AND {PICKUP} < {end}",
            fails=outside,
            counters=(("outside_period", outside),),
        ),
    ]


def all_valid_sql(rules: list[Rule]) -> str:
    """Conjunction of every rule's ``valid``: TRUE, FALSE or NULL (unknown)."""
    return "(" + " AND ".join(f"({r.valid})" for r in rules) + ")"


def all_valid(rules: list[Rule]) -> Column:
    return F.expr(all_valid_sql(rules))


def first_failure_sql(rules: list[Rule]) -> str:
    """Reason of the first rule the row provably fails, else the catch-all reason."""
    branches = " ".join(f"WHEN {r.fails} THEN '{r.reason}'" for r in rules)
    return f"(CASE {branches} ELSE '{MISSING_REQUIRED_VALUE}' END)"


def first_failure(rules: list[Rule]) -> Column:
    return F.expr(first_failure_sql(rules))


def reason_or_null_sql(rules: list[Rule]) -> str:
    """NULL for a validated row, else its rejection reason."""
    return f"(CASE WHEN coalesce({all_valid_sql(rules)}, false) THEN NULL ELSE {first_failure_sql(rules)} END)"
