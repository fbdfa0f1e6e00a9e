"""Charges of the billing export that seem to bill one ride more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.exact import hundredths_sql
from tripmart.operators.rules import DROPOFF, PICKUP

_FINITE = "{0} > -double('infinity') AND {0} < double('infinity')"
_PLACE = ["vendorid", "pulocationid", "dolocationid"]
_KNOWN = [*_PLACE, PICKUP, DROPOFF]
_CHARGE = ["vendorid", "vendor_trip_id", PICKUP, DROPOFF, "pulocationid", "dolocationid", "trip_distance", "fare_amount"]


def double_billed_rides(billing: DataFrame, seconds: int = 60, hundredths: int = 10) -> DataFrame:
    """Charges with at least one other charge alike, and how many of them there are.

    Charges (fare above 0) are alike if vendor and zones are equal, pickups and dropoffs each
    differ by at most ``seconds`` and distances by at most ``hundredths`` of a mile. A missing
    value is like no other. Repeated rows are charges of their own.

    Charges are dealt by vendor, zones and hour of pickup, which divides busy zones. Only the few
    near the start or end of an hour are sent to the next one too, so hardly any charge moves more
    than once. Each is then compared with the different rides picked up around the same time;
    equal rides are counted, not compared.
    """
    within = f"INTERVAL {seconds} SECONDS"
    hour = "unix_date(to_date({0})) * 24 + hour({0})"
    dealt = (
        billing.where(f"fare_amount > 0 AND {_FINITE.format('fare_amount')} AND {_FINITE.format('trip_distance')}")
        .dropna(subset=_KNOWN)
        .select(
            *_CHARGE,
            F.expr(f"explode(sequence({hour.format(f'({PICKUP} - {within})')}, {hour.format(f'({PICKUP} + {within})')})) AS hour"),
        )
        .repartition(*_PLACE, "hour")
    )
    group = ", ".join([*_PLACE, "hour"])
    equal = f"PARTITION BY {group}, {PICKUP}, {DROPOFF}, hundredths ORDER BY {PICKUP}"
    counted = dealt.selectExpr("*", f"{hundredths_sql('trip_distance')} AS hundredths").selectExpr(
        "*",
        f"count(*) OVER ({equal} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS charges",
        f"row_number() OVER ({equal}) = 1 AS is_first",
    )
    around = counted.selectExpr(
        "*",
        f"collect_list(IF(is_first, struct({DROPOFF} AS dropoff, hundredths AS miles, charges), NULL)) OVER ("
        f"PARTITION BY {group} ORDER BY {PICKUP} RANGE BETWEEN {within} PRECEDING AND {within} FOLLOWING) AS near",
    )
    alike = (
        f"aggregate(near, -1L, (n, r) -> n + IF({DROPOFF} BETWEEN r.dropoff - {within} AND r.dropoff + {within}"
        f" AND abs(hundredths - r.miles) <= {hundredths}, r.charges, 0L))"
    )
    # a charge sent to two hours is reported in its own
    return (
        around.where(f"hour = {hour.format(PICKUP)}")
        .select(*_CHARGE, F.expr(alike).alias("alike_charges"))
        .where("alike_charges > 0")
    )
