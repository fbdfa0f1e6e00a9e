"""Refunds in the billing export of the meter vendors, matched to the charges they take back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.config import MonthConfig
from tripmart.functions.exact import amount_sql, hundredths_sql, ratio_sql, wide_hundredths_sql
from tripmart.operators.rules import all_valid, trip_rules


def refund_pairs_profile(billing: DataFrame, cfg: MonthConfig = MonthConfig()) -> DataFrame:
    """Per vendor, how many validated trips and how much fare count although they were paid back.

    ``billing`` has the raw trip columns and ``vendor_trip_id``. A refund (fare below 0) pairs
    with a charge of the same vendor, trip number and opposite fare in whole cents, each row in
    one pair at most. Rows lacking one of these pair with none.

    Rows are counted per vendor, number and fare, which gives the pairs without joining refunds
    to charges; repeated rows combine on each task before the shuffle.
    """
    cents = f"abs(coalesce({hundredths_sql('fare_amount')}, {wide_hundredths_sql('fare_amount')}))"
    rows = billing.select(
        "vendorid",
        "vendor_trip_id",
        F.expr(f"{cents} AS cents"),
        F.coalesce(all_valid(trip_rules(cfg)), F.lit(False)).alias("valid"),
        F.expr("coalesce(fare_amount < 0, false) AS refund"),
        F.expr("coalesce(fare_amount > 0, false) AS charge"),
    )
    alike = rows.groupBy("vendorid", "vendor_trip_id", "cents").agg(
        F.count_if("valid").alias("valid_trips"),
        F.count_if("refund").alias("refunds"),
        F.count_if("charge").alias("charges"),
        F.count_if(F.col("valid") & F.col("charge")).alias("valid_charges"),
    )
    known = "vendorid IS NOT NULL AND vendor_trip_id IS NOT NULL AND cents IS NOT NULL"
    pairs = alike.selectExpr(
        "*",
        f"CASE WHEN {known} THEN least(charges, refunds) ELSE 0 END AS paired",
        f"CASE WHEN {known} THEN least(valid_charges, refunds) ELSE 0 END AS doubled",
    )
    per_vendor = pairs.groupBy("vendorid").agg(
        F.sum("valid_trips").alias("valid_trips"),
        F.sum("refunds").alias("refund_rows"),
        F.sum("paired").alias("paired_refunds"),
        F.sum("doubled").alias("double_counted_trips"),
        F.expr("sum(CASE WHEN doubled > 0 THEN CAST(doubled * cents AS DECIMAL(38,0)) END) AS cents"),
    )
    return per_vendor.selectExpr(
        "vendorid",
        "valid_trips",
        "refund_rows",
        "paired_refunds",
        "double_counted_trips",
        f"{amount_sql('coalesce(cents, 0)')} AS double_counted_fare",
        f"{ratio_sql('double_counted_trips', 'valid_trips', 3, 100)} AS pct_double_counted",
    )
