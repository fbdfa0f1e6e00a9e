"""Expression helpers shared by the operators; all are built-in Spark SQL."""

from tripmart.functions.calendar import iso_weekday_sql, quarter_hour_start_sql, whole_seconds_sql
from tripmart.functions.exact import amount, amount_sql, exact_ratio, hundredths, hundredths_sql, ratio_sql
from tripmart.functions.labels import payment_label_sql

__all__ = [
    "amount",
    "amount_sql",
    "exact_ratio",
    "hundredths",
    "hundredths_sql",
    "iso_weekday_sql",
    "payment_label_sql",
    "quarter_hour_start_sql",
    "ratio_sql",
    "whole_seconds_sql",
]
