"""Exact arithmetic on money and distances.

Amounts in trip records carry at most two decimals. Summing them as doubles makes the
result depend on row order, and rounding a double such as 1.005 is ambiguous. Instead
every amount is turned into whole hundredths (a ``bigint``), sums are exact integer sums,
and a quotient is rounded half away from zero with integer division:
``round(n / d) = sign(n / d) * ((2|n| + |d|) div 2|d|)``. Only the final value becomes a
double, rounded once. The division runs on ``decimal(38, 0)`` so that scaling a large sum
cannot overflow a long (a decimal overflow raises instead of wrapping); it is applied to
aggregated rows, so its cost does not grow with the trip count.

The helpers build Spark SQL expression text: each output column then costs one
expression parse on the JVM side instead of one Python-to-JVM call per operator node.
Arguments are SQL expressions too (usually column names).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "DECIMAL(38,0)"


_INFINITY = "double('infinity')"
# Up to this many dollars a sum of 64-bit hundredths has room for nine billion amounts.
_NARROW = 1.0e7
# Amounts beyond this many dollars count as this many, which keeps wide sums in range.
_WIDEST = 1.0e25


def hundredths_sql(x: str) -> str:
    """Whole hundredths of an amount as ``bigint``, rounded half away from zero.

    NULL for NULL, NaN and infinity, and from ten trillion dollars up, where
    :func:`wide_hundredths_sql` applies. The expression is short because it runs for every row.
    """
    v = f"{x} * 100"
    return f"(CASE WHEN abs({x}) < 1.0e13 THEN CAST({v} + CASE WHEN {x} < 0 THEN -0.5D ELSE 0.5D END AS BIGINT) END)"


def wide_hundredths_sql(x: str) -> str:
    """:func:`hundredths_sql` as a decimal, for finite amounts of any size; slower."""
    bounded = f"greatest(least({x}, {_WIDEST}D), -{_WIDEST}D)"
    return f"(CASE WHEN abs({x}) < {_INFINITY} THEN CAST({bounded} * 100 AS {_WIDE}) END)"


def sum_hundredths_sql(x: str) -> str:
    """Sum of an amount in whole hundredths; every finite amount counts and no sum overflows.

    Ordinary amounts are summed as 64-bit integers and the rare larger ones as decimals.
    """
    narrow = f"sum(CASE WHEN abs({x}) < {_NARROW}D THEN {hundredths_sql(x)} END)"
    wide = f"sum(CASE WHEN abs({x}) >= {_NARROW}D THEN {wide_hundredths_sql(x)} END)"
    return f"coalesce(CAST({narrow} AS {_WIDE}) + coalesce({wide}, 0), {wide})"


def _scaled_double(q: str, digits: int) -> str:
    """Integer ``q`` divided by ``10**digits`` as the nearest double (one rounding, any size)."""
    if not digits:
        return f"CAST({q} AS DOUBLE)"
    return f"CAST(CAST({q} AS {_WIDE}) / {10**digits} AS DOUBLE)"


def amount_sql(h: str) -> str:
    """An exact count of hundredths back as a double amount."""
    return _scaled_double(h, 2)


def ratio_sql(num: str, den: str, digits: int, scale: int = 1) -> str:
    """``scale * num / den`` rounded half away from zero to ``digits`` decimals, as a double.

    ``num`` and ``den`` are integral expressions. The result is NULL when either is NULL or
    ``den`` is zero.
    """
    n = f"(CAST({num} AS {_WIDE}) * {scale * 10**digits})"
    d = f"CAST({den} AS {_WIDE})"
    top, bottom = f"(abs({n}) * 2 + abs({d}))", f"(abs({d}) * 2)"
    # floor division kept in decimals: the remainder is taken off first, so the quotient is exact
    q = f"CAST(({top} - {top} % {bottom}) / {bottom} AS {_WIDE})"
    signed = f"(CASE WHEN ({n} < 0) != ({d} < 0) THEN -{q} ELSE {q} END)"
    return f"(CASE WHEN {d} != 0 THEN {_scaled_double(signed, digits)} END)"


# Operands below this magnitude keep every intermediate of the long-integer path in range.
_LONG_SAFE = 10**14


def row_ratio_sql(num: str, den: str, digits: int, scale: int = 1) -> str:
    """:func:`ratio_sql` for per-row use: 64-bit integer arithmetic when the operands are in
    range (every realistic amount), the decimal path otherwise. Both give the same value: in
    range the quotient stays below 2**53, so dividing it as a double rounds once.
    """
    k = scale * 10**digits
    if k >= _LONG_SAFE:
        return ratio_sql(num, den, digits, scale)
    limit = _LONG_SAFE // k
    n = f"({num} * {k})"
    q = f"((abs({n}) * 2 + abs({den})) div (abs({den}) * 2))"
    signed = f"(CASE WHEN ({num} < 0) != ({den} < 0) THEN -{q} ELSE {q} END)"
    fast = f"(CAST({signed} AS DOUBLE) / {float(10**digits)})" if digits else f"CAST({signed} AS DOUBLE)"
    return (
        f"(CASE WHEN {den} = 0 THEN NULL"
        f" WHEN abs({num}) < {limit} AND abs({den}) < {_LONG_SAFE} THEN {fast}"
        f" ELSE {ratio_sql(num, den, digits, scale)} END)"
    )


def hundredths(x: str) -> Column:
    """Column form of :func:`hundredths_sql`."""
    return F.expr(hundredths_sql(x))


def amount(h: str) -> Column:
    """Column form of :func:`amount_sql`."""
    return F.expr(amount_sql(h))


def exact_ratio(num: str, den: str, digits: int, scale: int = 1) -> Column:
    """Column form of :func:`ratio_sql`."""
    return F.expr(ratio_sql(num, den, digits, scale))
