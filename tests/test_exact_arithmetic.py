"""The exact-arithmetic helpers against Python fractions on random values."""

from __future__ import annotations

import math
import random
from fractions import Fraction

from tripmart.functions.exact import hundredths_sql, ratio_sql, row_ratio_sql


def _half_away(q: Fraction) -> int:
    n = abs(q.numerator) * 2 + q.denominator
    r = n // (2 * q.denominator)
    return -r if q < 0 else r


def _expected_ratio(n: int, d: int, digits: int, scale: int) -> float | None:
    if d == 0:
        return None
    return _half_away(Fraction(n * scale * 10**digits, d)) / 10**digits


def test_ratio_matches_fractions(spark):
    rng = random.Random(7)
    pairs = []
    for _ in range(400):
        mag = rng.choice([10, 1000, 10**6, 10**12, 10**15])
        pairs.append((rng.randint(-mag, mag), rng.choice([0, 1, 2, 3, 7, 60, 100, 3100, rng.randint(-mag, mag) or 1])))
    pairs += [(5, 10), (-5, 10), (15, 10), (-15, 10), (1, 2), (-1, 2), (0, 5)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    for digits, scale in ((0, 1), (2, 1), (2, 100), (3, 100), (1, 100)):
        got = df.selectExpr("n", "d", f"{ratio_sql('n', 'd', digits, scale)} AS v", f"{row_ratio_sql('n', 'd', digits, scale)} AS w").collect()
        for r in got:
            want = _expected_ratio(r.n, r.d, digits, scale)
            assert r.v == want and r.w == want, (r, digits, scale, want)


def _expected_hundredths(x: float) -> int | None:
    if math.isnan(x) or math.isinf(x) or abs(x) >= 1.0e13:
        return None
    v = x * 100
    return _half_away(Fraction(v))


def test_hundredths_match_rounding_of_the_double(spark):
    rng = random.Random(11)
    values = [round(rng.uniform(-5000, 5000), 2) for _ in range(300)]
    values += [rng.uniform(-1e6, 1e6) for _ in range(100)]
    values += [0.005, -0.005, 0.125, -0.125, 1.005, 2.675, 0.0, -0.0, 1e-9, 123456789.125, float("nan"), float("inf"), -float("inf"), 1e17]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.selectExpr("x", f"{hundredths_sql('x')} AS h").collect():
        assert r.h == _expected_hundredths(r.x), r


def test_large_sums_convert_to_the_nearest_double(spark):
    from tripmart.functions.exact import amount_sql

    values = [6 * 10**15 + 1, 2**53 + 1, -(2**60) + 7, 123, -5]
    got = spark.createDataFrame([(v,) for v in values], "h bigint").selectExpr("h", f"{amount_sql('h')} AS a").collect()
    assert all(r.a == float(Fraction(r.h, 100)) for r in got)


def test_sums_count_every_finite_amount(spark):
    from tripmart.functions.exact import amount_sql, sum_hundredths_sql

    def total(*amounts):
        df = spark.createDataFrame([(x,) for x in amounts], "x double")
        return df.selectExpr(f"{amount_sql(sum_hundredths_sql('x'))} AS s").first().s

    assert total(1e17, 10.0) == 1e17 + 10
    assert total(8e16, 8e16, 8e16) == 2.4e17
    assert total(0.1, 0.2, None, float("nan"), float("inf")) == 0.3
    assert total(-1.5, 1e7) == 9999998.5
    assert total(None) is None and total(float("nan")) is None
