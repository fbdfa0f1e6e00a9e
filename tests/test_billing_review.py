"""Double billing, the learned tariff and margins of error, on made-up trips and by brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.edge_rows import D, P, row, trips_frame
from tests.test_fleet_and_refunds import at
from tests.test_plans import formatted
from tripmart.operators import double_billing, margins, split, tariff
from tripmart.plans import jobs

MINUTE = dt.timedelta(seconds=60)


def test_alike_is_not_passed_on(spark):
    start = at(6, 8)
    charges = [row({P: start + dt.timedelta(seconds=s), D: start + dt.timedelta(minutes=20)}) for s in (0, 50, 100)]
    trips = trips_frame(spark, charges).selectExpr("1L AS vendor_trip_id", "*")
    assert sorted((r[P], r.alike_charges) for r in double_billing.double_billed_rides(trips).collect()) == [
        (start, 1), (start + dt.timedelta(seconds=50), 2), (start + dt.timedelta(seconds=100), 1)
    ]
    assert double_billing.double_billed_rides(trips.limit(0)).collect() == []


def test_charges_around_a_full_hour_are_compared(spark):
    """Also where clocks are set forward between them."""
    before = dt.datetime(2025, 3, 9, 2, 59, 40)
    charges = [row({P: before + dt.timedelta(seconds=s), D: before + 20 * MINUTE}) for s in (0, 0, 40, 61)]
    trips = trips_frame(spark, charges).selectExpr("1L AS vendor_trip_id", "*")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(((r[P] - before).seconds, r.alike_charges) for r in double_billing.double_billed_rides(trips).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(0, 2), (0, 2), (40, 3), (61, 1)]


def test_charges_are_shuffled_once(spark, smoke_dir):
    plan = formatted(jobs.double_billed_rides(spark, smoke_dir)).split("\n\n")[0]
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_double_billing_matches_all_pairs(spark, request, tables):
    folder = request.getfixturevalue(tables)
    places = defaultdict(list)
    for r in jobs._billing(spark, folder).collect():
        known = (r.vendorid, r.pulocationid, r.dolocationid, r[P], r[D], r.trip_distance)
        if r.fare_amount and 0 < r.fare_amount < math.inf and None not in known and math.isfinite(r.trip_distance):
            places[known[:3]].append(r)
    want = Counter()
    for rides in places.values():
        for i, a in enumerate(rides):
            n = sum(
                abs(a[P] - b[P]) <= MINUTE and abs(a[D] - b[D]) <= MINUTE
                and abs(round(a.trip_distance * 100) - round(b.trip_distance * 100)) <= 10
                for j, b in enumerate(rides) if i != j
            )
            if n:
                want[a.vendorid, a.vendor_trip_id, a[P], a[D], a.pulocationid, a.dolocationid, a.trip_distance, a.fare_amount, n] += 1
    got = Counter(tuple(r) for r in jobs.double_billed_rides(spark, folder).collect())
    assert got == want and want


def test_tariff_is_learned_despite_wild_values(spark):
    rng = random.Random(2)
    rows = []
    for i in range(3000):
        miles, minutes = round(rng.expovariate(0.4) + 0.1, 2), rng.randrange(1, 60)
        fare = 4 + 1.75 * miles + 0.6 * minutes
        changes = {P: at(6, 8), D: at(6, 8) + minutes * MINUTE, "trip_distance": miles, "fare_amount": round(fare, 2)}
        if i % 20 == 0:  # charged far too much, or an absurd distance
            changes |= {"fare_amount": 40 * fare} if i % 40 else {"trip_distance": 90_000.0}
        rows.append(row({**changes, "ratecodeid": 2 if i % 100 == 1 else 1}, 7))
    trips = trips_frame(spark, rows)
    usual = tariff.learn_tariff(trips)
    assert usual == pytest.approx((4, 1.75, 0.6), abs=0.01)
    summary = {r.ratecodeid: r for r in tariff.fares_above_meter(trips, usual).collect()}
    assert (summary[1].trips, summary[1].overcharged_trips, summary[2].overcharged_trips) == (2970, 75, 0)
    high = tariff.overcharged(tariff.with_expected_fare(trips, usual)).collect()
    assert summary[1].excess_fare == pytest.approx(sum(r.fare_amount - r.expected_fare for r in high))


def test_no_standard_trips_no_tariff(spark):
    trips = trips_frame(spark, [row({"ratecodeid": None}), row({"ratecodeid": 5})])
    assert tariff.learn_tariff(trips) is None
    rows = {tuple(r) for r in tariff.fares_above_meter(trips, None).collect()}
    assert rows == {(1, None, 1, *[None] * 5), (1, 5, 1, *[None] * 5)}


def test_tariff_is_close_to_the_best_one(spark, small_dir):
    trips = split.valid_trips(jobs._trips(spark, small_dir)).where("ratecodeid = 1")
    rows = [(1.0, r.trip_distance, (r[D] - r[P]) // dt.timedelta(seconds=1) / 60, r.fare_amount) for r in trips.collect()]
    data = np.array(rows)

    def off(rates):
        return np.sort(np.abs(data[:, 3] - data[:, :3] @ rates))[: math.ceil(0.9 * len(data))].mean()

    learned = np.array(tariff.learn_tariff(trips))
    rng, best = np.random.default_rng(1), learned
    for _ in range(2000):
        best = min(best, best + rng.normal(size=3) * (1, 0.3, 0.1) * 10 ** rng.uniform(-4, 0.3), key=off)
    assert off(learned) <= off(best) + 0.01


def test_margins_hold_the_middle_of_redraws(spark, small_dir):
    silver, zones = jobs._silver(spark, small_dir), jobs._zones(spark, small_dir)
    rows = {(r.borough, r.measure): r for r in jobs.fee_effect_margins(spark, small_dir).collect()}
    assert rows == {(r.borough, r.measure): r for r in margins.fee_effect_margins(silver.repartition(5), zones).collect()}
    names = {r.locationid: r.borough for r in zones.collect()}
    trips, money = defaultdict(Counter), defaultdict(Counter)
    for r in silver.select("pulocationid", "pickup_date", "total_amount").collect():
        trips[names[r.pulocationid]][r.pickup_date.day] += 1
        money[names[r.pulocationid]][r.pickup_date.day] += r.total_amount
    rng = np.random.default_rng(3)
    draws = [np.concatenate([rng.integers(1, 5, 4), rng.integers(5, 32, 27)]) for _ in range(3000)]

    def change(borough, measure, days):
        values = []
        for side in (days[:4], days[4:]):
            n = sum(trips[borough][int(d)] for d in side)
            if not n:
                return None
            values.append(n / len(side) if measure == "trips_per_day" else sum(money[borough][int(d)] for d in side) / n)
        return values[1] - values[0]

    for (borough, measure), r in rows.items():
        assert r.change == pytest.approx(change(borough, measure, np.arange(1, 32)))
        redrawn = np.array([c for days in draws if (c := change(borough, measure, days)) is not None])
        assert (redrawn <= r.change_low + 1e-9).mean() >= 0.01 and (redrawn < r.change_low - 1e-9).mean() <= 0.04
        assert (redrawn >= r.change_high - 1e-9).mean() >= 0.01 and (redrawn > r.change_high + 1e-9).mean() <= 0.04
    both = {b for b in trips if any(trips[b][d] for d in range(1, 5)) and any(trips[b][d] for d in range(5, 32))}
    assert set(rows) == {(b, m) for b in both for m in ("trips_per_day", "revenue_per_trip")}
