"""Waiting cabs, travel times, forecasts and demand shifts, on made-up trips and against plain Python."""

from __future__ import annotations

import datetime as dt
import heapq
import statistics
from collections import Counter, defaultdict, deque
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.edge_rows import D, P, row, trips_frame
from tests.test_fleet_and_refunds import at, silver_of
from tripmart.operators import forecast, shifts, travel, waiting
from tripmart.plans import jobs


def trips_of(spark, tables, *columns):
    return [tuple(r) for r in jobs._silver(spark, tables).select(*columns).collect()]


def plain_queue(trips, minutes):
    """One queue per zone, moment by moment."""
    moments = defaultdict(list)
    for pickup, dropoff, origin, goal in trips:
        moments[goal].append((dropoff, 0))
        moments[origin].append((pickup, 1))
    result = {}
    for zone, events in moments.items():
        cabs, waits = deque(), []
        for moment, pickup in sorted(events):
            while cabs and moment - cabs[0] > dt.timedelta(minutes=minutes):
                cabs.popleft()
            if not pickup:
                cabs.append(moment)
            elif cabs:
                waits.append((moment - cabs.popleft()) // dt.timedelta(microseconds=1))
        pickups = sum(p for _, p in events)
        mean = Decimal(sum(waits)) / (60_000_000 * len(waits)) if waits else None
        rounded = mean if mean is None else float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP))
        result[zone] = (len(events) - pickups, pickups, len(waits), rounded)
    return result


def test_waiting_times_of_a_few_cabs(spark):
    to_zone = {"pulocationid": 50, "dolocationid": 7}
    from_zone = {"pulocationid": 7, "dolocationid": 60}
    silver = silver_of(
        spark,
        {P: at(6, 7), D: at(6, 8), **to_zone},
        {P: at(6, 7), D: at(6, 8, 10), **to_zone},
        *({P: at(6, h, m), D: at(6, 23), **from_zone} for h, m in ((8, 5), (8, 6), (9, 10))),
    )
    rows = {r.location_id: tuple(r)[1:] for r in waiting.cab_waiting_times(silver).collect()}
    assert rows == {7: (2, 3, 2, 32.5), 50: (0, 2, 0, None), 60: (3, 0, 0, None)}
    assert waiting.cab_waiting_times(silver_of(spark)).collect() == []


@pytest.mark.parametrize("minutes", [60, 1440])
def test_waiting_times_match_a_plain_queue(spark, small_dir, minutes):
    silver = jobs._silver(spark, small_dir)
    want = plain_queue(trips_of(spark, small_dir, P, D, "pulocationid", "dolocationid"), minutes)
    got = {r.location_id: tuple(r)[1:] for r in waiting.cab_waiting_times(silver, minutes).collect()}
    assert got == want


def test_travel_times_match_shortest_paths(spark, small_dir):
    direct = defaultdict(list)
    for pickup, dropoff, origin, goal in trips_of(spark, small_dir, P, D, "pulocationid", "dolocationid"):
        if origin != goal:
            direct[origin, goal].append((dropoff - pickup) // dt.timedelta(seconds=1))
    links = {way: statistics.median_low(seconds) for way, seconds in direct.items() if len(seconds) >= 5}
    onward = defaultdict(list)
    for (origin, goal), seconds in links.items():
        onward[origin].append((goal, seconds))
    want = {}
    for start in list(onward):
        done, waiting_ways = {}, [((0, 0), start)]
        while waiting_ways:
            cost, zone = heapq.heappop(waiting_ways)
            if zone not in done:
                done[zone] = cost
                for goal, seconds in onward[zone]:
                    heapq.heappush(waiting_ways, ((cost[0] + seconds, cost[1] + 1), goal))
        want |= {(start, zone): (links.get((start, zone)), *cost) for zone, cost in done.items() if zone != start}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.zone_travel_times(spark, small_dir).collect()}
    assert got == want and any(direct is None for direct, _, _ in got.values())
    assert travel.zone_travel_times(silver_of(spark)).collect() == []


def test_fee_effect_compares_the_same_mix(spark):
    def trip(day, minutes, **changes):
        return row({P: at(day, 8), D: at(day, 8) + dt.timedelta(minutes=minutes), **changes})

    other = {"dolocationid": 30}
    trips = [
        trip(2, 10), trip(3, 20), trip(6, 12), trip(7, 12), trip(8, 12, cbd_congestion_fee=0.75),
        trip(2, 40, **other), trip(2, 40, **other), trip(6, 50, **other, cbd_congestion_fee=None),
        trip(11, 9),  # a weekend without trips before
        trip(9, 200),  # too long to count
    ]
    rows = {r.fee_route: tuple(r)[1:] for r in travel.fee_effect_on_travel_time(trips_frame(spark, trips)).collect()}
    assert rows == {True: (8, 2, 3, 15.0, 12.0, -20.0), False: (8, 2, 1, 40.0, 50.0, 25.0)}


def test_demand_shift_matches_every_split(spark, small_dir):
    counts = Counter(trips_of(spark, small_dir, "pulocationid", "pickup_date"))
    per_day = Counter()
    for (_, day), n in counts.items():
        per_day[day] += n
    days = sorted(per_day)

    def spread(values):
        mean = sum(values) / len(values)
        return sum((v - mean) ** 2 for v in values)

    for r in jobs.zone_demand_shifts(spark, small_dir).collect():
        share = [100 * counts[r.location_id, day] / per_day[day] for day in days]
        errors = {i: spread(share[:i]) + spread(share[i:]) for i in range(4, len(days) - 3)}
        best = next(i for i, e in errors.items() if e <= min(errors.values()) + 1e-9 * spread(share))
        assert r.shift_date == days[best]
        assert (r.share_before, r.share_after) == pytest.approx((sum(share[:best]) / best, sum(share[best:]) / (len(days) - best)))
        assert r.pct_explained == pytest.approx(100 * (1 - errors[best] / spread(share)), abs=1e-6)


def test_demand_shift_needs_enough_different_days(spark):
    def days(n, zone=10):
        return [{P: at(d, 8), D: at(d, 9), "pulocationid": zone} for d in range(1, n + 1)]

    none = (None,) * 4
    assert [tuple(r) for r in shifts.zone_demand_shifts(silver_of(spark, *days(7), *days(3, 11))).collect()] == [(10, *none), (11, *none)]
    assert [tuple(r) for r in shifts.zone_demand_shifts(silver_of(spark, *days(9))).collect()] == [(10, *none)]
    step = {r.location_id: tuple(r)[1:] for r in shifts.zone_demand_shifts(silver_of(spark, *days(8), *days(4, 11))).collect()}
    assert step == {10: (dt.date(2025, 1, 5), 50.0, 100.0, 100.0), 11: (dt.date(2025, 1, 5), 50.0, 0.0, 100.0)}


def test_forecast_beats_last_week_and_learns_nothing_after_the_cut(spark, small_dir):
    silver = jobs._silver(spark, small_dir)
    rows = jobs.zone_demand_forecast(spark, small_dir).collect()
    hours = Counter((zone, p.replace(minute=0, second=0, microsecond=0)) for zone, p in trips_of(spark, small_dir, "pulocationid", P))
    assert len(rows) == len({(r.location_id, r.hour_start) for r in rows}) == 263 * 168
    assert all(r.actual_trips == hours[r.location_id, r.hour_start] and r.forecast_trips >= 0 for r in rows)
    error = sum((r.forecast_trips - r.actual_trips) ** 2 for r in rows)
    plain = sum((hours[r.location_id, r.hour_start - dt.timedelta(7)] - r.actual_trips) ** 2 for r in rows)
    assert error <= 0.6 * plain
    # without the week itself the forecasts are the same
    blind = forecast.zone_demand_forecast(silver.where(f"{P} < '2025-01-25'")).collect()
    assert {(r[0], r[1], r[3]) for r in blind} == {(r[0], r[1], r[3]) for r in rows}
    assert {r.forecast_trips for r in forecast.zone_demand_forecast(silver.limit(0)).collect()} == {0.0}
