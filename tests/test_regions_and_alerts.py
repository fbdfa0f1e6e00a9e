"""Travel regions and alerts for quiet zones, on made-up trips and by plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tests.edge_rows import D, P, row, trips_frame
from tests.test_fleet_and_refunds import at, silver_of
from tripmart.operators import regions, split
from tripmart.plans import jobs
from tripmart.streaming import alert_stream

HOUR = dt.timedelta(hours=1)


def score(trips: Counter, region: dict[int, int]) -> float:
    within, ends, total = Counter(), Counter(), sum(trips.values())
    for (a, b), n in trips.items():
        ends[region[a]] += n
        ends[region[b]] += n
        within[region[a]] += n * (region[a] == region[b])
    return sum(within[r] / total - (ends[r] / 2 / total) ** 2 for r in ends)


def test_planted_regions_are_found(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(3000):
        a = rng.randrange(1, 41)
        b = a % 4 + 4 * rng.randrange(10) + (4 if a % 4 == 0 else 0) if rng.random() < 0.7 else rng.randrange(1, 41)
        rows.append(row({"pulocationid": a, "dolocationid": min(max(b, 1), 40)}))
    silver = split.silver_trips(trips_frame(spark, rows))
    got = regions.travel_regions(silver).collect()
    assert {r.location_id: r.region_id for r in got} == {z: (z - 1) % 4 + 1 for z in range(1, 41)}
    swapped = silver.selectExpr("dolocationid AS pulocationid", "pulocationid AS dolocationid")
    assert sorted(regions.travel_regions(swapped.repartition(5)).collect()) == sorted(got)
    assert regions.travel_regions(silver.limit(0)).collect() == []


def test_regions_score_as_well_as_other_groupings(spark, small_dir):
    trips = Counter()
    for a, b in jobs._silver(spark, small_dir).select("pulocationid", "dolocationid").collect():
        if a != b:
            trips[min(a, b), max(a, b)] += 1
    rows = jobs.travel_regions(spark, small_dir).collect()
    region = {r.location_id: r.region_id for r in rows}
    ends, within = Counter(), Counter()
    for pair, n in trips.items():
        for zone in pair:
            ends[zone] += n
            within[zone] += n * (region[pair[0]] == region[pair[1]])
    assert {r.location_id: (r.trips, r.trips_within) for r in rows} == {z: (n, within[z]) for z, n in ends.items()}
    assert all(r == min(z for z, other in region.items() if other == r) for r in region.values())
    boroughs = {r.locationid: r.borough for r in jobs._zones(spark, small_dir).collect()}
    assert score(trips, region) > max(0, score(trips, {z: boroughs[z] for z in region}))


def plain_alerts(pickups, end):
    found = set()
    for zone, moments in pickups.items():
        ordered = sorted(moments)
        for last, following in zip(ordered, [*ordered[1:], None], strict=True):
            if (following or end) - last >= HOUR:
                found.add((zone, last, last + HOUR, following))
    return found


def test_alerts_of_late_trips_in_any_order(spark, scratch, small_dir):
    """Files arrive in no order of time, and the stream is stopped and started again in between."""
    pickups = defaultdict(set)
    for zone, moment in jobs._silver(spark, small_dir).select("pulocationid", P).collect():
        pickups[zone].add(moment)
    end = dt.datetime(2025, 2, 1)
    raw = jobs._trips(spark, small_dir)
    for part in range(3):
        raw.where(f"abs(xxhash64({P}, {D})) % 3 = {part}").coalesce(1).write.parquet(f"{scratch}/new/{part}")
        alerts = alert_stream.quiet_zone_alerts(spark, f"{scratch}/new/*", f"{scratch}/out")
    assert {tuple(r) for r in alerts.collect()} == plain_alerts(pickups, end)
    assert {tuple(r) for r in jobs.quiet_zone_alerts(spark, small_dir).collect()} == plain_alerts(pickups, end)


@pytest.mark.parametrize("minutes,expected", [(59, 1), (60, 2), (61, 2)])
def test_a_pickup_on_the_hour_comes_too_late(spark, minutes, expected):
    silver = silver_of(spark, *({P: at(6, 8, 30) + dt.timedelta(minutes=m), D: at(7, 8)} for m in (0, 0, minutes)))
    stretches = alert_stream.busy_stretches(silver)
    assert alert_stream.quiet_spells(stretches, "TIMESTAMP_NTZ '2025-02-01'").count() == expected
    # while the stream runs, the last zone's hour is not over yet
    assert alert_stream.quiet_spells(stretches, "TIMESTAMP_NTZ '2025-01-06 10:20:00'").count() == expected - 1
