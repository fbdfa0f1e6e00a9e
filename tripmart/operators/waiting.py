"""How long cabs wait in a zone after a dropoff until the next passenger takes them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.exact import ratio_sql
from tripmart.operators.rules import DROPOFF, PICKUP
from tripmart.sources.workspace import stored_step

_DAY = 86_400_000_000
_PARTS = 16  # a day's zones are dealt to so many groups
_EFFECT = pa.schema(
    [("location_id", pa.int32())]
    + [(name, pa.int64()) for name in ("day", "carried", "pickups", "low", "high", "passed_on")]
)


def _served(
    dropoffs: np.ndarray, pickups: np.ndarray, first: int, wait: int
) -> tuple[int, int, int]:
    """Serve ``pickups`` with the cabs of ``dropoffs``, of which the first ``first`` are gone.

    Cabs leave in the order they came, so those that wait are always the last ones, and it is
    enough to know the first of them. Returns it, the cabs taken and their waits added up.
    """
    oldest = np.searchsorted(dropoffs, pickups - wait, "left").tolist()
    there = np.searchsorted(dropoffs, pickups, "right").tolist()
    taken, cabs, passengers = [], first, []
    for i, (gone, n) in enumerate(zip(oldest, there, strict=True)):
        cabs = max(cabs, gone)
        if cabs < n:
            taken.append(cabs)
            passengers.append(i)
            cabs += 1
    return cabs, len(taken), int((pickups[passengers] - dropoffs[taken]).sum())


def _zones(table: pa.Table) -> Iterator[tuple[dict, np.ndarray, np.ndarray, int]]:
    """For each zone of a day: its first row, its dropoffs and pickups in order, and how many of
    the dropoffs are of the day before."""
    table = table.sort_by([("location_id", "ascending"), ("micros", "ascending")])
    zones, micros, change = (table[c].to_numpy() for c in ("location_id", "micros", "change"))
    starts = np.flatnonzero(np.diff(zones, prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], len(zones)), strict=True):
        row = table.slice(start, 1).to_pylist()[0]
        of_zone, arrives = micros[start:end], change[start:end] > 0
        dropoffs = of_zone[arrives]
        yield row, dropoffs, of_zone[~arrives], int(np.searchsorted(dropoffs, row["day"] * _DAY))


def _effects(table: pa.Table, wait: int) -> pa.Table:
    """What a day does to the first cab that waits: it adds ``pickups``, but stays in bounds."""
    rows = []
    for row, dropoffs, pickups, carried in _zones(table):
        low, high = (_served(dropoffs, pickups, first, wait)[0] for first in (0, carried))
        passed_on = int(np.searchsorted(dropoffs, (row["day"] + 1) * _DAY - wait))
        rows.append((row["location_id"], row["day"], carried, len(pickups), low, high, passed_on))
    names = ["location_id", "day", "carried", "pickups", "low", "high", "passed_on"]
    return pa.table(dict(zip(names, zip(*rows, strict=True), strict=True))).cast(_EFFECT)


def _first_cabs(days: pa.Table) -> pa.Table:
    """The first cab that waits as each day of a zone begins, from day to day."""
    days = days.sort_by("day")
    first, cab = [], 0
    for day in days.to_pylist():
        cab = min(cab, day["carried"])
        first.append(cab)
        cab = max(min(max(cab + day["pickups"], day["low"]), day["high"]) - day["passed_on"], 0)
    return days.select(["location_id", "day"]).append_column("first", pa.array(first, pa.int64()))


def cab_waiting_times(silver: DataFrame, max_wait_minutes: int = 60) -> DataFrame:
    """Dropoffs, pickups, cabs that found a passenger and their average wait, per zone.

    A dropoff leaves a cab waiting in its zone; a pickup takes the one that has waited longest. A
    cab that has waited more than ``max_wait_minutes`` (at most a day) leaves. At the same
    instant dropoffs come before pickups.

    Days are handled apart, and a day's zones are dealt to several groups, so neither a busy zone
    nor a long history meets in one place. What a day does to the queue does not depend on the details of the day before: it is
    summed up in a few numbers per day, from which the queue at each midnight follows. With that,
    all days are served at the same time.
    """
    if not 0 < max_wait_minutes <= 1440:
        raise ValueError("max_wait_minutes must be between 1 and 1440")
    wait = max_wait_minutes * 60_000_000
    micros = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {})"
    events = silver.selectExpr(
        f"stack(2, dolocationid, {micros.format(DROPOFF)}, 1, pulocationid, {micros.format(PICKUP)}, -1)"
        " AS (location_id, micros, change)"
    )
    # cabs that may still wait at midnight belong to the next day too
    last_day = f"IF(change > 0, (micros + {wait}) DIV {_DAY}, micros DIV {_DAY})"
    moments = stored_step(
        events.selectExpr(
            "*", f"location_id % {_PARTS} AS part", f"explode(sequence(micros DIV {_DAY}, {last_day})) AS day"
        )
    )
    days = moments.groupBy("day", "part").applyInArrow(
        lambda table: _effects(table, wait),
        "location_id int, day long, carried long, pickups long, low long, high long, passed_on long",
    )
    first = days.groupBy("location_id").applyInArrow(_first_cabs, "location_id int, day long, first long")

    def serve(table: pa.Table) -> pa.Table:
        rows = []
        for row, dropoffs, pickups, carried in _zones(table):
            _, taken, waited = _served(dropoffs, pickups, row["first"], wait)
            rows.append((row["location_id"], len(dropoffs) - carried, len(pickups), taken, waited))
        zone, *counts = zip(*rows, strict=True)
        names = ("dropoffs", "pickups", "taken", "waited")
        return pa.table({"location_id": pa.array(zone, pa.int32())} | dict(zip(names, counts, strict=True)))

    served = (
        moments.join(F.broadcast(first), ["location_id", "day"])  # one row per zone and day
        .groupBy("day", "part")
        .applyInArrow(serve, "location_id int, dropoffs long, pickups long, taken long, waited long")
    )
    return (
        served.groupBy("location_id")
        .sum("dropoffs", "pickups", "taken", "waited")
        .toDF("location_id", "dropoffs", "pickups", "cabs_reused", "waited")
        .selectExpr(
            "location_id",
            "dropoffs",
            "pickups",
            "cabs_reused",
            f"{ratio_sql('waited', 'cabs_reused * 60000000', 2)} AS avg_wait_minutes",
        )
    )
