"""Regions of zones that riders mostly stay within."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _moved(flows: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Move nodes, one after the other, to the group that gains most, until none gains."""
    total, ends, group = flows.sum(), flows.sum(axis=1), group.copy()
    group_ends, gains = np.bincount(group, ends, len(flows)), True
    while gains:
        gains = False
        for node in range(len(flows)):
            own = group[node]
            group_ends[own] -= ends[node]
            shared = np.bincount(group, flows[node], len(flows))
            shared[own] -= flows[node, node]
            gain = shared - ends[node] * group_ends / total
            best = int(gain.argmax())
            if gain[best] > gain[own] + 1e-9 * ends[node]:
                group[node], gains = best, True
            group_ends[group[node]] += ends[node]
    return np.unique(group, return_inverse=True)[1]


def group_nodes(flows: np.ndarray) -> np.ndarray:
    """A group for each node of a symmetric matrix of trips, by the score of :func:`travel_regions`.

    Single nodes move first, then whole groups unite the same way, then nodes move again, until
    neither changes anything.
    """
    group = np.arange(len(flows))
    while True:
        before, group = group, _moved(flows, group)
        inside = np.eye(group.max() + 1)[group]
        group = _moved(inside.T @ flows @ inside, np.arange(group.max() + 1))[group]
        if (group == before).all():
            return group


def _regions(trips: pa.Table) -> pa.Table:
    trips = trips.sort_by([("a", "ascending"), ("b", "ascending")])
    pairs, counts = np.array([trips["a"], trips["b"]]), trips["trips"].to_numpy()
    zones, places = np.unique(pairs, return_inverse=True)
    a, b = places.reshape(2, -1)
    flows = np.zeros((len(zones), len(zones)))
    flows[a, b] = flows[b, a] = counts
    label = group_nodes(flows)
    same = label[a] == label[b]
    within = np.bincount(a[same], counts[same], len(zones)) + np.bincount(b[same], counts[same], len(zones))
    smallest = np.array([zones[label == group].min() for group in range(label.max() + 1)])
    return pa.table(
        {
            "location_id": pa.array(zones, pa.int32()),
            "region_id": pa.array(smallest[label], pa.int32()),
            "trips": flows.sum(axis=1).astype(np.int64),
            "trips_within": within.astype(np.int64),
        }
    )


def travel_regions(silver: DataFrame) -> DataFrame:
    """The region of every zone, named by its smallest zone, and how many trips stay within it.

    A grouping scores, for each region, the share of all trips within it minus the square of its
    share of all trip ends: regions hold more trips than chance would give them. Trips within one
    zone do not count.

    All trips are counted per pair of zones on the cluster. Validated ids allow at most 263 zones,
    so what is left to group fits one small task at any number of trips. The counts are
    ordered first, so the order of rows does not matter.
    """
    return (
        silver.where("pulocationid <> dolocationid")
        .groupBy(
            F.least("pulocationid", "dolocationid").alias("a"), F.greatest("pulocationid", "dolocationid").alias("b")
        )
        .agg(F.count("*").alias("trips"))
        .groupBy()
        .applyInArrow(_regions, "location_id int, region_id int, trips long, trips_within long")
    )
