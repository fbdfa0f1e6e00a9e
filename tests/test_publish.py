"""Publishing a month: all tables or none, found again by place."""

from __future__ import annotations

import pytest

from tests.edge_rows import D, P, edge_trips, row, trips_frame
from tripmart.plans import publish
from tripmart.plans.monthly_build import ReconciliationError

COLUMNS = {"silver_trips": 19, "rejected_trips": 12, "gold_hourly_demand": 8, "gold_zone_performance": 9, "gold_payment_analysis": 8}


@pytest.fixture()
def inputs(spark, scratch, smoke_dir):
    """Paths of a raw file with the edge rows, one with a single invalid row, and the zone list."""
    edge_trips(spark).write.parquet(f"{scratch}/edge")
    trips_frame(spark, [row({P: None, D: None})]).write.parquet(f"{scratch}/invalid")
    return f"{scratch}/edge", f"{scratch}/invalid", f"{smoke_dir}/zone_lookup.parquet"


def rows(result):
    return {r.table_name: r.row_count for r in result.collect()}


def test_a_month_is_published_replaced_and_kept_on_failure(spark, scratch, inputs, monkeypatch):
    edge, invalid, zones = inputs
    root = f"{scratch}/marts"
    first = publish.publish_month(spark, edge, zones, root)
    assert {r.table_name: r.column_count for r in first.collect()} == COLUMNS
    counts = rows(first)
    assert (counts["silver_trips"], counts["rejected_trips"]) == (5, 11)
    assert rows(publish.publish_month(spark, edge, zones, root)) == counts

    def found():
        tables = publish.published_tables(spark.newSession(), root, register=True)
        assert {name: len(table.columns) for name, table in tables.items()} == COLUMNS
        return {name: table.count() for name, table in tables.items()}

    assert found() == counts

    # a split that loses rows
    def lossy(*args):
        silver, rejected = publish_split(*args)
        return [silver, rejected.limit(1)]

    publish_split = publish.write_split
    monkeypatch.setattr(publish, "write_split", lossy)
    with pytest.raises(ReconciliationError):
        publish.publish_month(spark, edge, zones, root)
    monkeypatch.setattr(publish, "write_split", publish_split)
    assert found() == counts

    # a move that fails half-way
    def failing(session, source, target, move=publish.move_folder):
        if source.endswith("staging/" + source.split("/")[-2] + "/gold_hourly_demand"):
            raise OSError("no space")
        move(session, source, target)

    monkeypatch.setattr(publish, "move_folder", failing)
    with pytest.raises(OSError, match="no space"):
        publish.publish_month(spark, invalid, zones, root)
    monkeypatch.undo()
    assert found() == counts

    # a month without a valid row still has all columns
    empty = rows(publish.publish_month(spark, invalid, zones, root))
    assert empty == found() == dict.fromkeys(COLUMNS, 0) | {"rejected_trips": 1}
