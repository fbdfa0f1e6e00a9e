"""CSV exports round-trip exactly and quote every field."""

from __future__ import annotations

import csv
import glob

from tripmart.plans import jobs
from tripmart.plans.exports import export_reports, published_reports
from tripmart.sources.sinks import export_csv, read_csv_export

# Made-up names that exercise quoting: quotes, commas, slashes, accents, a trailing space.
AWKWARD = [
    (1, 'Alpha "North" Yard', 10.5),
    (2, "Bay, Pier/Dock", 0.0),
    (3, "Côte-Saint-Étienne ", -2.25),
    (4, None, 1e7),
]


def _lines(path):
    (part,) = glob.glob(f"{path}/part-*.csv")
    with open(part, encoding="utf-8") as fh:
        return fh.read().splitlines()


def test_every_field_quoted_and_values_read_back(spark, scratch):
    df = spark.createDataFrame(AWKWARD, "id int, zone string, amount double").orderBy("id")
    export_csv(df, f"{scratch}/awkward")
    lines = _lines(f"{scratch}/awkward")
    assert lines[0] == '"id","zone","amount"'
    assert lines[1] == '"1","Alpha ""North"" Yard","10.5"'
    parsed = list(csv.reader(lines[1:]))
    assert [r[1] for r in parsed] == ['Alpha "North" Yard', "Bay, Pier/Dock", "Côte-Saint-Étienne ", ""]
    back = read_csv_export(spark, f"{scratch}/awkward", "id int, zone string, amount double").collect()
    assert [tuple(r) for r in back][:3] == AWKWARD[:3]


def test_published_reports_round_trip(spark, small_dir, scratch):
    named = published_reports(jobs._hourly(spark, small_dir), jobs._zone_perf(spark, small_dir), jobs._payments(spark, small_dir))
    counts = {r.report_name: r.data_rows for r in export_reports(spark, named, scratch).collect()}
    for name, df in named.items():
        rows = df.collect()
        assert counts[name] == len(rows)
        read = list(csv.reader(_lines(f"{scratch}/{name}")))
        assert read[0] == df.columns
        expected = [["" if v is None else str(v) for v in r] for r in rows]
        got = [[v for v in r] for r in read[1:]]
        assert len(got) == len(expected)
        for g, e in zip(got, expected):
            for gv, ev, field in zip(g, e, df.schema.fields):
                if field.dataType.simpleString() == "double":
                    assert (gv == ev == "") or float(gv) == float(ev)
                else:
                    assert gv == ev
