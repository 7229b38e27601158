"""Width checks of staged rows against a plain-Python count of overlong values."""

from __future__ import annotations

from collections import Counter

import pytest

from stumpline import jobs, schemas
from stumpline.plans import staging
from stumpline.sources import documents, tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_schema_conformance(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    staged = staging.stage_all(documents.documents_of(tables.read_landed(spark, folder)),
                               tables.read_table(spark, folder, "powerplay_defaults"), staging.BATCH)
    want = Counter()
    for table, df in staged.items():
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        for row in df.collect():
            for c in cols:
                v = row[c]
                if v is not None and len(v) > schemas.column_width(table, c):
                    want[(table, c, v)] += 1
    got = {(r.table_name, r.column_name, r.value): r.row_count for r in jobs.schema_conformance(spark, folder).collect()}
    assert got == dict(want)


def test_within_widths_keeps_conforming_rows(spark):
    # Made-up names: one fits, one is 101 characters long.
    df = spark.createDataFrame([("x" * 100, "T"), ("y" * 101, "T")], schemas.STG_PLAYERS)
    kept = df.where(staging.within_widths(df, "stg_players")).collect()
    assert [r.player_name for r in kept] == ["x" * 100]
    report = staging.width_violations(df, "stg_players").collect()
    assert [(r.column_name, r.row_count) for r in report] == [("player_name", 1)]
