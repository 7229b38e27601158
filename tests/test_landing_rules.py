"""Tie and suffix rules of landings on small made-up rows."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from stumpline import schemas
from stumpline.operators import lookups
from stumpline.sources import documents, landing

T0 = datetime.datetime(2026, 3, 1, 8, 0, 0)
T1 = datetime.datetime(2026, 3, 2, 8, 0, 0)


def _landed(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED)


def test_earliest_landing_breaks_ties_by_text(spark):
    # Made-up file versions: two distinct texts landed at the same earliest time, one later.
    rows = [("m/a.json", '{"v": 2}', T0), ("m/a.json", '{"v": 1}', T0), ("m/a.json", '{"v": 0}', T1),
            ("m/a.json", '{"v": 1}', T0)]
    got = landing.first_landings(_landed(spark, rows)).collect()
    assert [(r.filename, r.raw_file, r.landed_at) for r in got] == [("m/a.json", '{"v": 1}', T0)]


def test_invalid_first_landing_hides_later_valid_versions(spark):
    # Made-up versions: the first landing is truncated, a later one is valid.
    rows = [("m/b.json", '{"v": ', T0), ("m/b.json", '{"v": 1}', T1), ("m/c.json", '{"v": 3}', T0)]
    docs = {r.filename for r in documents.documents_of(_landed(spark, rows)).collect()}
    assert docs == {"m/c.json"}


def test_manifest_takes_the_latest_and_largest(spark):
    # Made-up versions: two distinct texts share the latest time; the larger one is listed.
    rows = [("m/d.json", "x" * 5, T0), ("m/d.json", "y" * 3, T1), ("m/d.json", "zé" * 4, T1),
            ("other/e.JSON", "", T0)]
    got = {r.filename: (r.size, r.modified) for r in landing.stage_manifest(_landed(spark, rows)).collect()}
    assert got == {"m/d.json": (12, T1), "other/e.JSON": (0, T0)}


def test_backlog_counts_only_json_names(spark):
    # Made-up names: suffixes that the continuous ingest must not consider.
    rows = [("m/1.json", '{"a": 1}', T0), ("m/2.JSON", '{"a": 1}', T0), ("m/3.json.tmp", '{"a": 1}', T0),
            ("m/4.json", "", T0), ("m/4.json", '{"a": 1}', T1), ("m/5.json", "[1]", T0)]
    landed = _landed(spark, rows)
    raw = documents.documents_of(landed, json_names_only=True)
    row = documents.ingest_backlog(landed, raw).first()
    assert (row.loaded_files, row.pending_files) == (1, 2)
    assert {r.filename for r in raw.collect()} == {"m/1.json"}


def test_quarantine_names_each_reason(spark, tmp_path):
    # Made-up corrupted texts, one per reason.
    rows = [("m/e.json", "  ", T0), ("m/t.json", '{"a": ', T0), ("m/two.json", '{"a": 1}{"b": 2}', T0),
            ("m/arr.json", '[{"a": 1}]', T0), ("m/dup.json", '{"a": {"b": 1, "b": 2}}', T0),
            ("m/ok.json", '{"a": 1}', T0), ("m/ok.json", '{"a": 1}', T0)]
    got = {r.filename: r.reason for r in
           documents.quarantine_bad_documents(_landed(spark, rows), str(tmp_path / "q")).collect()}
    assert got == {"m/e.json": "empty", "m/t.json": "invalid_json", "m/two.json": "invalid_json",
                   "m/arr.json": "not_object", "m/dup.json": "repeated_key"}


def test_known_names_are_left_out_whatever_their_landings(spark):
    # Made-up names: landed once or twice, known or new, and rows without a name.
    rows = [("m/1.json", "a", T0), ("m/2.json", "b", T0), ("m/3.json", "d", T1), ("m/3.json", "c", T0),
            ("m/4.json", "e", T0), ("m/4.json", "f", T1), (None, "h", T1), (None, "g", T0)]
    known = spark.createDataFrame([("m/1.json",), ("m/3.json",), ("m/9.json",)], "filename string")
    got = landing.first_landings(_landed(spark, rows), known).collect()
    assert sorted((r.filename or "", r.raw_file) for r in got) == [("", "g"), ("m/2.json", "b"), ("m/4.json", "e")]


def test_lookups_are_broadcast_by_their_size(spark):
    names = spark.createDataFrame([("m/1.json", 1), (None, None)], "name string, id int")
    hinted = [lookups.small_lookup(names, most)._jdf.queryExecution().logical().toString() for most in (73, 72)]
    assert ["ResolvedHint" in plan or "UnresolvedHint" in plan for plan in hinted] == [True, False]


def test_texts_in_one_part_are_dealt_to_all_cores(spark):
    def parts(rows):
        return {r[0] for r in landing.spread(rows, rows).select(F.spark_partition_id()).distinct().collect()}

    lone = spark.range(0, 400, numPartitions=1)
    assert len(parts(lone)) == spark.sparkContext.defaultParallelism
    even = spark.range(0, 400, numPartitions=16)
    assert landing.spread(even, even) is even
    assert landing.spread(lone.limit(0), lone.limit(0)).count() == 0
