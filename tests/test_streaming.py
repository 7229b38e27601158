"""Continuous ingest and change feed: restarts, trigger sizes and replays give the same rows."""

from __future__ import annotations

import datetime
import json
import time

from pyspark.sql import functions as F

from stumpline import schemas
from stumpline.plans import warehouse
from stumpline.sources import documents, tables
from stumpline.streaming import ingest


def _land(spark, rows, folder, chunks):
    """Write landed records in landing order as ``chunks`` files, one file per call."""
    rows = sorted(rows, key=lambda r: (r[2], r[0]))
    size = max(1, -(-len(rows) // chunks))
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], schemas.LANDED).coalesce(1) \
            .write.mode("append").parquet(folder)


def _raw_rows(spark, raw_path):
    return {r.filename: json.loads(r.doc) for r in
            documents.read_raw(spark, raw_path).select("filename", F.to_json("raw_file").alias("doc")).collect()}


def test_ingest_restarts_equal_batch(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    rows = [tuple(r) for r in tables.read_landed(spark, folder).collect()]
    rows.sort(key=lambda r: (r[2], r[0]))
    landing_dir = str(tmp_path / "landing")
    raw_path, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    half = len(rows) // 2
    # Files present before the first start, then a stop, then more landings and a restart.
    # Landing files are written one at a time in landing order, as a landing folder receives them.
    _land(spark, rows[:half], f"{landing_dir}/first", chunks=1)
    ingest.run_raw_ingest(spark, landing_dir, raw_path, ckpt, max_files_per_trigger=1)
    _land(spark, rows[half:], f"{landing_dir}/later", chunks=4)
    ingest.run_raw_ingest(spark, landing_dir, raw_path, ckpt, max_files_per_trigger=1)
    ingest.run_raw_ingest(spark, landing_dir, raw_path, ckpt)
    want = documents.documents_of(tables.read_landed(spark, folder), json_names_only=True)
    want = {r.filename: json.loads(r.doc) for r in
            want.select("filename", F.to_json("raw_file").alias("doc")).collect()}
    assert _raw_rows(spark, raw_path) == want


def test_change_feed_exactly_once_and_pending_view(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    rows = sorted((tuple(r) for r in tables.read_landed(spark, folder).collect()), key=lambda r: (r[2], r[0]))
    landing_dir = str(tmp_path / "landing")
    raw_path = str(tmp_path / "raw")
    sink = str(tmp_path / "delivered")
    half = len(rows) // 2
    _land(spark, rows[:half], f"{landing_dir}/a", chunks=1)
    ingest.run_raw_ingest(spark, landing_dir, raw_path, str(tmp_path / "c1"))
    pending = {r.filename for r in ingest.pending_rows(spark, raw_path, f"{sink}_delivered").collect()}
    assert pending == set(_raw_rows(spark, raw_path))
    first = ingest.consume_change_feed(spark, raw_path, str(tmp_path / "c2"), sink)
    assert {r.filename for r in first.collect()} == pending
    assert ingest.pending_rows(spark, raw_path, f"{sink}_delivered").count() == 0
    _land(spark, rows[half:], f"{landing_dir}/b", chunks=2)
    ingest.run_raw_ingest(spark, landing_dir, raw_path, str(tmp_path / "c1"))
    everything = ingest.consume_change_feed(spark, raw_path, str(tmp_path / "c2"), sink)
    names = [r.filename for r in everything.collect()]
    assert len(names) == len(set(names))
    assert set(names) == set(_raw_rows(spark, raw_path))


def test_ingest_batch_replay_is_idempotent(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    landed = tables.read_landed(spark, folder)
    raw_path = str(tmp_path / "raw")
    ingest.ingest_batch(landed, 0, raw_path)
    before = documents.read_raw(spark, raw_path).count()
    ingest.ingest_batch(landed, 0, raw_path)
    ingest.ingest_batch(landed, 1, raw_path)
    assert documents.read_raw(spark, raw_path).count() == before


def test_warehouse_stream_equals_one_batch(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    rows = sorted((tuple(r) for r in tables.read_landed(spark, folder).collect()), key=lambda r: (r[2], r[0]))
    defaults = tables.read_table(spark, folder, "powerplay_defaults")
    landing_dir = str(tmp_path / "landing")
    _land(spark, rows, landing_dir, chunks=3)
    raw_path = str(tmp_path / "raw")
    ingest.run_raw_ingest(spark, landing_dir, raw_path, str(tmp_path / "c1"), max_files_per_trigger=1)
    streamed = warehouse.Warehouse(spark, str(tmp_path / "dw"), base=folder)
    ingest.run_warehouse_refresh(spark, raw_path, defaults, streamed, str(tmp_path / "stg"), str(tmp_path / "c2"))
    one = warehouse.Warehouse(spark, str(tmp_path / "dw1"), base=folder)
    warehouse.warehouse_incremental_load(one, documents.documents_of(tables.read_landed(spark, folder), True),
                                         defaults, str(tmp_path / "stg1"))
    assert streamed.counts() == one.counts()


def test_ingest_from_json_files(spark, tmp_path):
    # Made-up match files, including a malformed one and a later rewrite of a loaded name.
    root = tmp_path / "landing"
    (root / "matches").mkdir(parents=True)
    (root / "matches" / "1.json").write_text('{"info": {"teams": ["X", "Y"]}}')
    (root / "matches" / "2.json").write_text('{"info": ')
    (root / "matches" / "3.JSON").write_text('{"info": {}}')
    raw_path, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    ingest.run_raw_ingest(spark, str(root), raw_path, ckpt, source="files")
    assert set(_raw_rows(spark, raw_path)) == {"matches/1.json"}
    (root / "matches" / "4 b+c.json").write_text('{"info": {"teams": ["Z"]}}')
    (root / "matches" / "1.json").write_text('{"info": {"teams": ["rewritten"]}}')
    ingest.run_raw_ingest(spark, str(root), raw_path, ckpt, source="files")
    rows = _raw_rows(spark, raw_path)
    assert set(rows) == {"matches/1.json", "matches/4 b+c.json"}
    assert rows["matches/1.json"] == {"info": {"teams": ["X", "Y"]}}


def _small_document(spark, names):
    rows = [(n, '{"info": {"teams": []}}', datetime.datetime(2026, 1, 1)) for n in names]
    return spark.createDataFrame(rows, "filename string, raw_file string, landed_at timestamp_ntz")


def _names(spark, raw_path):
    return sorted(r.filename for r in documents.read_raw(spark, raw_path).collect())


def test_bulk_load_stream_and_new_checkpoint_keep_every_row_once(spark, tmp_path):
    raw, sink, landing_dir = (str(tmp_path / x) for x in ("raw", "sink", "landing"))
    documents.bulk_load_raw(_small_document(spark, ["a.json", "b.json"]), raw)
    _small_document(spark, ["a.json", "c.json"]).write.parquet(landing_dir)
    ingest.run_raw_ingest(spark, landing_dir, raw, str(tmp_path / "first"))
    assert _names(spark, raw) == ["a.json", "b.json", "c.json"]
    assert ingest.consume_change_feed(spark, raw, str(tmp_path / "feed1"), sink).count() == 3
    _small_document(spark, ["c.json", "d.json"]).write.mode("append").parquet(landing_dir)
    ingest.run_raw_ingest(spark, landing_dir, raw, str(tmp_path / "second"))
    assert _names(spark, raw) == ["a.json", "b.json", "c.json", "d.json"]
    delivered = ingest.consume_change_feed(spark, raw, str(tmp_path / "feed2"), sink)
    assert sorted(r.filename for r in delivered.collect()) == ["a.json", "b.json", "c.json", "d.json"]


def test_standing_refresh_loads_what_lands_and_stops(spark, tmp_path):
    raw_path, staging_root = str(tmp_path / "raw"), str(tmp_path / "stg")
    at = datetime.datetime(2026, 3, 1)
    defaults = schemas.empty(spark, schemas.POWERPLAY_DEFAULTS)

    def load(name, teams):
        text = json.dumps({"info": {"teams": teams, "team_type": "club"}})
        documents.bulk_load_raw(spark.createDataFrame([(name, text, at)], schemas.LANDED), raw_path)

    # Made-up matches: one is there at the start, one lands while the refresh runs.
    load("m/1.json", ["Reds", "Blues"])
    seen = []
    query = ingest.start_staging_refresh(spark, raw_path, defaults, staging_root, str(tmp_path / "c"), seen.append,
                                         interval="1 second", max_loads_per_trigger=10)
    try:
        for count, name in ((1, "m/2.json"), (2, None)):
            end = time.monotonic() + 90
            while len(seen) < count and query.isActive and time.monotonic() < end:
                time.sleep(0.2)
            if name:
                load(name, ["Greens", "Reds", "Greys"])
    finally:
        query.stop()
    assert [c["stg_teams"] for c in seen] == [2, 3]
    assert not query.isActive
