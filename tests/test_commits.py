"""The log of finished loads: whole loads only, one writer at a time, replays and merged parts."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from stumpline import schemas
from stumpline.plans import staging, warehouse
from stumpline.sources import documents
from stumpline.streaming import ingest
from tests.golden import DEFAULTS, golden, landed_rows

ROWS = schemas.struct(("id", schemas.L), ("name", schemas.S))


def _rows(spark, *ids):
    return spark.createDataFrame([(i, f"n{i}") for i in ids], ROWS)


def _ids(log):
    return sorted(r.id for r in log.read("t", ROWS).collect())


def _landed(spark, names, day):
    text = json.dumps({"info": {"teams": []}})
    return spark.createDataFrame([(n, text, datetime.datetime(2026, 1, day)) for n in names], schemas.LANDED)


def test_a_stream_batch_that_breaks_off_keeps_a_bulk_load_in_between(spark, tmp_path, monkeypatch):
    raw, landing, checkpoint = (str(tmp_path / x) for x in ("raw", "landing", "c"))
    _landed(spark, ["s1.json"], 3).write.parquet(landing)

    def fails(*_):
        raise RuntimeError("simulated failure")

    with monkeypatch.context() as patch:
        patch.setattr(documents, "load_first_landings", fails)
        with pytest.raises(Exception, match="simulated failure"):
            ingest.run_raw_ingest(spark, landing, raw, checkpoint)
    documents.bulk_load_raw(_landed(spark, ["b1.json", "b2.json"], 1), raw)
    ingest.run_raw_ingest(spark, landing, raw, checkpoint)
    assert sorted(r.filename for r in documents.read_raw(spark, raw).collect()) == ["b1.json", "b2.json", "s1.json"]


def test_a_load_replayed_after_another_gives_new_ids(spark, tmp_path):
    # Two made-up matches; the first one's load breaks off before its matches are written.
    docs = {"m/1.json": golden(), "m/2.json": golden(teams=["Cray", "Dunn"], players={"Cray": ["c1"], "Dunn": ["d1"]},
                                                     toss={"winner": "Cray", "decision": "bat"}, outcome={"result": "draw"})}
    docs["m/2.json"]["innings"] = []
    defaults = spark.createDataFrame(DEFAULTS, schemas.POWERPLAY_DEFAULTS)
    raw = documents.documents_of(spark.createDataFrame(landed_rows(docs), schemas.LANDED))
    wh = warehouse.Warehouse(spark, str(tmp_path / "dw"))
    staging.refresh_staging(raw.where("filename = 'm/1.json'"), defaults, str(tmp_path / "s1"), staging.INCREMENTAL)
    staged = staging.read_staging(spark, str(tmp_path / "s1"))

    def broken(load):
        warehouse.load_dimensions(load, staged)
        raise RuntimeError("simulated failure")

    with pytest.raises(RuntimeError):
        wh.log.run(broken, ("first", 0))
    warehouse.warehouse_incremental_load(wh, raw.where("filename = 'm/2.json'"), defaults, str(tmp_path / "s2"))
    assert wh.read("teams").count() == 2
    wh.log.run(lambda load: warehouse.apply_batch(load, staged), ("first", 0))
    assert {r.filename: r.match_id for r in wh.read("match_info").collect()} == {"m/2.json": 1, "m/1.json": 2}
    assert [r.match_id for r in wh.read("match_innings").select("match_id").distinct().collect()] == [2]
    assert sorted(r.team_id for r in wh.read("teams").collect()) == [1, 2, 3, 4]
    assert wh.counts() == {name: wh.read(name).count() for name in warehouse.WAREHOUSE_TABLES}
    runs = {r.player_name: r.total_runs for r in wh.player_statistics().where(F.col("total_runs") > 0).collect()}
    assert runs == {"a1": 4, "a3": 6, "b1": 1}
