"""How documents are stored: in one piece, and in row groups short enough to be read whole."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq

from stumpline import schemas
from stumpline.plans import staging
from stumpline.sources import documents, landing, tables
from stumpline.streaming import ingest

MATCHES = 1000


def landed_matches(spark):
    """Small matches made up for these tests."""
    ball = {"batter": "A", "bowler": "B", "non_striker": "C", "runs": {"batter": 1, "extras": 0, "total": 1}}
    match = {"info": {"match_type": "T20", "teams": ["X", "Y"]},
             "innings": [{"team": "X", "overs": [{"over": 0, "deliveries": [ball] * 6}]}]}
    rows = [(f"{i}.json", json.dumps(match)) for i in range(MATCHES)]
    landed = spark.createDataFrame(rows, "filename string, raw_file string")
    return landed.selectExpr("*", "timestamp_ntz'2026-01-01 00:00:00' AS landed_at")


def row_groups(folder) -> list[int]:
    """The rows of every row group stored under ``folder``."""
    files = [pq.ParquetFile(path).metadata for path in Path(folder).rglob("*.parquet")]
    return [meta.row_group(i).num_rows for meta in files for i in range(meta.num_row_groups)]


def columns(folder) -> set[str]:
    """The columns of every file stored under ``folder``."""
    return {pq.ParquetFile(path).schema.column(i).path for path in Path(folder).rglob("*.parquet")
            for i in range(pq.ParquetFile(path).metadata.num_columns)}


def test_documents_are_stored_in_one_piece(spark, tmp_path):
    documents.bulk_load_raw(landed_matches(spark), str(tmp_path / "raw"))
    whole = {"filename", "raw_file.value", "raw_file.metadata"}
    assert columns(tmp_path / "raw") == whole | {"valid"}
    staging.refresh_staging(documents.read_raw(spark, str(tmp_path / "raw")), schemas.empty(spark, schemas.POWERPLAY_DEFAULTS),
                            str(tmp_path / "staging"))
    assert columns(tmp_path / "staging" / "stg_raw_data") == columns(tmp_path / "staging" / "stg_raw_info") == whole


def test_raw_table_has_short_row_groups(spark, tmp_path):
    documents.bulk_load_raw(landed_matches(spark), str(tmp_path / "raw"))
    groups = row_groups(tmp_path / "raw")
    assert sum(groups) == MATCHES and max(groups) <= 100
    assert documents.read_raw(spark, str(tmp_path / "raw")).count() == MATCHES


def test_staging_snapshot_has_short_row_groups(spark, tmp_path):
    raw = documents.documents_of(landed_matches(spark))
    defaults = schemas.empty(spark, schemas.POWERPLAY_DEFAULTS)
    counts = staging.refresh_staging(raw, defaults, str(tmp_path))
    assert counts["stg_match_innings"] == 6 * MATCHES
    for name in ("stg_raw_data", "stg_raw_info"):
        groups = row_groups(tmp_path / name)
        assert sum(groups) == MATCHES and max(groups) <= 100


def test_change_feed_keeps_no_documents_in_memory(spark, tmp_path):
    documents.bulk_load_raw(landed_matches(spark), str(tmp_path / "raw"))
    seen = []

    def consumer(rows, batch):
        seen.append((rows.count(), rows.storageLevel.useMemory))

    ingest.start_change_feed(spark, str(tmp_path / "raw"), str(tmp_path / "checkpoint"), str(tmp_path / "delivered"), consumer).awaitTermination()
    assert seen == [(MATCHES, False)]


def test_landed_texts_are_read_in_short_batches(spark, tmp_path):
    landed_matches(spark).write.parquet(str(tmp_path / "match_docs.parquet"))
    setting = "spark.sql.parquet.columnarReaderBatchSize"
    for read in (lambda s: tables.read_landed(s, str(tmp_path)), lambda s: landing.stream_landed_records(s, str(tmp_path))):
        session = spark.newSession()
        assert int(session.conf.get(setting)) > 100
        read(session)
        assert int(session.conf.get(setting)) == 100
        session.conf.set(setting, 20)
        read(session)
        assert int(session.conf.get(setting)) == 20


def test_empty_tables_need_no_python(spark):
    for schema in (schemas.RAW_STORED, schemas.PLAYERS, schemas.MATCH_INFO):
        table = schemas.empty(spark, schema)
        assert table.schema == schema and table.count() == 0
        assert "RDD" not in table._jdf.queryExecution().toString()
