"""The command-line runner writes a job's result where it is told."""

from __future__ import annotations

from stumpline.__main__ import available_jobs, main


def test_every_job_is_listed():
    names = available_jobs()
    assert {"player_statistics", "build_warehouse_batch", "raw_stream_ingest"} <= set(names)
    assert not any(n.startswith("_") for n in names)


def test_runner_writes_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    main(["dismissal_profile", f"{data_root}/sf0.001", "--out", out])
    rows = spark.read.parquet(out).collect()
    assert rows and {"dismissal_kind", "wicket_count"} <= set(rows[0].asDict())
