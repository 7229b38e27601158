"""Jobs over a warehouse that the loads built at a chosen path, with results worked out by hand."""

from __future__ import annotations

import pytest

from stumpline import jobs, schemas
from stumpline.plans import warehouse
from stumpline.sources import documents
from stumpline.streaming import ingest
from tests.golden import DEFAULTS, LANDED_AT, golden, landed_rows


def _landed(spark, docs):
    return spark.createDataFrame(landed_rows(docs), schemas.LANDED)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A built warehouse holding the hand-written match, beside landed files with that match and a second one."""
    root = str(tmp_path_factory.mktemp("built"))
    defaults = spark.createDataFrame(DEFAULTS, schemas.POWERPLAY_DEFAULTS)
    warehouse.build_warehouse_batch(_landed(spark, {"m/1.json": golden()}), defaults, root)
    # Made-up second match with a new team whose one player has played for Avon before; "broken" is cut off on purpose.
    second = golden(teams=["Avon", "Cray"], players={"Avon": ["a3"], "Cray": ["a1", "c1"]},
                    toss={"winner": "Cray", "decision": "field"}, outcome={"result": "tie"})
    second["innings"] = second["innings"][:1]
    landed = _landed(spark, {"m/1.json": golden(), "m/2.json": second, "m/broken.json": '{"info": '})
    landed.write.parquet(f"{root}/dw/match_docs.parquet")
    defaults.write.parquet(f"{root}/dw/powerplay_defaults.parquet")
    return f"{root}/dw"


def test_entry_job_and_reports_over_landed_files(spark, folder):
    assert [tuple(r) for r in jobs.docs_to_event_leaders(spark, folder).collect()] == [("Cup", "a3", 12)]
    assert sorted(r.filename for r in jobs.raw_preview(spark, folder).collect()) == ["m/1.json", "m/2.json"]
    assert {tuple(r) for r in jobs.layer_reconciliation(spark, folder).collect()} == {
        ("RAW MATCHES", 2), ("STAGING MATCHES", 2), ("DW MATCHES", 2), ("DW DELIVERIES", 18)}
    staged = {"stg_teams": 3, "stg_players": 9, "stg_match_info": 2, "stg_match_innings": 18}
    for job in (jobs.staging_batch_refresh, jobs.staging_stream_refresh):
        assert {k: v for k, v in (tuple(r) for r in job(spark, folder).collect()) if k in staged} == staged


def test_incremental_rows_name_the_right_teams(spark, folder):
    names = {r.team_name for r in jobs.load_teams_incremental(spark, folder).collect()}
    assert names == {"Cray"}
    match, = jobs.load_matches_incremental(spark, folder).collect()
    known = {r.team_name: r.team_id for r in warehouse.Warehouse(spark, folder).read("teams").collect()}
    assert (match.filename, match.team1_id, match.match_winner_id) == ("m/2.json", known["Avon"], None)
    assert match.team2_id == match.toss_winner_id and match.team2_id not in known.values()
    balls = jobs.load_deliveries_incremental(spark, folder).collect()
    assert len(balls) == 8 and {int(r.batting_team) for r in balls} == {known["Avon"]}
    assert sum(r.runs_batter for r in balls if r.batter == "a3") == 6


def test_statistics_follow_an_incremental_load(spark, folder):
    def runs(stats):
        return {r.player_name: r.total_runs for r in stats.collect()}

    assert runs(jobs.player_statistics(spark, folder)) == {"a1": 4, "a3": 6, "b1": 1, "b3": 0}
    view = jobs.player_statistics_view(spark, folder)
    assert runs(view) == {"a1": 4, "a3": 6, "b1": 1, "b3": 0}
    wh = warehouse.Warehouse(spark, folder)
    defaults = spark.createDataFrame(DEFAULTS, schemas.POWERPLAY_DEFAULTS)
    new = jobs.raw_documents(spark, folder).where("filename = 'm/2.json'")
    warehouse.warehouse_incremental_load(wh, new, defaults, f"{folder}/staging")
    assert runs(jobs.player_statistics(spark, folder)) == {"a1": 8, "a3": 12, "b1": 1, "b3": 0}
    team = {r.team_id: r.team_name for r in wh.read("teams").collect()}
    bridge = sorted((r.player_name, team[r.team_id]) for r in jobs.player_team_bridge(spark, folder).collect())
    assert bridge == [("a1", "Avon"), ("a1", "Cray"), ("a2", "Avon"), ("a3", "Avon"), ("a4", "Avon"),
                      ("b1", "Brent"), ("b2", "Brent"), ("b3", "Brent"), ("c1", "Cray")]
    assert {tuple(r)[:2] for r in jobs.warehouse_census(spark, folder).collect()} == {
        ("TEAMS", 3), ("PLAYERS", 8), ("MATCH_INFO", 2), ("MATCH_INNINGS", 18)}


def test_documents_too_large_fail_the_load(spark, tmp_path, monkeypatch):
    # A made-up valid document that Spark's parser refuses (too deeply nested) stands for one too large to store.
    deep = '{"a": ' + "[" * 1100 + "]" * 1100 + "}"
    monkeypatch.setattr(documents, "LARGE_TEXT", 1000)
    landed = _landed(spark, {"m/1.json": golden(), "m/deep.json": deep, "m/cut.json": deep[:-1]})
    with pytest.raises(documents.DocumentTooLarge, match="m/deep.json$"):
        documents.bulk_load_raw(landed, str(tmp_path / "bulk"))
    assert [r.filename for r in documents.read_raw(spark, str(tmp_path / "bulk")).collect()] == ["m/1.json"]
    with pytest.raises(documents.DocumentTooLarge, match="m/deep.json$"):
        ingest.ingest_batch(landed, 0, str(tmp_path / "stream"))
    assert [tuple(r) for r in documents.bad_landings(landed).collect()] == [("m/cut.json", LANDED_AT, "invalid_json")]
