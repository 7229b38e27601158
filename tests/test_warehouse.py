"""Warehouse loads: names resolve to ids exactly, ids are unique, reruns and replays change nothing."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stumpline import jobs, schemas
from stumpline.operators.keys import assign_surrogate_keys
from stumpline.plans import analytics, staging, warehouse
from stumpline.sources import documents, tables
from tests.compare import rows_of_spark
from tests.golden import DEFAULTS, golden, landed_rows


@pytest.fixture(scope="module")
def odd_full(spark, data_root):
    folder = f"{data_root}/odd"
    stg = staging.stage_all(documents.documents_of(tables.read_landed(spark, folder)),
                            tables.read_table(spark, folder, "powerplay_defaults"), staging.BATCH)
    stg = {k: v.cache() for k, v in stg.items()}
    teams = warehouse.load_teams_full(stg["stg_teams"]).cache()
    players = warehouse.load_players_full(stg["stg_players"], teams).cache()
    matches = warehouse.load_matches_full(stg["stg_match_info"], teams, players).cache()
    fact = warehouse.load_deliveries_full(stg["stg_match_innings"], matches, teams).cache()
    return stg, teams, players, matches, fact


def test_surrogate_keys_unique_and_dense(spark):
    df = spark.range(0, 1000, numPartitions=7).select(F.col("id").cast("string").alias("name"))
    out = assign_surrogate_keys(df, "key", start_after=41).collect()
    assert sorted(r.key for r in out) == list(range(42, 1042))
    assert sorted(r.name for r in out) == sorted(str(i) for i in range(1000))


def test_teams_full(odd_full):
    stg, teams, *_ = odd_full
    rows = teams.collect()
    assert len({r.team_id for r in rows}) == len(rows) == stg["stg_teams"].count()
    assert Counter((r.team_name, r.team_type) for r in rows) == Counter(tuple(r) for r in stg["stg_teams"].collect())


def test_players_full(odd_full):
    stg, teams, players, *_ = odd_full
    ids_by_name = {}
    for t in teams.collect():
        ids_by_name.setdefault(t.team_name, set()).add(t.team_id)
    want = {}
    for p in stg["stg_players"].collect():
        for tid in ids_by_name.get(p.team_name, ()):
            want.setdefault(p.player_name, set()).add(tid)
    rows = players.collect()
    assert len({r.player_id for r in rows}) == len(rows)
    assert {r.player_name: r.teams for r in rows} == {k: sorted(v) for k, v in want.items()}


def test_matches_and_deliveries_full(odd_full):
    stg, teams, players, matches, fact = odd_full
    team_name = {t.team_id: t.team_name for t in teams.collect()}
    n_ids = Counter(team_name.values())
    player_name = {p.player_id: p.player_name for p in players.collect()}
    rows = matches.collect()
    assert len({r.match_id for r in rows}) == len(rows)
    want = Counter()
    for s in stg["stg_match_info"].collect():
        combos = n_ids[s.team1] * n_ids[s.team2] * n_ids[s.toss_winner] * max(1, n_ids[s.match_winner])
        want[s.filename] += combos
    assert Counter(r.filename for r in rows) == +want
    for r in rows:
        assert team_name[r.team1_id] is not None and team_name[r.toss_winner_id] is not None
        if r.pom_id is not None:
            assert player_name[r.pom_id] is not None
    per_file = Counter(r.filename for r in rows)
    fname = {r.match_id: r.filename for r in rows}
    want_dels = sum(per_file[d.filename] * n_ids[d.batting_team] for d in stg["stg_match_innings"].collect())
    got = fact.collect()
    assert len(got) == want_dels
    for d in got[:500]:
        assert fname[d.match_id] is not None and team_name[int(d.batting_team)] is not None


def test_batch_build_replaces_on_rerun(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    landed = tables.read_landed(spark, folder)
    defaults = tables.read_table(spark, folder, "powerplay_defaults")
    first = warehouse.build_warehouse_batch(landed, defaults, str(tmp_path))
    second = warehouse.build_warehouse_batch(landed, defaults, str(tmp_path))
    assert first == second


def _names(wh):
    teams = {r.team_id: r.team_name for r in wh.read("teams").collect()}
    matches = {r.match_id: r.filename for r in wh.read("match_info").collect()}
    players = sorted((r.player_name, tuple(sorted(teams[t] for t in (r.teams or []))))
                     for r in wh.read("players").collect())
    fact = Counter((matches[r.match_id], teams[int(r.batting_team)], r.inning_id, r.over, r.ball_in_over)
                   for r in wh.read("match_innings").collect())
    return sorted(teams.values()), players, sorted(matches.values()), fact


def test_incremental_replay_and_split(spark, tmp_path):
    # Made-up documents: the golden match, one with a new team, and one where a known player moves team.
    docs = {
        "m/1.json": golden(),
        "m/2.json": golden(teams=["Avon", "Cray"], players={"Avon": ["a1"], "Cray": ["c1", "a2"]},
                           toss={"winner": "Cray", "decision": "field"}),
        "m/3.json": golden(teams=["Brent", "Cray"], players={"Brent": ["b1", "a1"], "Cray": ["c2"]},
                           toss={"winner": "Brent", "decision": "bat"}),
    }
    landed = spark.createDataFrame(landed_rows(docs), schemas.LANDED)
    defaults = spark.createDataFrame(DEFAULTS, schemas.POWERPLAY_DEFAULTS)
    raw = documents.documents_of(landed).cache()

    one = warehouse.Warehouse(spark, str(tmp_path / "one"))
    warehouse.warehouse_incremental_load(one, raw, defaults, str(tmp_path / "s1"))
    after_one = one.counts()
    again = warehouse.warehouse_incremental_load(one, raw, defaults, str(tmp_path / "s1"))
    assert one.counts() == after_one
    assert all(v["added_rows"] == 0 for v in again.values())

    split = warehouse.Warehouse(spark, str(tmp_path / "split"))
    ids_seen = {}
    for name in sorted(docs):
        part = raw.where(F.col("filename") == name)
        warehouse.warehouse_incremental_load(split, part, defaults, str(tmp_path / "s2"))
        # Ids given by earlier loads never change.
        now = {("team", r.team_name, r.team_type): r.team_id for r in split.read("teams").collect()}
        now.update({("player", r.player_name): r.player_id for r in split.read("players").collect()})
        now.update({("match", r.filename): r.match_id for r in split.read("match_info").collect()})
        assert all(now[k] == v for k, v in ids_seen.items())
        ids_seen = now
    # A stream's batch is loaded once, and once more under another name it adds nothing.
    last = raw.where(F.col("filename") == "m/3.json")
    assert warehouse.warehouse_incremental_load(split, last, defaults, str(tmp_path / "s2"), ("feed", 7))
    assert warehouse.warehouse_incremental_load(split, last, defaults, str(tmp_path / "s2"), ("feed", 7)) is None
    assert split.counts() == after_one
    assert _names(split) == _names(one)
    # Sums kept by match give the same statistics as all deliveries.
    whole = analytics.player_statistics(split.read("match_innings"), split.read("match_info"))
    assert rows_of_spark(split.player_statistics()) == rows_of_spark(whole) == rows_of_spark(one.player_statistics())
    a1 = [p for p in _names(split)[1] if p[0] == "a1"][0]
    assert a1 == ("a1", ("Avon", "Brent"))


def test_incremental_queries_on_stored_tables(spark, data_root):
    folder = f"{data_root}/odd"
    existing_teams = {r.team_name for r in tables.read_table(spark, folder, "teams").collect()}
    new_teams = jobs.load_teams_incremental(spark, folder).collect()
    assert all(r.team_name not in existing_teams for r in new_teams)
    old_ids = {r.player_id for r in tables.read_table(spark, folder, "players").collect()}
    keys = jobs.assign_surrogate_keys(spark, folder).collect()
    assert len({r.player_id for r in keys}) == len(keys) and not ({r.player_id for r in keys} & old_ids)
    merged = jobs.merge_players(spark, folder).collect()
    assert len({r.player_name for r in merged}) == len(merged)
    assert old_ids <= {r.player_id for r in merged}
    out = {r.table_name: r for r in jobs.warehouse_incremental_load(spark, folder).collect()}
    for name in ("teams", "match_info", "match_innings"):
        base = tables.read_table(spark, folder, name).count()
        assert out[name].row_count == base + out[name].added_rows


def test_incremental_deliveries_are_staged_once_and_not_shuffled(spark):
    read = spark.sparkContext.accumulator(0)
    schema = schemas.STAGING_TABLES["stg_match_innings"]
    ball = dict.fromkeys(schema.fieldNames())
    balls = [{**ball, "filename": f, "batting_team": "A", "inning_id": 1, "over": 1, "ball_in_over": n}
             for f in ("old", "new", "unknown") for n in range(1, 6)]

    def counted(row):
        read.add(1)
        return tuple(row[name] for name in schema.fieldNames())

    staged = spark.createDataFrame(spark.sparkContext.parallelize(balls, 2).map(counted), schema)
    files = spark.createDataFrame([("old",), ("new",), ("unknown",)], "filename string")
    matches = spark.createDataFrame([(1, "old"), (2, "new"), (3, "other")], "match_id long, filename string")
    # Checkpointed tables have no size that the planner knows.
    teams = spark.createDataFrame([(7, "A", "club")], schemas.TEAMS).checkpoint()
    fact = spark.createDataFrame([(1,), (3,)], "match_id long")
    read.value = 0
    added = warehouse.load_deliveries_incremental(staged, matches, teams, fact, files)
    rows = added.collect()
    assert sorted((r.match_id, r.batting_team, r.ball_in_over) for r in rows) == [(2, "7", n) for n in range(1, 6)]
    assert read.value == len(balls)
    assert "SortMergeJoin" not in added._jdf.queryExecution().sparkPlan().toString()
