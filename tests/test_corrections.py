"""Restated files, repeated loads, published tables and reports, with results worked out by hand."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from stumpline import schemas
from stumpline.operators.ranking import rank_in_group
from stumpline.plans import matches, quality
from stumpline.sources import catalog

DAYS = [datetime.datetime(2026, 5, d) for d in range(1, 6)]


def ball(match=1, innings=1, over=1, place=1, batter="a", partner="b", runs=1, kind=None, out=None, **more):
    row = dict(match_id=match, inning_id=innings, over=over, batting_team="1", ball_in_over=place, batter=batter, bowler="x", non_striker=partner,
               runs_batter=runs, extra_type=None, runs_extras=0, runs_total=runs, dismissal_kind=kind, out_player=out, is_powerplay=0) | more
    return tuple(row[f] for f in schemas.MATCH_INNINGS.fieldNames())


def game(match, file, team1=1, team2=2, **more):
    row = dict.fromkeys(schemas.MATCH_INFO.fieldNames()) | dict(match_id=match, team1_id=team1, team2_id=team2, toss_winner_id=team1, filename=file) | more
    return tuple(row.values())


def test_partnerships_follow_the_deliveries(spark):
    balls = [ball(place=1), ball(place=1), ball(place=2, runs=4, kind="run out", out="b"), ball(place=3, partner="c", runs=None, runs_total=None),
             # Two deliveries at one place, one of them a wicket: both belong to the second partnership.
             ball(over=2, place=1, partner="c"), ball(over=2, place=1, batter="c", partner="a", runs=0, kind="Bowled", out="c"),
             ball(over=None, place=1, batter="d", partner=None, runs=6), ball(innings=2, kind="caught", out="a")]
    found = matches.partnership_by_wicket(spark.createDataFrame(balls, schemas.MATCH_INNINGS)).orderBy("inning_id", "wicket").collect()
    assert [tuple(r) for r in found] == [(1, 1, 1, 5, 2, ["a", "b"], 1), (1, 1, 2, 1, 3, ["a", "c"], 1), (1, 1, 3, 6, 1, ["d"], 0), (1, 2, 1, 1, 1, ["a", "b"], 1)]


def test_quality_report_by_hand(spark):
    teams = spark.createDataFrame([(1, "A", None), (2, "B", None)], schemas.TEAMS)
    players = spark.createDataFrame([(1, "p", [1, 2]), (2, "q", [1, 7, 8]), (3, "r", None), (4, "s", [None])], schemas.PLAYERS)
    info = spark.createDataFrame([game(1, "a", match_winner_id=2, pom_id=1), game(2, "a", team2=9, toss_winner_id=5, pom_id=6),
                                  game(3, "b", match_winner_id=4), game(4, "c", team2=None, match_winner_id=4)], schemas.MATCH_INFO)
    balls = [ball(), ball(batting_team="3"), ball(batting_team="3"), ball(match=8), ball(runs_total=5), ball(runs_extras=1, runs_total=2),
             ball(kind="bowled"), ball(out="a"), ball(match=4, batting_team="3")]
    fact = spark.createDataFrame(balls, schemas.MATCH_INNINGS)
    report = {r.check_name: (r.table_name, r.checked_rows, r.failed_rows) for r in quality.warehouse_quality_report(teams, players, info, fact).collect()}
    assert report == {
        "unknown_team": ("match_info", 4, 1), "toss_winner_not_playing": ("match_info", 4, 1), "winner_not_playing": ("match_info", 4, 1),
        "unknown_player_of_match": ("match_info", 4, 1), "repeated_file": ("match_info", 4, 2), "unknown_match": ("match_innings", 9, 1),
        "batting_team_not_playing": ("match_innings", 9, 2), "runs_mismatch": ("match_innings", 9, 1), "extras_without_type": ("match_innings", 9, 1),
        "half_dismissal": ("match_innings", 9, 2), "unknown_player_team": ("players", 4, 1)}
    none = quality.warehouse_quality_report(*[df.limit(0) for df in (teams, players, info, fact)]).collect()
    assert [tuple(r)[2:] for r in none] == [(0, 0)] * 11
    plan = quality.warehouse_quality_report(teams, players, info, fact)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("extra_type") and plan.count("is_powerplay#") <= 1


def test_ranks_equal_a_window_and_large_groups_spread(spark):
    draw = random.Random(1)
    rows = [(draw.choice(["hot", "hot", None, "x"]), draw.choice([None, *range(3000)]), i) for i in range(9000)]
    df = spark.createDataFrame(rows, "g string, v long, rank long")
    found = rank_in_group(df, ["g"], "v", "place")
    values = {}
    for g, v, _ in rows:
        values.setdefault(g, []).append(float("inf") if v is None else v)
    order = {g: sorted(vs, reverse=True) for g, vs in values.items()}
    first = {g: {v: len(vs) - i for i, v in enumerate(reversed(vs))} for g, vs in order.items()}
    assert all(r.place == first[r.g][float("inf") if r.v is None else r.v] for r in found.collect())
    assert found.count() == 9000 and rank_in_group(df.limit(0), ["g"], "v").count() == 0
    tasks = df.where("g = 'hot'").groupBy("g", "v").count().repartitionByRange(8, "g", "v").select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks == 8


def test_published_tables_are_found_by_another_session(spark, tmp_path):
    given = {"teams": spark.createDataFrame([(1, "A", None), (2, "B", None)], schemas.TEAMS), "players": spark.createDataFrame([(1, "a", [1])], schemas.PLAYERS),
             "match_info": spark.createDataFrame([game(1, "f", match_type="T20", gender="male", event_type="club")], schemas.MATCH_INFO),
             "match_innings": spark.createDataFrame([ball(), ball()], schemas.MATCH_INNINGS)}
    for turn in ("first", "second"):
        catalog.publish_warehouse(given, str(tmp_path / turn), "shown")
        other = spark.newSession()
        assert sorted(map(tuple, catalog.published_objects(other, "shown").collect())) == [
            ("match_info", "table", 1, 17), ("match_innings", "table", 2, 15), ("player_statistics", "view", 2, 10),
            ("players", "table", 1, 3), ("teams", "table", 2, 3)]
    runs = lambda: {r.player_name: r.total_runs for r in other.table("shown.player_statistics").collect()}
    assert runs() == {"a": 2, "x": 0}
    given["match_innings"].limit(1).write.insertInto("shown.match_innings")
    other.catalog.refreshTable("shown.match_innings")
    assert runs() == {"a": 3, "x": 0}
    with pytest.raises(Exception):
        spark.table("shown.unknown")
