"""Reports over a few made-up deliveries, with every result worked out by hand."""

from __future__ import annotations

import pytest

from stumpline import schemas
from stumpline.plans import analytics, quality
from tests.test_corrections import ball, game

MATCHES = [
    game(1, "f1", match_type="ODI", gender="female", event_type="international", event_name="Cup", toss_decision="bat", match_winner_id=1, margin="3 runs"),
    game(2, "f2", match_type="T20", gender="Women", event_type="club", event_name="Cup", toss_decision="field", match_winner_id=2, margin="2 wickets"),
    game(3, "f2", match_type="T20", gender="male", event_type="club", toss_decision="field", margin="No Result")]
DELIVERIES = [
    # An over of five: a four, a wide with an extra run, a six by the partner, a catch, and the partner run out while c faces.
    ball(1, place=1, runs=4), ball(1, place=2, runs=0, extra_type="wides", runs_extras=2, runs_total=2), ball(1, place=3, batter="b", partner="a", runs=6),
    ball(1, place=4, runs=0, kind="Caught", out="a"), ball(1, place=5, batter="c", partner="b", runs=0, kind="run out", out="b"),
    ball(1, innings=2, batting_team="2", batter="x", partner="y", bowler="a", runs=0, extra_type="legbyes", runs_extras=1, runs_total=1),
    # One delivery of each phase, and one in the last over that was stored twice.
    ball(2, over=1, runs=6, is_powerplay=1), ball(2, over=10, runs=1), ball(2, over=17, batter="b", partner="a", runs=6),
    *[ball(2, over=20, batter="b", partner="a", runs=6)] * 2,
    ball(9, runs=1)]
TEAMS = [(1, "A", "club"), (2, "B", "club"), (3, "A", "international")]

CASES = {
    "top_players_by_runs": (lambda t: analytics.top_players_by_runs(analytics.player_statistics(t["fact"], t["matches"]), 2), [
        ("b", "T20", "Women", "club", 18, 0, 0.0, 0.0, 600.0, 0.0), ("a", "T20", "Women", "club", 7, 0, 0.0, 0.0, 350.0, 0.0)]),
    "womens_odi_top_scorers": (lambda t: analytics.womens_odi_top_scorers(t["fact"], t["matches"], 2), [("b", 6), ("a", 4)]),
    "womens_odi_top_wicket_takers": (lambda t: analytics.womens_odi_top_wicket_takers(t["fact"], t["matches"]), [("x", 1)]),
    "innings_scorecard": (lambda t: analytics.innings_scorecard(t["fact"].where("match_id = 1")), [(1, 1, "1", 12, 2, 4, 2, 5), (1, 2, "2", 1, 0, 1, 1, 1)]),
    "batter_innings_scores": (lambda t: analytics.batter_innings_scores(t["fact"].where("match_id = 1")), [
        (1, 1, "a", 4, 2, 1, 0, 1), (1, 1, "b", 6, 1, 0, 1, 0), (1, 1, "c", 0, 1, 0, 0, 0), (1, 2, "x", 0, 1, 0, 0, 0)]),
    "bowler_innings_figures": (lambda t: analytics.bowler_innings_figures(t["fact"].where("match_id = 1")), [
        (1, 1, "x", 4, 12, 1, 0, 18.0), (1, 2, "a", 1, 0, 0, 0, 0.0)]),
    "partnership_runs": (lambda t: analytics.partnership_runs(t["fact"].where("match_id = 1")), [
        (1, 1, "a", "b", 12, 3, 4), (1, 1, "b", "c", 0, 1, 1), (1, 2, "x", "y", 1, 1, 1)]),
    "phase_of_play_rates": (lambda t: analytics.phase_of_play_rates(t["fact"], t["matches"]), [
        ("Women", "death", 18, 3, 0, 36.0), ("Women", "middle", 1, 1, 0, 6.0), ("Women", "powerplay", 6, 1, 0, 36.0)]),
    "team_win_record": (lambda t: analytics.team_win_record(t["matches"], t["teams"]), [
        (1, "A", "ODI", 1, 1, 0, 0), (1, "A", "T20", 2, 0, 1, 1), (2, "B", "ODI", 1, 0, 1, 0), (2, "B", "T20", 2, 1, 0, 1)]),
    "toss_outcome_profile": (lambda t: analytics.toss_outcome_profile(t["matches"]), [("ODI", "bat", 1, 1, 1, 1.0), ("T20", "field", 2, 1, 0, 0.0)]),
    "player_team_history": (lambda t: analytics.player_team_history(t["players"], t["teams"]), [
        (1, "p", 1, "A", "club", 2), (1, "p", 3, "A", "international", 2), (2, "q", 2, "B", "club", 1)]),
    "extras_profile": (lambda t: quality.extras_profile(t["fact"]), [("wides", 1, 2), ("legbyes", 1, 1)]),
    "dismissal_profile": (lambda t: quality.dismissal_profile(t["fact"]), [("Caught", 1), ("run out", 1)]),
    "powerplay_profile": (lambda t: quality.powerplay_profile(t["fact"]), [(0, 11), (1, 1)]),
    "ambiguous_team_names": (lambda t: quality.ambiguous_team_names(t["teams"]), [("A", 2, ["club", "international"])]),
    "orphan_deliveries": (lambda t: quality.orphan_deliveries(t["fact"], t["matches"]), [(9, 1)]),
    "duplicate_delivery_rows": (lambda t: quality.duplicate_delivery_rows(t["fact"]), [(2, 5, 4)]),
    "duplicate_match_loads": (lambda t: quality.duplicate_match_loads(t["matches"]), [("f2", 2, [2, 3])]),
}


@pytest.fixture(scope="module")
def stored(spark):
    return {"fact": spark.createDataFrame(DELIVERIES, schemas.MATCH_INNINGS), "matches": spark.createDataFrame(MATCHES, schemas.MATCH_INFO),
            "teams": spark.createDataFrame(TEAMS, schemas.TEAMS), "players": spark.createDataFrame([(1, "p", [1, 3]), (2, "q", [2])], schemas.PLAYERS)}


@pytest.mark.parametrize("name", CASES)
def test_report(stored, name):
    report, want = CASES[name]
    assert sorted(map(tuple, report(stored).collect()), key=str) == sorted(want, key=str)
