"""Results stay exact when one event, batter and team hold a third of the rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from stumpline import jobs
from stumpline.plans import analytics
from tests.compare import rows_of_duckdb, rows_of_spark


@pytest.fixture(scope="module")
def skewed_folder(tmp_path_factory):
    # Made-up tables: event "Hot" holds a third of the matches, batter "H" a third of all deliveries.
    rng = np.random.default_rng(7)
    n_matches, n_rows = 300, 60_000
    matches = pd.DataFrame({
        "match_id": np.arange(n_matches, dtype="int64"),
        "match_type": rng.choice(["T20", "ODI", "Test", "t20"], n_matches),
        "gender": rng.choice(["male", "female", "Women", None], n_matches),
        "event_type": rng.choice(["international", "club", None], n_matches),
        "event_name": np.where(np.arange(n_matches) % 3 == 0, "Hot", rng.choice(["A", "B", None], n_matches)),
        "team1_id": 1, "team2_id": 2, "toss_winner_id": 1, "match_winner_id": 2,
    })
    batter = np.where(rng.random(n_rows) < 1 / 3, "H", rng.choice([f"p{i}" for i in range(200)] + [None], n_rows))
    fact = pd.DataFrame({
        "match_id": rng.integers(0, n_matches + 5, n_rows).astype("int64"),
        "inning_id": rng.integers(1, 3, n_rows).astype("int64"),
        "over": rng.integers(1, 21, n_rows).astype("int64"),
        "batting_team": np.where(rng.random(n_rows) < 1 / 3, "1", "2"),
        "ball_in_over": rng.integers(1, 7, n_rows).astype("int64"),
        "batter": batter,
        "bowler": rng.choice([f"b{i}" for i in range(50)], n_rows),
        "non_striker": rng.choice([f"p{i}" for i in range(200)], n_rows),
        "runs_batter": rng.choice([0, 1, 2, 4, 6], n_rows).astype("int64"),
        "extra_type": rng.choice([None, None, None, "wides", "noballs", "byes", "legbyes", "penalty"], n_rows),
        "runs_extras": rng.integers(0, 3, n_rows).astype("int64"),
        "runs_total": rng.integers(0, 8, n_rows).astype("int64"),
        "dismissal_kind": rng.choice([None] * 20 + ["bowled", "run out", "Caught", "retired hurt"], n_rows),
        "out_player": np.where(rng.random(n_rows) < 0.05, batter, None),
        "is_powerplay": rng.integers(0, 2, n_rows).astype("int32"),
    })
    folder = tmp_path_factory.mktemp("skewed")
    matches.to_parquet(folder / "match_info.parquet", index=False)
    fact.to_parquet(folder / "match_innings.parquet", index=False)
    pd.DataFrame({"team_id": [1, 2], "team_name": ["X", "Y"], "team_type": ["club", None]}) \
        .to_parquet(folder / "teams.parquet", index=False)
    pd.DataFrame({"player_id": [1], "player_name": ["H"], "teams": [[1, 2]]}) \
        .to_parquet(folder / "players.parquet", index=False)
    pd.DataFrame({"match_type": ["T20"], "start_over": [1], "end_over": [6]}) \
        .to_parquet(folder / "powerplay_defaults.parquet", index=False)
    return str(folder)


@pytest.mark.parametrize("job,sql", [
    (jobs.event_run_leaders, analytics.EVENT_RUN_LEADERS_SQL),
    (jobs.event_wicket_leaders, analytics.EVENT_WICKET_LEADERS_SQL),
    (jobs.player_statistics, analytics.PLAYER_STATISTICS_SQL),
    (jobs.batter_innings_scores, analytics.BATTER_INNINGS_SCORES_SQL),
    (jobs.phase_of_play_rates, analytics.PHASE_OF_PLAY_RATES_SQL),
])
def test_skewed_results_match_sql(spark, skewed_folder, job, sql):
    assert rows_of_spark(job(spark, skewed_folder)) == rows_of_duckdb(sql, skewed_folder)
