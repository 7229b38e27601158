"""Physical-plan properties the jobs rely on to scale: pruned scans, partial aggregation, no hot windows."""

from __future__ import annotations

import re

from stumpline import jobs
from stumpline.sources import documents, landing, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_statistics_prune_columns_and_aggregate_before_the_join(spark, data_root):
    plan = _plan(jobs.batting_summary(spark, f"{data_root}/sf0.001"))
    schemas_read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert any(s.startswith("match_id:bigint,batter:string") and "bowler" not in s for s in schemas_read)
    assert "partial_sum(runs_batter" in plan
    # The per-match partial aggregate sits below the join to the match attributes.
    assert plan.index("Join") < plan.rindex("partial_sum(runs_batter")


def test_leaders_avoid_a_window_over_the_event(spark, data_root):
    plan = _plan(jobs.event_run_leaders(spark, f"{data_root}/sf0.001"))
    assert "Window" not in plan
    assert "SortAggregate" not in plan
    # The join back carries the value, so one event's rows spread by total.
    assert re.search(r"Join \[[^\]]*total_runs", plan)


def test_documents_are_parsed_once_per_row(spark, data_root):
    docs = documents.documents_of(tables.read_landed(spark, f"{data_root}/sf0.001"))
    plan = _plan(docs)
    # Names landed once and names landed again are parsed in branches of their own.
    assert "Filter" not in plan.split("Generate")[0]
    assert plan.count("parseJson(concat([") == 2
    assert plan.count("parseJson(concat({") == 2


def test_texts_of_names_landed_once_are_not_shuffled(spark, data_root):
    plan = _plan(landing.first_landings(tables.read_landed(spark, f"{data_root}/sf0.001")))
    once, again = plan.split("partial_min(struct(landed_at")[0], plan.split("LeftSemi")[1]
    assert re.search(r"BroadcastHashJoin [^\n]*LeftAnti", once)
    # Whatever is shuffled before the anti-join's lookup side holds names only.
    texts = once.split("LeftAnti")[1].split("BroadcastExchange")[0]
    assert "raw_file" in texts and "Exchange" not in texts
    assert "raw_file" in again


def test_matches_are_filtered_before_deliveries_are_aggregated(spark, data_root):
    for job in (jobs.womens_odi_top_scorers, jobs.womens_odi_top_wicket_takers, jobs.international_centurions):
        plan = _plan(job(spark, f"{data_root}/sf0.001"))
        # Plans list an operator's inputs below it.
        assert plan.index("LeftSemi") > plan.index("keys=[match_id")


def test_no_python_in_statistics(spark, data_root):
    for job in (jobs.player_statistics, jobs.innings_scorecard, jobs.phase_of_play_rates):
        plan = _plan(job(spark, f"{data_root}/sf0.001"))
        assert "Python" not in plan and "ArrowEval" not in plan
