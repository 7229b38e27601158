"""Exact copies of rows are counted alike however large a group is."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stumpline import schemas
from stumpline.operators import copies
from stumpline.plans import matches, quality


@pytest.mark.parametrize("crowd", [3, 100_000])
def test_copies_of_small_and_crowded_groups(spark, monkeypatch, crowd):
    monkeypatch.setattr(copies, "CROWD", crowd)
    rows = [(1, "a"), (1, "a"), (2, None), (2, None), (2, None), (2, "b"), (None, "c"), (3, "d")] + [(None, None)] * 4
    df = spark.createDataFrame(rows, "match_id long, ball string")
    got = {(r.match_id, r.ball): r.copies for r in copies.count_copies(df, "match_id").collect()}
    assert got == {(1, "a"): 2, (2, None): 3, (2, "b"): 1, (None, "c"): 1, (3, "d"): 1, (None, None): 4}
    assert copies.count_copies(df.limit(0), "match_id").count() == 0


def test_deliveries_are_dealt_out_before_they_are_compared(spark):
    fact = spark.range(1000).selectExpr("id % 10 AS match_id", "id % 500 AS ball")
    plan = quality.duplicate_delivery_rows(fact)._jdf.queryExecution().sparkPlan().toString()
    # Read upwards: the rows move before the first aggregate, and not again.
    assert plan.rindex("REPARTITION_BY_NUM") > plan.rindex("HashAggregate")


@pytest.mark.parametrize("report", [matches.partnership_by_wicket, lambda fact: matches.match_results(*empty_dimensions(fact.sparkSession), fact)])
def test_reports_move_deliveries_before_they_drop_copies(spark, report):
    fact = schemas.conform(spark.range(1000).select(*[F.lit(None).alias(c) for c in schemas.MATCH_INNINGS.fieldNames()]), schemas.MATCH_INNINGS)
    # The plan as written: on empty tables the optimizer would leave nothing of it.
    plan = report(fact)._jdf.queryExecution().analyzed().toString()
    assert "RepartitionByExpression" in plan


def empty_dimensions(spark):
    return [schemas.empty(spark, schemas.WAREHOUSE[name]) for name in ("match_info", "teams", "players")]
