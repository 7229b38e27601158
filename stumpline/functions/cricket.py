"""Cricket scoring rules as Spark column expressions.

These definitions are shared by every statistic so that, for example, a
"legal ball" means the same thing in the bowling summary, the innings
scorecard and the phase-of-play rates.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Dismissal kinds that are not credited to the bowler (compared lower-cased).
NOT_BOWLER_WICKETS = ("run out", "retired hurt", "retired out", "obstructing the field", "timed out")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_ball_faced(extra_type: str | Column = "extra_type") -> Column:
    """A ball faced by the batter: anything but a wide (no-balls count)."""
    e = _col(extra_type)
    return e.isNull() | (e != F.lit("wides"))


def is_legal_ball(extra_type: str | Column = "extra_type") -> Column:
    """A legal delivery: neither a wide nor a no-ball."""
    e = _col(extra_type)
    return e.isNull() | ~e.isin("wides", "noballs")


def runs_conceded(runs_total: str | Column = "runs_total", runs_extras: str | Column = "runs_extras",
                  extra_type: str | Column = "extra_type") -> Column:
    """Runs charged to the bowler: the total, less byes and leg-byes.

    Penalty runs stay charged to the bowler.  A NULL ``runs_extras`` counts as 0.
    """
    e = _col(extra_type)
    return F.when(e.isin("byes", "legbyes"), _col(runs_total) - F.coalesce(_col(runs_extras), F.lit(0))) \
        .otherwise(_col(runs_total))


def is_bowler_wicket(dismissal_kind: str | Column = "dismissal_kind") -> Column:
    """A dismissal credited to the bowler: any kind but the five listed above."""
    d = _col(dismissal_kind)
    return d.isNotNull() & ~F.lower(d).isin(*NOT_BOWLER_WICKETS)


def div0(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, 0 when the denominator is 0 or NULL."""
    den = denominator.cast("double")
    return F.when(F.coalesce(den, F.lit(0.0)) == 0.0, F.lit(0.0)).otherwise(numerator.cast("double") / den)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))
