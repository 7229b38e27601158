"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from stumpline.functions.cricket import (
    NOT_BOWLER_WICKETS,
    div0,
    is_ball_faced,
    is_bowler_wicket,
    is_legal_ball,
    runs_conceded,
)
