"""Column layouts of every table, in the warehouse's column order.

Every column is nullable.  ``WIDTHS`` records the declared maximum lengths of
string columns in the staging and warehouse tables; rows are checked against
them by :func:`stumpline.plans.staging.schema_conformance`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()


def struct(*fields: tuple[str, DataType]) -> StructType:
    """A StructType of nullable fields given as (name, type) pairs."""
    return StructType([StructField(name, dtype, True) for name, dtype in fields])

# A landed file: one row per delivery of a file into the landing folder.
LANDED = struct(("filename", S), ("raw_file", S), ("landed_at", TimestampNTZType()))

# The powerplay lookup: default powerplay overs per match type.
POWERPLAY_DEFAULTS = struct(("match_type", S), ("start_over", L), ("end_over", L))

# Raw layer: one parsed document per file name.
RAW_DATA = struct(("filename", S), ("raw_file", VariantType()))
# The same as it is stored: malformed files keep their name only.
RAW_STORED = struct(("filename", S), ("raw_file", VariantType()), ("valid", BooleanType()))

STG_TEAMS = struct(("team_name", S), ("team_type", S))
STG_PLAYERS = struct(("player_name", S), ("team_name", S))
STG_MATCH_INFO = struct(
    ("match_type", S), ("gender", S), ("season", S), ("city", S), ("venue", S), ("match_date", DateType()),
    ("team1", S), ("team2", S), ("toss_winner", S), ("toss_decision", S), ("match_winner", S),
    ("margin", S), ("event_name", S), ("event_type", S), ("pom", S), ("filename", S))
STG_MATCH_INNINGS = struct(
    ("inning_id", L), ("over", L), ("batting_team", S), ("ball_in_over", L), ("batter", S),
    ("bowler", S), ("non_striker", S), ("runs_batter", L), ("extra_type", S), ("runs_extras", L),
    ("runs_total", L), ("dismissal_kind", S), ("out_player", S), ("powerplays_start_over", D),
    ("powerplays_end_over", D), ("is_powerplay", I), ("filename", S))

TEAMS = struct(("team_id", L), ("team_name", S), ("team_type", S))
PLAYERS = struct(("player_id", L), ("player_name", S), ("teams", ArrayType(L)))
MATCH_INFO = struct(
    ("match_id", L), ("match_type", S), ("gender", S), ("season", S), ("city", S), ("venue", S),
    ("match_date", DateType()), ("team1_id", L), ("team2_id", L), ("toss_winner_id", L),
    ("toss_decision", S), ("match_winner_id", L), ("margin", S), ("event_name", S), ("event_type", S),
    ("pom_id", L), ("filename", S))
MATCH_INNINGS = struct(
    ("match_id", L), ("inning_id", L), ("over", L), ("batting_team", S), ("ball_in_over", L),
    ("batter", S), ("bowler", S), ("non_striker", S), ("runs_batter", L), ("extra_type", S),
    ("runs_extras", L), ("runs_total", L), ("dismissal_kind", S), ("out_player", S), ("is_powerplay", I))

WAREHOUSE = {"teams": TEAMS, "players": PLAYERS, "match_info": MATCH_INFO, "match_innings": MATCH_INNINGS}

# Sums by match and player, which loads keep beside the deliveries.
PLAYER_SUMS = {
    "batting_sums": struct(("match_id", L), ("player_name", S), ("runs", L), ("balls", L), ("outs", L)),
    "bowling_sums": struct(("match_id", L), ("player_name", S), ("conceded", L), ("legal", L), ("wickets", L)),
}

# Declared string widths (characters).  File names and player names are 100
# wide, every other staged or warehouse string 200.
FILENAME_WIDTH = 100
PLAYER_NAME_WIDTH = 100
DEFAULT_WIDTH = 200

STAGING_TABLES = {
    "stg_teams": STG_TEAMS,
    "stg_players": STG_PLAYERS,
    "stg_match_info": STG_MATCH_INFO,
    "stg_match_innings": STG_MATCH_INNINGS,
}


def column_width(table: str, column: str) -> int:
    """Declared width of a string column of a staging table."""
    if column == "filename":
        return FILENAME_WIDTH
    if table == "stg_players" and column == "player_name":
        return PLAYER_NAME_WIDTH
    return DEFAULT_WIDTH


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``df``'s columns into ``schema``'s order and types."""
    cols: list[Column] = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols)


def empty(spark, schema: StructType) -> DataFrame:
    """An empty DataFrame with the given layout, made without starting Python on the executors."""
    return conform(spark.range(0).select(*[F.lit(None).alias(f.name) for f in schema.fields]), schema)
