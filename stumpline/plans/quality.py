"""Data-quality reports: row counts across layers, value profiles and integrity checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from stumpline.operators.copies import count_copies


def row_counts(named: list[tuple[str, DataFrame]], label: str = "table_name",
               value: str = "row_count") -> DataFrame:
    """One (name, count) row per DataFrame, computed as one job of unioned global counts."""
    parts = [df.agg(F.count(F.lit(1)).alias(value)).select(F.lit(name).alias(label), value)
             for name, df in named]
    return reduce(DataFrame.unionByName, parts)


def counts_frame(spark, counts: dict[str, int], label: str = "table_name", value: str = "row_count",
                 step: bool = False) -> DataFrame:
    """Counts already computed by a job, as a small DataFrame in the given order."""
    rows = [((i + 1, k, int(v)) if step else (k, int(v))) for i, (k, v) in enumerate(counts.items())]
    schema = f"step int, {label} string, {value} bigint" if step else f"{label} string, {value} bigint"
    return spark.createDataFrame(rows, schema)


def warehouse_census(teams: DataFrame, players: DataFrame, match_info: DataFrame,
                     match_innings: DataFrame) -> DataFrame:
    """Row counts of the four warehouse tables, labelled in upper case."""
    return row_counts([("TEAMS", teams), ("PLAYERS", players), ("MATCH_INFO", match_info),
                       ("MATCH_INNINGS", match_innings)])


WAREHOUSE_CENSUS_SQL = """
SELECT 'TEAMS' AS table_name, COUNT(*) AS row_count FROM teams
UNION ALL SELECT 'PLAYERS', COUNT(*) FROM players
UNION ALL SELECT 'MATCH_INFO', COUNT(*) FROM match_info
UNION ALL SELECT 'MATCH_INNINGS', COUNT(*) FROM match_innings
"""


def extras_profile(fact: DataFrame) -> DataFrame:
    """Deliveries and extra runs per extra type, most runs first."""
    return (fact.where(F.col("extra_type").isNotNull()).groupBy("extra_type")
            .agg(F.count(F.lit(1)).alias("delivery_count"), F.sum("runs_extras").alias("extra_runs"))
            .orderBy(F.col("extra_runs").desc(), "extra_type"))


EXTRAS_PROFILE_SQL = """
SELECT extra_type, COUNT(*) AS delivery_count, SUM(runs_extras) AS extra_runs
FROM match_innings WHERE extra_type IS NOT NULL GROUP BY 1 ORDER BY extra_runs DESC
"""


def dismissal_profile(fact: DataFrame) -> DataFrame:
    """Dismissals per kind as stored (run-outs included), most frequent first."""
    return (fact.where(F.col("dismissal_kind").isNotNull()).groupBy("dismissal_kind")
            .agg(F.count(F.lit(1)).alias("wicket_count"))
            .orderBy(F.col("wicket_count").desc(), "dismissal_kind"))


DISMISSAL_PROFILE_SQL = """
SELECT dismissal_kind, COUNT(*) AS wicket_count FROM match_innings
WHERE dismissal_kind IS NOT NULL GROUP BY 1 ORDER BY wicket_count DESC
"""


def powerplay_profile(fact: DataFrame) -> DataFrame:
    """Deliveries per powerplay flag value, ascending, NULL last."""
    return (fact.groupBy("is_powerplay").agg(F.count(F.lit(1)).alias("delivery_count"))
            .orderBy(F.col("is_powerplay").asc_nulls_last()))


POWERPLAY_PROFILE_SQL = """
SELECT is_powerplay, COUNT(*) AS delivery_count FROM match_innings GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def ambiguous_team_names(teams: DataFrame) -> DataFrame:
    """Team names held by two or more team ids, with their distinct non-NULL types."""
    return (teams.groupBy("team_name")
            .agg(F.count_distinct("team_id").alias("id_count"),
                 F.array_sort(F.collect_set("team_type")).alias("team_types"))
            .where(F.col("id_count") >= 2))


AMBIGUOUS_TEAM_NAMES_SQL = """
SELECT team_name, COUNT(DISTINCT team_id) AS id_count,
       COALESCE(list_sort(list_distinct(list(team_type) FILTER (WHERE team_type IS NOT NULL))), [])
         AS team_types
FROM teams GROUP BY 1 HAVING COUNT(DISTINCT team_id) >= 2
"""


def orphan_deliveries(fact: DataFrame, match_info: DataFrame) -> DataFrame:
    """Delivery counts of match ids that have no row in the match dimension.

    Counted per match id first (map-side combined), then anti-joined, so the
    join sees one row per match.
    """
    per_match = fact.groupBy("match_id").agg(F.count(F.lit(1)).alias("delivery_count"))
    return per_match.join(match_info.select("match_id"), "match_id", "left_anti")


ORPHAN_DELIVERIES_SQL = """
SELECT match_id, COUNT(*) AS delivery_count FROM match_innings
WHERE match_id NOT IN (SELECT match_id FROM match_info) GROUP BY 1
"""


def duplicate_delivery_rows(fact: DataFrame) -> DataFrame:
    """Matches whose delivery rows contain exact repeats (all columns equal, NULLs equal)."""
    return (count_copies(fact, "match_id").groupBy("match_id")
            .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("row_count") > F.col("distinct_rows")))


DUPLICATE_DELIVERY_ROWS_SQL = """
SELECT match_id, SUM(copies) AS row_count, COUNT(*) AS distinct_rows
FROM (SELECT *, COUNT(*) AS copies FROM match_innings
      GROUP BY match_id, inning_id, "over", batting_team, ball_in_over, batter, bowler, non_striker,
               runs_batter, extra_type, runs_extras, runs_total, dismissal_kind, out_player, is_powerplay) x
GROUP BY match_id HAVING SUM(copies) > COUNT(*)
"""


def duplicate_match_loads(match_info: DataFrame) -> DataFrame:
    """Source files loaded into the match dimension more than once, with their match ids."""
    return (match_info.groupBy("filename")
            .agg(F.count(F.lit(1)).alias("load_count"), F.array_sort(F.collect_list("match_id")).alias("match_ids"))
            .where(F.col("load_count") >= 2))


DUPLICATE_MATCH_LOADS_SQL = """
SELECT filename, COUNT(*) AS load_count, list_sort(list(match_id)) AS match_ids
FROM match_info GROUP BY 1 HAVING COUNT(*) >= 2
"""


def layer_reconciliation(raw: DataFrame, stg_match_info: DataFrame, match_info: DataFrame,
                         match_innings: DataFrame) -> DataFrame:
    """Match counts across the raw, staging and warehouse layers, and the delivery count."""
    return row_counts([("RAW MATCHES", raw), ("STAGING MATCHES", stg_match_info),
                       ("DW MATCHES", match_info), ("DW DELIVERIES", match_innings)],
                      label="metric", value="value")



#: Each rule of the quality report with the table that it checks.
RULES = {
    "unknown_team": "match_info", "toss_winner_not_playing": "match_info", "winner_not_playing": "match_info",
    "unknown_player_of_match": "match_info", "repeated_file": "match_info",
    "unknown_match": "match_innings", "batting_team_not_playing": "match_innings", "runs_mismatch": "match_innings",
    "extras_without_type": "match_innings", "half_dismissal": "match_innings",
    "unknown_player_team": "players",
}


def _failures(table: str, counts: DataFrame) -> DataFrame:
    """One row for each rule of a table from a single row with ``checked`` and a column of failures for each rule."""
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    rows = [F.struct(F.lit(rule).alias("check_name"), F.lit(table).alias("table_name"), number("checked").alias("checked_rows"),
                     number(rule).alias("failed_rows")) for rule, name in RULES.items() if name == table]
    return counts.select(F.inline(F.array(*rows)))


def warehouse_quality_report(teams: DataFrame, players: DataFrame, match_info: DataFrame, match_innings: DataFrame) -> DataFrame:
    """How many rows of each table break each rule of :data:`RULES`; a row for every rule, also on empty tables.

    A null value breaks no rule, except that a dismissal needs both its kind and
    its player, and extra runs need a type.  The deliveries are read once and
    added up by match and batting team before they meet the matches.
    """
    known = teams.select(F.col("team_id").alias("known_team")).distinct()

    sides = match_info.select("team1_id", "team2_id", "toss_winner_id", "match_winner_id", "pom_id", "filename")
    for side in ("team1", "team2"):
        sides = sides.join(known.select(F.col("known_team").alias(f"{side}_known")), F.col(f"{side}_id") == F.col(f"{side}_known"), "left")
    people = players.select(F.col("player_id").alias("known_player")).distinct()
    sides = sides.join(people, F.col("pom_id") == F.col("known_player"), "left")
    missing = lambda value, found: F.col(value).isNotNull() & F.col(found).isNull()
    absent = lambda c: (F.col(c) != F.col("team1_id")) & (F.col(c) != F.col("team2_id"))
    by_file = sides.groupBy("filename").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(missing("team1_id", "team1_known") | missing("team2_id", "team2_known")).alias("unknown_team"),
        F.count_if(absent("toss_winner_id")).alias("toss_winner_not_playing"),
        F.count_if(absent("match_winner_id")).alias("winner_not_playing"),
        F.count_if(missing("pom_id", "known_player")).alias("unknown_player_of_match"))
    repeated = F.when(F.col("filename").isNotNull() & (F.col("checked") > 1), F.col("checked"))
    matches = by_file.agg(F.sum(repeated).alias("repeated_file"), *[F.sum(c).alias(c) for c in by_file.columns if c != "filename"])

    by_team = match_innings.groupBy("match_id", "batting_team").agg(
        F.count(F.lit(1)).alias("checked"), F.count_if(F.col("runs_total") != F.col("runs_batter") + F.col("runs_extras")).alias("runs_mismatch"),
        F.count_if((F.col("runs_extras") > 0) & F.col("extra_type").isNull()).alias("extras_without_type"),
        F.count_if(F.col("dismissal_kind").isNull() != F.col("out_player").isNull()).alias("half_dismissal"))
    playing = match_info.groupBy(F.col("match_id").alias("known_match")).agg(
        F.collect_set(F.col("team1_id").cast("string")).alias("first"), F.collect_set(F.col("team2_id").cast("string")).alias("second"))
    joined = by_team.join(playing, F.col("match_id") == F.col("known_match"), "left")
    plays = F.array_contains("first", F.col("batting_team")) | F.array_contains("second", F.col("batting_team"))
    full = (F.size("first") > 0) & (F.size("second") > 0)
    deliveries = joined.agg(
        F.sum(F.when(missing("match_id", "known_match"), F.col("checked"))).alias("unknown_match"),
        F.sum(F.when(F.col("known_match").isNotNull() & full & ~plays, F.col("checked"))).alias("batting_team_not_playing"),
        *[F.sum(c).alias(c) for c in ("checked", "runs_mismatch", "extras_without_type", "half_dismissal")])

    numbered = players.select(F.monotonically_increasing_id().alias("row"), "teams")
    strangers = (numbered.select("row", F.explode("teams").alias("team")).where("team is not null")
                 .join(known, F.col("team") == F.col("known_team"), "left_anti").select("row").distinct())
    squads = players.agg(F.count(F.lit(1)).alias("checked")).join(strangers.agg(F.count(F.lit(1)).alias("unknown_player_team")))
    return reduce(DataFrame.unionByName, [_failures("match_info", matches), _failures("match_innings", deliveries), _failures("players", squads)])


WAREHOUSE_QUALITY_REPORT_SQL = """
WITH m AS (SELECT COUNT(*) AS n FROM match_info), d AS (SELECT COUNT(*) AS n FROM match_innings), p AS (SELECT COUNT(*) AS n FROM players),
dm AS (SELECT d.*, m.match_id AS known, CAST(team1_id AS VARCHAR) AS t1, CAST(team2_id AS VARCHAR) AS t2
       FROM match_innings d LEFT JOIN match_info m USING (match_id))
SELECT 'unknown_team', 'match_info', (SELECT n FROM m), COUNT(*) FROM match_info
  WHERE (team1_id IS NOT NULL AND team1_id NOT IN (SELECT team_id FROM teams)) OR (team2_id IS NOT NULL AND team2_id NOT IN (SELECT team_id FROM teams))
UNION ALL SELECT 'toss_winner_not_playing', 'match_info', (SELECT n FROM m), COUNT(*) FROM match_info WHERE toss_winner_id NOT IN (team1_id, team2_id)
UNION ALL SELECT 'winner_not_playing', 'match_info', (SELECT n FROM m), COUNT(*) FROM match_info WHERE match_winner_id NOT IN (team1_id, team2_id)
UNION ALL SELECT 'unknown_player_of_match', 'match_info', (SELECT n FROM m), COUNT(*) FROM match_info WHERE pom_id NOT IN (SELECT player_id FROM players)
UNION ALL SELECT 'repeated_file', 'match_info', (SELECT n FROM m), COUNT(*) FROM match_info
  WHERE filename IN (SELECT filename FROM match_info GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'unknown_match', 'match_innings', (SELECT n FROM d), COUNT(*) FROM dm WHERE known IS NULL
UNION ALL SELECT 'batting_team_not_playing', 'match_innings', (SELECT n FROM d), COUNT(*) FROM dm WHERE known IS NOT NULL AND batting_team NOT IN (t1, t2)
UNION ALL SELECT 'runs_mismatch', 'match_innings', (SELECT n FROM d), COUNT(*) FROM dm WHERE runs_total <> runs_batter + runs_extras
UNION ALL SELECT 'extras_without_type', 'match_innings', (SELECT n FROM d), COUNT(*) FROM dm WHERE runs_extras > 0 AND extra_type IS NULL
UNION ALL SELECT 'half_dismissal', 'match_innings', (SELECT n FROM d), COUNT(*) FROM dm WHERE (dismissal_kind IS NULL) <> (out_player IS NULL)
UNION ALL SELECT 'unknown_player_team', 'players', (SELECT n FROM p), COUNT(DISTINCT player_id)
  FROM (SELECT player_id, unnest(teams) AS team FROM players) WHERE team IS NOT NULL AND team NOT IN (SELECT team_id FROM teams)
"""
