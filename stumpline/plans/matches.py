"""Reports that follow a match, an innings or a career in order.

``*_SQL`` constants state the same results in SQL over tables registered under
their own names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stumpline.functions.cricket import count_where, div0, is_ball_faced, is_bowler_wicket
from stumpline.operators.copies import without_copies
from stumpline.operators.ranking import rank_in_group
from stumpline.plans import analytics


def partnership_by_wicket(fact: DataFrame) -> DataFrame:
    """Runs added for each wicket of each innings, with the batters involved.

    Deliveries are followed by over and ball, a null over last; those at one
    place count as one position.  The delivery that ends a partnership belongs
    to it, and ``broken`` tells whether a wicket has ended it.
    """
    innings = ["match_id", "inning_id"]
    balls = without_copies(fact, "match_id")
    places = balls.groupBy(*innings, "over", "ball_in_over").agg(
        F.max(F.col("dismissal_kind").isNotNull().cast("int")).alias("out"), F.sum("runs_total").alias("runs"),
        F.count(F.lit(1)).alias("deliveries"), F.array_union(F.collect_set("batter"), F.collect_set("non_striker")).alias("batters"))
    earlier = (Window.partitionBy(*innings).orderBy(F.col("over").asc_nulls_last(), "ball_in_over")
               .rowsBetween(Window.unboundedPreceding, -1))
    numbered = places.withColumn("wicket", F.coalesce(F.sum("out").over(earlier), F.lit(0)).cast("bigint") + 1)
    return numbered.groupBy(*innings, "wicket").agg(
        F.coalesce(F.sum("runs"), F.lit(0)).cast("bigint").alias("runs"), F.sum("deliveries").alias("deliveries"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("batters")))).alias("batters"), F.max("out").alias("broken"))


PARTNERSHIP_BY_WICKET_SQL = """
WITH balls AS (SELECT DISTINCT * FROM match_innings),
falls AS (SELECT DISTINCT match_id, inning_id, COALESCE(over, 1000000000) AS o, ball_in_over AS b
          FROM balls WHERE dismissal_kind IS NOT NULL),
numbered AS (
  SELECT d.*, 1 + (SELECT COUNT(*) FROM falls f WHERE f.match_id = d.match_id AND f.inning_id = d.inning_id
                   AND (f.o < COALESCE(d.over, 1000000000) OR (f.o = COALESCE(d.over, 1000000000) AND f.b < d.ball_in_over))) AS wicket
  FROM balls d)
SELECT match_id, inning_id, wicket, CAST(COALESCE(SUM(runs_total), 0) AS BIGINT) AS runs, COUNT(*) AS deliveries,
       list_sort(list_distinct(list_concat(list(batter) FILTER (batter IS NOT NULL), list(non_striker) FILTER (non_striker IS NOT NULL)))) AS batters,
       CAST(MAX(CASE WHEN dismissal_kind IS NULL THEN 0 ELSE 1 END) AS INTEGER) AS broken
FROM numbered GROUP BY 1, 2, 3
"""


def event_player_rankings(fact: DataFrame, match_info: DataFrame) -> DataFrame:
    """The full run and wicket tables of every event: each player with total and rank.

    A player without a known run total ranks first, as in :func:`~stumpline.plans.analytics.event_run_leaders`.
    """
    events = match_info.where("event_name is not null").select("match_id", "event_name")

    def totals(ranking: str, sums: DataFrame, total) -> DataFrame:
        return (sums.join(events, "match_id").groupBy("event_name", "player_name").agg(total.cast("bigint").alias("total"))
                .select("event_name", F.lit(ranking).alias("ranking"), "player_name", "total"))

    runs = totals("runs", fact.groupBy("match_id", F.col("batter").alias("player_name")).agg(F.sum("runs_batter").alias("n")), F.sum("n"))
    wickets = totals("wickets", fact.where(is_bowler_wicket()).groupBy("match_id", F.col("bowler").alias("player_name"))
                     .agg(F.count(F.lit(1)).alias("n")), F.sum("n"))
    return rank_in_group(runs.unionByName(wickets), ["event_name", "ranking"], "total", "player_rank")


EVENT_PLAYER_RANKINGS_SQL = """
WITH d AS (SELECT * FROM match_innings JOIN match_info USING (match_id) WHERE event_name IS NOT NULL),
totals AS (
  SELECT event_name, 'runs' AS ranking, batter AS player_name, CAST(SUM(runs_batter) AS BIGINT) AS total FROM d GROUP BY 1, 3
  UNION ALL
  SELECT event_name, 'wickets', bowler, COUNT(*) FROM d
  WHERE lower(dismissal_kind) NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field', 'timed out') GROUP BY 1, 3)
SELECT *, RANK() OVER (PARTITION BY event_name, ranking ORDER BY total DESC NULLS FIRST) AS player_rank FROM totals
"""


def match_results(match_info: DataFrame, teams: DataFrame, players: DataFrame, fact: DataFrame) -> DataFrame:
    """A readable results list: each match with both sides' names, runs and wickets, the winner and the player of the match."""
    sides = without_copies(fact, "match_id").groupBy("match_id", "batting_team").agg(
        F.sum("runs_total").alias("runs"), F.count("dismissal_kind").alias("wickets"))
    out = match_info.alias("m")
    for side in ("team1", "team2"):
        own = sides.select(F.col("match_id").alias(f"{side}_match"), F.col("batting_team").alias(f"{side}_key"),
                           F.col("runs").alias(f"{side}_scored"), F.col("wickets").alias(f"{side}_lost"))
        out = out.join(own, (F.col("match_id") == F.col(f"{side}_match")) & (F.col(f"{side}_id").cast("string") == F.col(f"{side}_key")), "left")
    for name, key in (("team1", "team1_id"), ("team2", "team2_id"), ("winner", "match_winner_id")):
        out = out.join(teams.select(F.col("team_id").alias(f"{name}_known"), F.col("team_name").alias(name)), F.col(key) == F.col(f"{name}_known"), "left")
    out = out.join(players.select("player_id", F.col("player_name").alias("player_of_match")), F.col("pom_id") == F.col("player_id"), "left")
    number = lambda c, name: F.coalesce(c, F.lit(0)).cast("bigint").alias(name)
    return out.select("match_id", "match_date", "match_type", "event_name", "venue",
                      "team1", number("team1_scored", "team1_runs"), number("team1_lost", "team1_wickets"),
                      "team2", number("team2_scored", "team2_runs"), number("team2_lost", "team2_wickets"), "winner", "margin", "player_of_match")


MATCH_RESULTS_SQL = """
WITH balls AS (SELECT DISTINCT * FROM match_innings),
s AS (SELECT match_id, batting_team, COALESCE(SUM(runs_total), 0) AS runs, COUNT(dismissal_kind) AS wickets FROM balls GROUP BY 1, 2)
SELECT m.match_id, m.match_date, m.match_type, m.event_name, m.venue,
       t1.team_name AS team1, CAST(COALESCE(s1.runs, 0) AS BIGINT) AS team1_runs, COALESCE(s1.wickets, 0) AS team1_wickets,
       t2.team_name AS team2, CAST(COALESCE(s2.runs, 0) AS BIGINT) AS team2_runs, COALESCE(s2.wickets, 0) AS team2_wickets,
       w.team_name AS winner, m.margin, p.player_name AS player_of_match
FROM match_info m
LEFT JOIN s s1 ON s1.match_id = m.match_id AND s1.batting_team = CAST(m.team1_id AS VARCHAR)
LEFT JOIN s s2 ON s2.match_id = m.match_id AND s2.batting_team = CAST(m.team2_id AS VARCHAR)
LEFT JOIN teams t1 ON t1.team_id = m.team1_id LEFT JOIN teams t2 ON t2.team_id = m.team2_id
LEFT JOIN teams w ON w.team_id = m.match_winner_id LEFT JOIN players p ON p.player_id = m.pom_id
"""


def one_match_per_file(match_info: DataFrame, fact: DataFrame) -> DataFrame:
    """Of the matches loaded from one file, the smallest id that has deliveries, or the smallest of all if none has."""
    played = fact.select("match_id").distinct().withColumn("played", F.lit(0))
    return (match_info.join(played, "match_id", "left").groupBy("filename")
            .agg(F.min(F.struct(F.coalesce("played", F.lit(1)).alias("unplayed"), "match_id")).alias("first"))
            .select(F.col("first.match_id").alias("match_id")))


def venue_scoring_profile(fact: DataFrame, match_info: DataFrame) -> DataFrame:
    """Average first-innings total and share of successful chases, by venue and format; a file loaded twice counts once."""
    matches = match_info.join(one_match_per_file(match_info, fact), "match_id", "left_semi")
    first = (without_copies(fact.where("inning_id = 1"), "match_id").groupBy("match_id")
             .agg(F.coalesce(F.sum("runs_total"), F.lit(0)).alias("total")))
    won = F.col("margin").endswith(" wickets")
    return matches.join(first, "match_id", "left").groupBy("venue", "match_type").agg(
        F.count(F.lit(1)).alias("matches"), F.count("total").alias("first_innings"), F.sum("total").alias("runs"),
        count_where(won | F.col("margin").endswith(" runs")).alias("chases"), count_where(won).alias("chases_won")).select(
        "venue", "match_type", "matches", "first_innings", div0(F.coalesce("runs", F.lit(0)), F.col("first_innings")).alias("avg_first_innings"),
        "chases", "chases_won", div0(F.col("chases_won"), F.col("chases")).alias("chase_success"))


VENUE_SCORING_PROFILE_SQL = """
WITH ranked AS (
  SELECT m.*, ROW_NUMBER() OVER (PARTITION BY filename ORDER BY (match_id NOT IN (SELECT match_id FROM match_innings)), match_id) AS k
  FROM match_info m),
f AS (SELECT match_id, COALESCE(SUM(runs_total), 0) AS total FROM (SELECT DISTINCT * FROM match_innings WHERE inning_id = 1) GROUP BY 1),
v AS (SELECT venue, match_type, COUNT(*) AS matches, COUNT(total) AS n, COALESCE(SUM(total), 0) AS runs,
             COUNT(*) FILTER (margin LIKE '% wickets' OR margin LIKE '% runs') AS chases, COUNT(*) FILTER (margin LIKE '% wickets') AS won
      FROM ranked LEFT JOIN f USING (match_id) WHERE k = 1 GROUP BY 1, 2)
SELECT venue, match_type, matches, n, CASE WHEN n = 0 THEN 0.0 ELSE runs * 1.0 / n END, chases, won,
       CASE WHEN chases = 0 THEN 0.0 ELSE won * 1.0 / chases END FROM v
"""


def batter_bowler_matchups(fact: DataFrame, match_info: DataFrame) -> DataFrame:
    """Every batter against every bowler they have faced, by format."""
    sums = fact.groupBy("match_id", "batter", "bowler").agg(
        F.sum("runs_batter").alias("runs"), count_where(is_ball_faced()).alias("balls"),
        count_where(is_bowler_wicket() & (F.col("out_player") == F.col("batter"))).alias("outs"))
    return (sums.join(match_info.select("match_id", F.col("match_type").alias("format")), "match_id").groupBy("batter", "bowler", "format")
            .agg(F.coalesce(F.sum("runs"), F.lit(0)).alias("runs"), F.sum("balls").alias("balls_faced"), F.sum("outs").alias("dismissals"))
            .withColumn("strike_rate", div0(100 * F.col("runs"), F.col("balls_faced"))))


BATTER_BOWLER_MATCHUPS_SQL = """
WITH g AS (
  SELECT batter, bowler, match_type AS format, CAST(COALESCE(SUM(runs_batter), 0) AS BIGINT) AS runs,
         COUNT(*) FILTER (extra_type IS DISTINCT FROM 'wides') AS balls_faced,
         COUNT(*) FILTER (out_player = batter AND lower(dismissal_kind) NOT IN
           ('run out', 'retired hurt', 'retired out', 'obstructing the field', 'timed out')) AS dismissals
  FROM match_innings JOIN match_info USING (match_id) GROUP BY 1, 2, 3)
SELECT *, CASE WHEN balls_faced = 0 THEN 0.0 ELSE 100.0 * runs / balls_faced END AS strike_rate FROM g
"""


def career_progression(fact: DataFrame, match_info: DataFrame) -> DataFrame:
    """Each batter's record after every match, by format, gender and format type; matches without a date come last."""
    career = ["batter", *analytics.MATCH_KEYS]
    games = (analytics.batting_sums(fact).withColumnRenamed("player_name", "batter")
             .join(match_info.select("match_id", "match_date", *analytics.MATCH_KEYS), "match_id")
             .withColumn("runs", F.coalesce("runs", F.lit(0))))
    order = Window.partitionBy(*career).orderBy(F.col("match_date").asc_nulls_last(), "match_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    followed = games.select(
        F.col("batter").alias("player_name"), F.col("match_type").alias("format"), "gender", F.col("event_type").alias("format_type"),
        "match_id", "match_date", F.row_number().over(order).cast("bigint").alias("match_number"), "runs",
        F.sum("runs").over(so_far).alias("career_runs"), F.sum("outs").over(so_far).alias("career_dismissals"))
    return followed.withColumn("career_average", div0(F.col("career_runs"), F.col("career_dismissals")))


CAREER_PROGRESSION_SQL = """
WITH g AS (
  SELECT batter, match_type, gender, event_type, match_id, match_date, CAST(COALESCE(SUM(runs_batter), 0) AS BIGINT) AS runs,
         COUNT(*) FILTER (out_player = batter) AS outs
  FROM match_innings JOIN match_info USING (match_id) GROUP BY ALL),
c AS (SELECT *, ROW_NUMBER() OVER w AS n, CAST(SUM(runs) OVER w AS BIGINT) AS career_runs, CAST(SUM(outs) OVER w AS BIGINT) AS career_outs FROM g
      WINDOW w AS (PARTITION BY batter, match_type, gender, event_type ORDER BY match_date NULLS LAST, match_id))
SELECT batter, match_type, gender, event_type, match_id, match_date, n, runs, career_runs, career_outs,
       CASE WHEN career_outs = 0 THEN 0.0 ELSE career_runs * 1.0 / career_outs END FROM c
"""
