"""Player statistics, leaderboards and match reports over the warehouse.

Every statistic reads the delivery fact (``match_innings``) and, where it
needs match attributes, the match dimension (``match_info``) joined on
``match_id``.  The fact is first reduced to per-match partial aggregates,
which are then joined to the small per-match attributes and rolled up; so the
only shuffle that sees every delivery carries already-combined rows.  Since a
match id names at most one match row, the partial sums add up exactly.
Repeated delivery rows count every time; deliveries whose match is unknown
are left out of every statistic that needs match attributes.

``*_SQL`` constants state the same results in SQL over tables registered
under their own names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from stumpline.functions.cricket import (
    count_where,
    div0,
    is_ball_faced,
    is_bowler_wicket,
    is_legal_ball,
    runs_conceded,
)
from stumpline.operators.leaders import group_leaders, top_k

MATCH_KEYS = ["match_type", "gender", "event_type"]


def _per_match(fact: DataFrame, match_info: DataFrame, player_col: str, aggs: list[Column],
               match_cols: list[str], where: Column | None = None,
               match_where: Column | None = None) -> DataFrame:
    """Per-(match, player) partial aggregates joined to the match attributes.

    With ``match_where``, deliveries of other matches are left out before
    anything is aggregated.
    """
    if where is not None:
        fact = fact.where(where)
    if match_where is not None:
        match_info = match_info.where(match_where)
        fact = fact.join(match_info.select("match_id"), "match_id", "left_semi")
    partial = fact.groupBy("match_id", F.col(player_col).alias("player_name")).agg(*aggs)
    matches = match_info.select("match_id", *match_cols)
    return partial.join(matches, "match_id")


def batting_sums(fact: DataFrame) -> DataFrame:
    """Each batter's runs, balls faced and dismissals by match: what :func:`statistics_of_sums` builds on."""
    return fact.groupBy("match_id", F.col("batter").alias("player_name")).agg(
        F.sum("runs_batter").alias("runs"), count_where(is_ball_faced()).alias("balls"),
        count_where(F.col("out_player") == F.col("batter")).alias("outs"))


def bowling_sums(fact: DataFrame) -> DataFrame:
    """Each bowler's runs conceded, legal balls and wickets by match."""
    return fact.groupBy("match_id", F.col("bowler").alias("player_name")).agg(
        F.sum(runs_conceded()).alias("conceded"), count_where(is_legal_ball()).alias("legal"),
        count_where(is_bowler_wicket()).alias("wickets"))


def _by_format(sums: DataFrame, match_info: DataFrame, totals: dict[str, str]) -> DataFrame:
    joined = sums.join(match_info.select("match_id", *MATCH_KEYS), "match_id")
    return (joined.groupBy("player_name", F.col("match_type").alias("format"), "gender", F.col("event_type").alias("format_type"))
            .agg(*[F.sum(c).alias(name) for c, name in totals.items()]))


def batting_summary(fact: DataFrame, match_info: DataFrame) -> DataFrame:
    """Runs, balls faced and dismissals per batter, format, gender and format type."""
    return _by_format(batting_sums(fact), match_info, BATTING_TOTALS)


BATTING_TOTALS = {"runs": "total_runs", "balls": "balls_faced", "outs": "dismissals"}
BOWLING_TOTALS = {"conceded": "runs_conceded", "legal": "legal_balls", "wickets": "total_wickets"}

BATTING_SUMMARY_SQL = """
SELECT d.batter AS player_name, m.match_type AS format, m.gender, m.event_type AS format_type,
       SUM(d.runs_batter) AS total_runs,
       COUNT(*) FILTER (WHERE d.extra_type IS NULL OR d.extra_type <> 'wides') AS balls_faced,
       COUNT(*) FILTER (WHERE d.out_player = d.batter) AS dismissals
FROM match_innings d JOIN match_info m ON d.match_id = m.match_id
GROUP BY 1, 2, 3, 4
"""


def bowling_summary(fact: DataFrame, match_info: DataFrame) -> DataFrame:
    """Runs conceded, legal balls and bowler's wickets per bowler, format, gender and format type."""
    return _by_format(bowling_sums(fact), match_info, BOWLING_TOTALS)


_BOWLER_WICKET_SQL = ("d.dismissal_kind IS NOT NULL AND lower(d.dismissal_kind) NOT IN "
                      "('run out', 'retired hurt', 'retired out', 'obstructing the field', 'timed out')")

BOWLING_SUMMARY_SQL = f"""
SELECT d.bowler AS player_name, m.match_type AS format, m.gender, m.event_type AS format_type,
       SUM(CASE WHEN d.extra_type IN ('byes', 'legbyes') THEN d.runs_total - COALESCE(d.runs_extras, 0)
                ELSE d.runs_total END) AS runs_conceded,
       COUNT(*) FILTER (WHERE d.extra_type IS NULL OR d.extra_type NOT IN ('wides', 'noballs')) AS legal_balls,
       COUNT(*) FILTER (WHERE {_BOWLER_WICKET_SQL}) AS total_wickets
FROM match_innings d JOIN match_info m ON d.match_id = m.match_id
GROUP BY 1, 2, 3, 4
"""

STAT_KEYS = ["player_name", "format", "gender", "format_type"]


def player_statistics(fact: DataFrame, match_info: DataFrame) -> DataFrame:
    """Batting and bowling records side by side, with averages and strike rates.

    A full outer join on the four keys, where a NULL key never matches, so
    such groups stay separate rows.  Missing measures count as 0 and a ratio
    with a zero divisor is 0.  ``bowling_strike_rate`` is runs per six legal
    balls (an economy rate), as the warehouse has always defined it.
    """
    return statistics_of_sums(batting_sums(fact), bowling_sums(fact), match_info)


def statistics_of_sums(batting: DataFrame, bowling: DataFrame, match_info: DataFrame) -> DataFrame:
    """:func:`player_statistics` from sums by match, so that the deliveries need not be read again."""
    b = _by_format(batting, match_info, BATTING_TOTALS).alias("b")
    w = _by_format(bowling, match_info, BOWLING_TOTALS).alias("w")
    cond = [F.col(f"b.{k}") == F.col(f"w.{k}") for k in STAT_KEYS]
    j = b.join(w, cond, "full")
    runs = F.coalesce(F.col("b.total_runs"), F.lit(0))
    outs = F.coalesce(F.col("b.dismissals"), F.lit(0))
    faced = F.coalesce(F.col("b.balls_faced"), F.lit(0))
    conceded = F.coalesce(F.col("w.runs_conceded"), F.lit(0))
    wkts = F.coalesce(F.col("w.total_wickets"), F.lit(0))
    legal = F.coalesce(F.col("w.legal_balls"), F.lit(0))
    return j.select(
        *[F.coalesce(F.col(f"b.{k}"), F.col(f"w.{k}")).alias(k) for k in STAT_KEYS],
        runs.cast("bigint").alias("total_runs"),
        wkts.cast("bigint").alias("total_wickets"),
        div0(runs, outs).alias("batting_average"),
        div0(conceded, wkts).alias("bowling_average"),
        div0(100 * runs, faced).alias("batting_strike_rate"),
        div0(6 * conceded, legal).alias("bowling_strike_rate"),
    )


PLAYER_STATISTICS_SQL = f"""
WITH b AS ({BATTING_SUMMARY_SQL}), w AS ({BOWLING_SUMMARY_SQL})
SELECT COALESCE(b.player_name, w.player_name) AS player_name, COALESCE(b.format, w.format) AS format,
       COALESCE(b.gender, w.gender) AS gender, COALESCE(b.format_type, w.format_type) AS format_type,
       COALESCE(b.total_runs, 0) AS total_runs, COALESCE(w.total_wickets, 0) AS total_wickets,
       CASE WHEN COALESCE(b.dismissals, 0) = 0 THEN 0.0
            ELSE COALESCE(b.total_runs, 0) * 1.0 / b.dismissals END AS batting_average,
       CASE WHEN COALESCE(w.total_wickets, 0) = 0 THEN 0.0
            ELSE COALESCE(w.runs_conceded, 0) * 1.0 / w.total_wickets END AS bowling_average,
       CASE WHEN COALESCE(b.balls_faced, 0) = 0 THEN 0.0
            ELSE 100.0 * COALESCE(b.total_runs, 0) / b.balls_faced END AS batting_strike_rate,
       CASE WHEN COALESCE(w.legal_balls, 0) = 0 THEN 0.0
            ELSE 6.0 * COALESCE(w.runs_conceded, 0) / w.legal_balls END AS bowling_strike_rate
FROM b FULL OUTER JOIN w
  ON b.player_name = w.player_name AND b.format = w.format AND b.gender = w.gender
 AND b.format_type = w.format_type
"""


# Spark SQL body of the published statistics view: the same rules as
# player_statistics, pre-aggregated per (match, player) before the join.
PLAYER_STATISTICS_VIEW_BODY = """
WITH bat AS (
  SELECT match_id, batter AS player_name, SUM(runs_batter) AS runs,
         COUNT_IF(extra_type IS NULL OR extra_type <> 'wides') AS balls,
         COUNT_IF(out_player = batter) AS outs
  FROM {fact} GROUP BY match_id, batter),
bowl AS (
  SELECT match_id, bowler AS player_name,
         SUM(CASE WHEN extra_type IN ('byes', 'legbyes') THEN runs_total - COALESCE(runs_extras, 0)
                  ELSE runs_total END) AS conceded,
         COUNT_IF(extra_type IS NULL OR extra_type NOT IN ('wides', 'noballs')) AS legal,
         COUNT_IF(dismissal_kind IS NOT NULL AND lower(dismissal_kind) NOT IN
                  ('run out', 'retired hurt', 'retired out', 'obstructing the field', 'timed out')) AS wickets
  FROM {fact} GROUP BY match_id, bowler),
m AS (SELECT match_id, match_type, gender, event_type FROM {matches}),
b AS (
  SELECT player_name, match_type AS format, gender, event_type AS format_type, SUM(runs) AS total_runs,
         SUM(balls) AS balls_faced, SUM(outs) AS dismissals
  FROM bat JOIN m USING (match_id) GROUP BY 1, 2, 3, 4),
w AS (
  SELECT player_name, match_type AS format, gender, event_type AS format_type, SUM(conceded) AS runs_conceded,
         SUM(legal) AS legal_balls, SUM(wickets) AS total_wickets
  FROM bowl JOIN m USING (match_id) GROUP BY 1, 2, 3, 4),
j AS (
  SELECT COALESCE(b.player_name, w.player_name) AS player_name, COALESCE(b.format, w.format) AS format,
         COALESCE(b.gender, w.gender) AS gender, COALESCE(b.format_type, w.format_type) AS format_type,
         COALESCE(b.total_runs, 0) AS runs, COALESCE(b.dismissals, 0) AS outs, COALESCE(b.balls_faced, 0) AS faced,
         COALESCE(w.runs_conceded, 0) AS conceded, COALESCE(w.total_wickets, 0) AS wkts,
         COALESCE(w.legal_balls, 0) AS legal
  FROM b FULL OUTER JOIN w ON b.player_name = w.player_name AND b.format = w.format
   AND b.gender = w.gender AND b.format_type = w.format_type)
SELECT player_name, format, gender, format_type, CAST(runs AS BIGINT) AS total_runs,
       CAST(wkts AS BIGINT) AS total_wickets,
       CASE WHEN outs = 0 THEN 0.0D ELSE CAST(runs AS DOUBLE) / outs END AS batting_average,
       CASE WHEN wkts = 0 THEN 0.0D ELSE CAST(conceded AS DOUBLE) / wkts END AS bowling_average,
       CASE WHEN faced = 0 THEN 0.0D ELSE CAST(100 * runs AS DOUBLE) / faced END AS batting_strike_rate,
       CASE WHEN legal = 0 THEN 0.0D ELSE CAST(6 * conceded AS DOUBLE) / legal END AS bowling_strike_rate
FROM j
"""


def player_statistics_view(spark, fact: str, match_info: str, view_name: str = "player_statistics") -> DataFrame:
    """Publish player statistics as a named view over two relations, given as SQL text, and read it.

    The view is stored as SQL text over the files themselves, so every read
    lists and reads their current contents: nothing needs republishing when
    the tables change.
    """
    body = PLAYER_STATISTICS_VIEW_BODY.format(fact=fact, matches=match_info)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view_name} AS {body}")
    return spark.table(view_name)


def top_players_by_runs(stats: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` player-statistics rows with the most runs (ties broken by the keys)."""
    return top_k(stats, [F.col("total_runs").desc(), *[F.col(c).asc_nulls_last() for c in STAT_KEYS]], k)


TOP_PLAYERS_BY_RUNS_SQL = f"""
SELECT * FROM ({PLAYER_STATISTICS_SQL}) s
ORDER BY total_runs DESC, player_name ASC NULLS LAST, format ASC NULLS LAST, gender ASC NULLS LAST,
         format_type ASC NULLS LAST
LIMIT 20
"""


def event_run_leaders(fact: DataFrame, match_info: DataFrame) -> DataFrame:
    """Each event's top run scorer(s), ties kept, pooling all seasons, genders and formats."""
    part = _per_match(fact, match_info, "batter", [F.sum("runs_batter").alias("runs")], ["event_name"],
                      match_where=F.col("event_name").isNotNull())
    totals = part.groupBy("event_name", "player_name").agg(F.sum("runs").alias("total_runs"))
    return group_leaders(totals, ["event_name"], "total_runs").orderBy("event_name", "player_name")


EVENT_RUN_LEADERS_SQL = """
WITH t AS (
  SELECT m.event_name, d.batter AS player_name, SUM(d.runs_batter) AS total_runs
  FROM match_innings d JOIN match_info m ON d.match_id = m.match_id
  WHERE m.event_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, RANK() OVER (PARTITION BY event_name ORDER BY total_runs DESC NULLS FIRST) AS rk FROM t)
SELECT event_name, player_name, total_runs FROM r WHERE rk = 1 ORDER BY event_name
"""


def event_wicket_leaders(fact: DataFrame, match_info: DataFrame) -> DataFrame:
    """Each event's leading wicket taker(s), bowler's wickets only, ties kept."""
    part = _per_match(fact, match_info, "bowler", [F.count(F.lit(1)).alias("wkts")], ["event_name"],
                      where=is_bowler_wicket(), match_where=F.col("event_name").isNotNull())
    totals = part.groupBy("event_name", "player_name").agg(F.sum("wkts").alias("total_wickets"))
    return group_leaders(totals, ["event_name"], "total_wickets").orderBy("event_name", "player_name")


EVENT_WICKET_LEADERS_SQL = f"""
WITH t AS (
  SELECT m.event_name, d.bowler AS player_name, COUNT(*) AS total_wickets
  FROM match_innings d JOIN match_info m ON d.match_id = m.match_id
  WHERE m.event_name IS NOT NULL AND {_BOWLER_WICKET_SQL} GROUP BY 1, 2),
r AS (SELECT *, RANK() OVER (PARTITION BY event_name ORDER BY total_wickets DESC) AS rk FROM t)
SELECT event_name, player_name, total_wickets FROM r WHERE rk = 1 ORDER BY event_name
"""

def _t20() -> Column:
    return F.upper(F.col("match_type")) == F.lit("T20")


def powerplay_strike_rate(fact: DataFrame, match_info: DataFrame, min_balls: int = 10,
                          k: int = 10) -> DataFrame:
    """Best strike rates in T20 powerplay overs among batters facing at least ``min_balls``."""
    part = _per_match(fact, match_info, "batter", [
        F.sum("runs_batter").alias("runs"), count_where(is_ball_faced()).alias("balls")], [],
        where=F.col("is_powerplay") == 1, match_where=_t20())
    per = (part.groupBy("player_name")
           .agg(F.sum("runs").alias("powerplay_runs"), F.sum("balls").alias("balls_faced"))
           .where(F.col("balls_faced") >= min_balls))
    per = per.withColumn("strike_rate", div0(100 * F.col("powerplay_runs"), F.col("balls_faced")))
    return top_k(per, [F.col("strike_rate").desc(), F.col("player_name").asc_nulls_last()], k)


POWERPLAY_STRIKE_RATE_SQL = """
WITH p AS (
  SELECT d.batter AS player_name, SUM(d.runs_batter) AS powerplay_runs,
         COUNT(*) FILTER (WHERE d.extra_type IS NULL OR d.extra_type <> 'wides') AS balls_faced
  FROM match_innings d JOIN match_info m ON d.match_id = m.match_id
  WHERE upper(m.match_type) = 'T20' AND d.is_powerplay = 1
  GROUP BY 1)
SELECT player_name, powerplay_runs, balls_faced,
       CASE WHEN balls_faced = 0 THEN 0.0 ELSE CAST(100 * powerplay_runs AS DOUBLE) / balls_faced END AS strike_rate
FROM p WHERE balls_faced >= 10
ORDER BY strike_rate DESC, player_name ASC NULLS LAST
LIMIT 10
"""


def death_over_sixes(fact: DataFrame, match_info: DataFrame, first_over: int = 17, last_over: int = 20,
                     k: int = 10) -> DataFrame:
    """Most sixes in overs ``first_over``-``last_over`` of T20 matches."""
    part = _per_match(fact, match_info, "batter", [F.count(F.lit(1)).alias("n")], [],
                      where=F.col("over").between(first_over, last_over) & (F.col("runs_batter") == 6),
                      match_where=_t20())
    per = part.groupBy("player_name").agg(F.sum("n").alias("sixes"))
    return top_k(per, [F.col("sixes").desc(), F.col("player_name").asc_nulls_last()], k)


DEATH_OVER_SIXES_SQL = """
SELECT d.batter AS player_name, COUNT(*) AS sixes
FROM match_innings d JOIN match_info m ON d.match_id = m.match_id
WHERE upper(m.match_type) = 'T20' AND d.over BETWEEN 17 AND 20 AND d.runs_batter = 6
GROUP BY 1 ORDER BY sixes DESC, player_name ASC NULLS LAST LIMIT 10
"""


def batter_innings_scores(fact: DataFrame) -> DataFrame:
    """Each batter's score in each innings, with balls faced, fours, sixes and whether out."""
    return (fact.groupBy("match_id", "inning_id", F.col("batter").alias("player_name"))
            .agg(F.sum("runs_batter").alias("runs"),
                 count_where(is_ball_faced()).alias("balls_faced"),
                 count_where(F.col("runs_batter") == 4).alias("fours"),
                 count_where(F.col("runs_batter") == 6).alias("sixes"),
                 F.max(F.when(F.col("out_player") == F.col("batter"), 1).otherwise(0)).cast("int").alias("out")))


BATTER_INNINGS_SCORES_SQL = """
SELECT match_id, inning_id, batter AS player_name, SUM(runs_batter) AS runs,
       COUNT(*) FILTER (WHERE extra_type IS NULL OR extra_type <> 'wides') AS balls_faced,
       COUNT(*) FILTER (WHERE runs_batter = 4) AS fours,
       COUNT(*) FILTER (WHERE runs_batter = 6) AS sixes,
       CAST(MAX(CASE WHEN out_player = batter THEN 1 ELSE 0 END) AS INTEGER) AS out
FROM match_innings GROUP BY 1, 2, 3
"""


def international_centurions(fact: DataFrame, match_info: DataFrame, threshold: int = 100) -> DataFrame:
    """Innings of ``threshold`` or more per player in international Test, ODI and T20 matches."""
    matches = match_info.where((F.lower("event_type") == "international")
                               & F.upper("match_type").isin("TEST", "ODI", "T20"))
    innings = (fact.join(matches.select("match_id"), "match_id", "left_semi")
               .groupBy("match_id", "inning_id", F.col("batter").alias("player_name"))
               .agg(F.sum("runs_batter").alias("score"))
               .where(F.col("score") >= threshold))
    hundreds = innings.join(matches.select("match_id", "match_type", "gender"), "match_id")
    return (hundreds.groupBy("player_name", "match_type", "gender").agg(F.count(F.lit(1)).alias("centuries"))
            .orderBy(F.col("centuries").desc(), "player_name", "match_type", "gender"))


INTERNATIONAL_CENTURIONS_SQL = """
WITH s AS (
  SELECT m.match_type, m.gender, d.match_id, d.inning_id, d.batter, SUM(d.runs_batter) AS score
  FROM match_innings d JOIN match_info m ON d.match_id = m.match_id
  WHERE lower(m.event_type) = 'international' AND upper(m.match_type) IN ('TEST', 'ODI', 'T20')
  GROUP BY 1, 2, 3, 4, 5)
SELECT batter AS player_name, match_type, gender, COUNT(*) AS centuries
FROM s WHERE score >= 100 GROUP BY 1, 2, 3 ORDER BY centuries DESC
"""

def _womens_odi() -> Column:
    return (F.upper(F.col("match_type")) == "ODI") & F.lower(F.col("gender")).isin("female", "women")


def womens_odi_top_scorers(fact: DataFrame, match_info: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` leading run scorers in women's ODI matches."""
    part = _per_match(fact, match_info, "batter", [F.sum("runs_batter").alias("runs")], [],
                      match_where=_womens_odi())
    per = part.groupBy("player_name").agg(F.sum("runs").alias("total_runs"))
    return top_k(per, [F.col("total_runs").desc_nulls_last(), F.col("player_name").asc_nulls_last()], k)


WOMENS_ODI_TOP_SCORERS_SQL = """
SELECT d.batter AS player_name, SUM(d.runs_batter) AS total_runs
FROM match_innings d JOIN match_info m ON d.match_id = m.match_id
WHERE upper(m.match_type) = 'ODI' AND lower(m.gender) IN ('female', 'women')
GROUP BY 1 ORDER BY total_runs DESC NULLS LAST, player_name ASC NULLS LAST LIMIT 5
"""


def womens_odi_top_wicket_takers(fact: DataFrame, match_info: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` leading wicket takers in women's ODI matches (bowler's wickets only)."""
    part = _per_match(fact, match_info, "bowler", [F.count(F.lit(1)).alias("n")], [],
                      where=is_bowler_wicket(), match_where=_womens_odi())
    per = part.groupBy("player_name").agg(F.sum("n").alias("total_wickets"))
    return top_k(per, [F.col("total_wickets").desc(), F.col("player_name").asc_nulls_last()], k)


WOMENS_ODI_TOP_WICKET_TAKERS_SQL = f"""
SELECT d.bowler AS player_name, COUNT(*) AS total_wickets
FROM match_innings d JOIN match_info m ON d.match_id = m.match_id
WHERE upper(m.match_type) = 'ODI' AND lower(m.gender) IN ('female', 'women') AND {_BOWLER_WICKET_SQL}
GROUP BY 1 ORDER BY total_wickets DESC, player_name ASC NULLS LAST LIMIT 5
"""


def innings_scorecard(fact: DataFrame) -> DataFrame:
    """One line per innings: batting team, runs, wickets, legal balls, extras and deliveries.

    Totals are first combined per (innings, batting team) with hash
    aggregation; the smallest team name is then taken over those few rows,
    so no sort over all deliveries is needed.
    """
    per_team = (fact.groupBy("match_id", "inning_id", "batting_team")
                .agg(F.sum("runs_total").alias("r"),
                     count_where(F.col("dismissal_kind").isNotNull()).alias("w"),
                     count_where(is_legal_ball()).alias("b"),
                     F.sum("runs_extras").alias("x"),
                     F.count(F.lit(1)).alias("n")))
    return (per_team.groupBy("match_id", "inning_id")
            .agg(F.min("batting_team").alias("batting_team"), F.sum("r").alias("runs"),
                 F.sum("w").alias("wickets"), F.sum("b").alias("legal_balls"), F.sum("x").alias("extras"),
                 F.sum("n").alias("deliveries")))


INNINGS_SCORECARD_SQL = """
SELECT match_id, inning_id, MIN(batting_team) AS batting_team, SUM(runs_total) AS runs,
       COUNT(dismissal_kind) AS wickets,
       COUNT(*) FILTER (WHERE extra_type IS NULL OR extra_type NOT IN ('wides', 'noballs')) AS legal_balls,
       SUM(runs_extras) AS extras, COUNT(*) AS deliveries
FROM match_innings GROUP BY 1, 2
"""


def phase_of_play_rates(fact: DataFrame, match_info: DataFrame) -> DataFrame:
    """T20 run rate and wickets in powerplay, middle and death overs, by gender."""
    phase = (F.when(F.col("is_powerplay") == 1, F.lit("powerplay"))
             .when(F.col("over").between(17, 20), F.lit("death"))
             .otherwise(F.lit("middle")))
    partial = (fact.groupBy("match_id", phase.alias("phase"))
               .agg(F.sum("runs_total").alias("r"), count_where(is_legal_ball()).alias("b"),
                    count_where(F.col("dismissal_kind").isNotNull()).alias("w")))
    joined = partial.join(match_info.where(_t20()).select("match_id", "gender"), "match_id")
    out = (joined.groupBy("gender", "phase")
           .agg(F.sum("r").alias("runs"), F.sum("b").alias("legal_balls"), F.sum("w").alias("wickets")))
    return out.withColumn("run_rate", div0(6 * F.col("runs"), F.col("legal_balls")))


PHASE_OF_PLAY_RATES_SQL = """
WITH d AS (
  SELECT m.gender,
         CASE WHEN d.is_powerplay = 1 THEN 'powerplay'
              WHEN d.over BETWEEN 17 AND 20 THEN 'death' ELSE 'middle' END AS phase, d.*
  FROM match_innings d JOIN match_info m ON d.match_id = m.match_id
  WHERE upper(m.match_type) = 'T20')
SELECT gender, phase, SUM(runs_total) AS runs,
       COUNT(*) FILTER (WHERE extra_type IS NULL OR extra_type NOT IN ('wides', 'noballs')) AS legal_balls,
       COUNT(dismissal_kind) AS wickets,
       CASE WHEN COUNT(*) FILTER (WHERE extra_type IS NULL OR extra_type NOT IN ('wides', 'noballs')) = 0
            THEN 0.0
            ELSE 6.0 * SUM(runs_total) /
                 COUNT(*) FILTER (WHERE extra_type IS NULL OR extra_type NOT IN ('wides', 'noballs')) END
         AS run_rate
FROM d GROUP BY 1, 2
"""


def team_win_record(match_info: DataFrame, teams: DataFrame) -> DataFrame:
    """Matches played, won, lost and without a winner per team and format."""
    sides = match_info.select("match_id", "match_type", "match_winner_id",
                              F.array_distinct(F.array("team1_id", "team2_id")).alias("sides"))
    per_team = sides.select("match_type", "match_winner_id", F.explode("sides").alias("team_id"))
    winner = F.col("match_winner_id")
    rec = (per_team.groupBy("team_id", "match_type")
           .agg(F.count(F.lit(1)).alias("played"),
                count_where(winner == F.col("team_id")).alias("won"),
                count_where(winner.isNotNull() & (winner != F.col("team_id"))).alias("lost"),
                count_where(winner.isNull()).alias("no_winner")))
    names = teams.select("team_id", "team_name")
    return rec.join(names, "team_id", "left").select(
        "team_id", "team_name", "match_type", "played", "won", "lost", "no_winner")


TEAM_WIN_RECORD_SQL = """
WITH s AS (
  SELECT match_type, match_winner_id, team1_id AS team_id FROM match_info
  UNION ALL
  SELECT match_type, match_winner_id, team2_id FROM match_info WHERE team2_id IS DISTINCT FROM team1_id)
SELECT s.team_id, t.team_name, s.match_type, COUNT(*) AS played,
       COUNT(*) FILTER (WHERE match_winner_id = s.team_id) AS won,
       COUNT(*) FILTER (WHERE match_winner_id IS NOT NULL AND match_winner_id <> s.team_id) AS lost,
       COUNT(*) FILTER (WHERE match_winner_id IS NULL) AS no_winner
FROM s LEFT JOIN teams t ON s.team_id = t.team_id
GROUP BY 1, 2, 3
"""


def toss_outcome_profile(match_info: DataFrame) -> DataFrame:
    """How often the toss winner wins, by toss decision and format."""
    out = (match_info.groupBy("match_type", "toss_decision")
           .agg(F.count(F.lit(1)).alias("matches"),
                count_where(F.col("match_winner_id").isNotNull()).alias("decided"),
                count_where(F.col("match_winner_id") == F.col("toss_winner_id")).alias("toss_winner_won")))
    return out.withColumn("win_share", div0(F.col("toss_winner_won"), F.col("decided")))


TOSS_OUTCOME_PROFILE_SQL = """
SELECT match_type, toss_decision, COUNT(*) AS matches, COUNT(match_winner_id) AS decided,
       COUNT(*) FILTER (WHERE match_winner_id = toss_winner_id) AS toss_winner_won,
       CASE WHEN COUNT(match_winner_id) = 0 THEN 0.0
            ELSE COUNT(*) FILTER (WHERE match_winner_id = toss_winner_id) * 1.0 / COUNT(match_winner_id) END
         AS win_share
FROM match_info GROUP BY 1, 2
"""


def player_team_history(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Each player's teams with names and types, and how many distinct teams they played for."""
    bridge = players.select("player_id", "player_name", F.explode("teams").alias("team_id")).distinct()
    joined = bridge.join(teams.select("team_id", "team_name", "team_type"), "team_id")
    # Rows are distinct per (player, team) here, and a player's window is only its own teams.
    n_teams = F.count(F.lit(1)).over(Window.partitionBy("player_id"))
    return joined.select("player_id", "player_name", "team_id", "team_name", "team_type",
                         n_teams.alias("n_teams"))


PLAYER_TEAM_HISTORY_SQL = """
WITH b AS (SELECT DISTINCT player_id, player_name, unnest(teams) AS team_id FROM players),
j AS (SELECT b.player_id, b.player_name, b.team_id, t.team_name, t.team_type
      FROM b JOIN teams t ON b.team_id = t.team_id)
SELECT j.*, COUNT(*) OVER (PARTITION BY player_id) AS n_teams FROM j
"""


def bowler_innings_figures(fact: DataFrame, balls_per_over: int = 6) -> DataFrame:
    """Each bowler's figures in each innings: legal balls, runs conceded, wickets, maidens, economy.

    A maiden is an over of at least ``balls_per_over`` legal balls from one
    bowler that concedes no run.  Overs are aggregated first, then innings, so
    both steps combine map-side.
    """
    per_over = (fact.groupBy("match_id", "inning_id", "over", F.col("bowler").alias("player_name"))
                .agg(count_where(is_legal_ball()).alias("legal"),
                     F.sum(runs_conceded()).alias("conceded"),
                     count_where(is_bowler_wicket()).alias("wkts")))
    maiden = (F.col("legal") >= balls_per_over) & (F.coalesce(F.col("conceded"), F.lit(0)) == 0)
    out = (per_over.groupBy("match_id", "inning_id", "player_name")
           .agg(F.sum("legal").alias("legal_balls"), F.sum("conceded").alias("runs_conceded"),
                F.sum("wkts").alias("wickets"), count_where(maiden).alias("maidens")))
    return out.withColumn("economy", div0(6 * F.coalesce(F.col("runs_conceded"), F.lit(0)), F.col("legal_balls")))


BOWLER_INNINGS_FIGURES_SQL = f"""
WITH o AS (
  SELECT match_id, inning_id, "over", bowler AS player_name,
         COUNT(*) FILTER (WHERE extra_type IS NULL OR extra_type NOT IN ('wides', 'noballs')) AS legal,
         SUM(CASE WHEN extra_type IN ('byes', 'legbyes') THEN runs_total - COALESCE(runs_extras, 0)
                  ELSE runs_total END) AS conceded,
         COUNT(*) FILTER (WHERE {_BOWLER_WICKET_SQL.replace("d.", "")}) AS wkts
  FROM match_innings GROUP BY ALL)
SELECT match_id, inning_id, player_name, SUM(legal) AS legal_balls, SUM(conceded) AS runs_conceded,
       SUM(wkts) AS wickets, COUNT(*) FILTER (WHERE legal >= 6 AND COALESCE(conceded, 0) = 0) AS maidens,
       CASE WHEN SUM(legal) = 0 THEN 0.0
            ELSE CAST(6 * COALESCE(SUM(conceded), 0) AS DOUBLE) / SUM(legal) END AS economy
FROM o GROUP BY ALL
"""


def partnership_runs(fact: DataFrame) -> DataFrame:
    """Runs and legal balls per batting pair at the crease in each innings.

    The pair is unordered (the two names in binary order), so it does not
    matter who faces.  A delivery without both names belongs to no pair.
    """
    first = F.least("batter", "non_striker")
    second = F.greatest("batter", "non_striker")
    paired = fact.where(F.col("batter").isNotNull() & F.col("non_striker").isNotNull())
    return (paired.groupBy("match_id", "inning_id", first.alias("batter_1"), second.alias("batter_2"))
            .agg(F.sum("runs_total").alias("runs"), count_where(is_legal_ball()).alias("legal_balls"),
                 F.count(F.lit(1)).alias("deliveries")))


PARTNERSHIP_RUNS_SQL = """
SELECT match_id, inning_id, least(batter, non_striker) AS batter_1, greatest(batter, non_striker) AS batter_2,
       SUM(runs_total) AS runs,
       COUNT(*) FILTER (WHERE extra_type IS NULL OR extra_type NOT IN ('wides', 'noballs')) AS legal_balls,
       COUNT(*) AS deliveries
FROM match_innings WHERE batter IS NOT NULL AND non_striker IS NOT NULL
GROUP BY ALL
"""
