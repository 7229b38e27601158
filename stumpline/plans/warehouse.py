"""Warehouse loads: teams, players, matches and deliveries.

Two ways to load exist:

* **Full rebuild** (``load_*_full`` and :func:`build_warehouse_batch`):
  every table is rebuilt from the staging tables and replaces the old one.
* **Incremental** (``load_*_incremental``, :func:`merge_players` and
  :func:`warehouse_incremental_load`): one batch of newly ingested documents
  is added to the existing warehouse.  Known players
  gain teams, everything else is appended.

Readers see a load once it has finished (:mod:`stumpline.sources.commits`).  One
that breaks off leaves nothing behind, and its replay starts from whatever other
loads have brought in since.

Names are resolved to ids by exact, case-sensitive equality.  A name held by
two ids resolves to both (one output row per combination), which
:func:`stumpline.plans.quality.ambiguous_team_names` reports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from stumpline import schemas
from stumpline.operators.keys import assign_surrogate_keys, max_id
from stumpline.operators.lookups import small_lookup
from stumpline.plans import analytics, staging
from stumpline.session import shared_root
from stumpline.sources import documents, tables
from stumpline.sources.commits import Load, TableLog, Version

WAREHOUSE_TABLES = ("teams", "players", "match_info", "match_innings")


def _team_lookup(teams: DataFrame) -> DataFrame:
    # No hint: the planner broadcasts the team dimension when its file statistics
    # (or AQE's runtime statistics) put it under the broadcast threshold, and
    # falls back to a sort-merge join otherwise.
    return teams.select("team_id", "team_name")


# ---------------------------------------------------------------- full loads

def load_teams_full(stg_teams: DataFrame, start_after: int = 0) -> DataFrame:
    """Every staged (team_name, team_type) gets its own team id."""
    return schemas.conform(assign_surrogate_keys(stg_teams.select("team_name", "team_type"), "team_id",
                                                 start_after), schemas.TEAMS)


def resolve_player_teams(stg_players: DataFrame, teams: DataFrame) -> DataFrame:
    """Per staged player name, the sorted distinct ids of the teams it played for.

    A team name with two ids contributes both; names whose teams are all
    unknown are dropped.
    """
    resolved = stg_players.join(_team_lookup(teams), "team_name")
    return (resolved.groupBy("player_name")
            .agg(F.array_sort(F.collect_set("team_id")).alias("teams")))


def load_players_full(stg_players: DataFrame, teams: DataFrame, start_after: int = 0) -> DataFrame:
    """One row per player name with the distinct ids of every team it appeared for."""
    return schemas.conform(assign_surrogate_keys(resolve_player_teams(stg_players, teams), "player_id",
                                                 start_after), schemas.PLAYERS)


class AmbiguousTeamNames(ValueError):
    """Raised when team names that resolve to several ids would multiply matches."""


def check_unambiguous(teams: DataFrame, sample: int = 20) -> None:
    """Fail, naming up to ``sample`` of them, if any team name is held by two or more ids."""
    names = (teams.groupBy("team_name").agg(F.count_distinct("team_id").alias("n"))
             .where(F.col("n") > 1).select("team_name").limit(sample).collect())
    if names:
        raise AmbiguousTeamNames("team names with several ids: " + ", ".join(r.team_name for r in names))


def resolve_match_names(stg_match_info: DataFrame, teams: DataFrame, players: DataFrame,
                        on_ambiguous: str = "fanout") -> DataFrame:
    """Staged matches with team and player names replaced by ids.

    Both teams and the toss winner are required (a match missing one is
    dropped); the winner and the player of the match are optional.  A name
    held by several team ids gives one row per combination
    (``on_ambiguous="fanout"``, the warehouse's historical behaviour) or
    stops the load (``"fail"``).
    """
    if on_ambiguous == "fail":
        check_unambiguous(teams)
    elif on_ambiguous != "fanout":
        raise ValueError(f"on_ambiguous must be 'fanout' or 'fail', not {on_ambiguous!r}")
    t = _team_lookup(teams)
    p = players.select(F.col("player_id").alias("pom_id"), F.col("player_name").alias("pom"))
    m = stg_match_info
    for role in ("team1", "team2", "toss_winner"):
        m = m.join(t.select(F.col("team_id").alias(f"{role}_id"), F.col("team_name").alias(role)), role, "inner")
    m = m.join(t.select(F.col("team_id").alias("match_winner_id"), F.col("team_name").alias("match_winner")),
               "match_winner", "left")
    m = m.join(p, "pom", "left")
    return m.drop("team1", "team2", "toss_winner", "match_winner", "pom")


def load_matches_full(stg_match_info: DataFrame, teams: DataFrame, players: DataFrame,
                      start_after: int = 0, on_ambiguous: str = "fanout") -> DataFrame:
    """The match dimension: resolved staged matches, each with a new match id."""
    resolved = resolve_match_names(stg_match_info, teams, players, on_ambiguous)
    return schemas.conform(assign_surrogate_keys(resolved, "match_id", start_after), schemas.MATCH_INFO)


def resolve_deliveries(stg_innings: DataFrame, match_info: DataFrame, teams: DataFrame) -> DataFrame:
    """Staged deliveries with file name swapped for match id and batting team for its id (as text).

    The map from file names to match ids and the teams are broadcast while they
    are small, so that deliveries are not shuffled to find theirs.
    """
    matches = small_lookup(match_info.select("match_id", "filename"))
    t = small_lookup(_team_lookup(teams).select(F.col("team_id").alias("batting_team_id"),
                                                F.col("team_name").alias("batting_team")))
    joined = stg_innings.join(matches, "filename").join(t, "batting_team")
    return schemas.conform(joined.withColumn("batting_team", F.col("batting_team_id").cast("string")),
                           schemas.MATCH_INNINGS)


def load_deliveries_full(stg_innings: DataFrame, match_info: DataFrame, teams: DataFrame) -> DataFrame:
    """The delivery fact; deliveries of a match or batting team that did not resolve are dropped."""
    return resolve_deliveries(stg_innings, match_info, teams)


# ------------------------------------------------------------------- storage

@dataclass
class Warehouse:
    """The four warehouse tables under ``root``, as finished loads have left them.

    ``base`` optionally names a folder of tables that form the starting state;
    loads add to them under ``root`` without copying or changing them.
    """

    spark: SparkSession
    root: str
    base: str | None = None

    @property
    def log(self) -> TableLog:
        return TableLog(self.spark, self.root, self._start)

    def _start(self) -> Version:
        if self.base is None:
            return Version()
        paths = {name: tables.table_parts(self.spark, self.base, name) for name in WAREHOUSE_TABLES}
        return Version(parts={name: {p: self.spark.read.parquet(p).count() for p in parts} for name, parts in paths.items()})

    def read(self, name: str) -> DataFrame:
        """The current rows of a table."""
        return self.log.read(name, schemas.WAREHOUSE[name])

    def counts(self) -> dict[str, int]:
        """The tables' numbers of rows, as the loads have noted them."""
        now = self.log.latest()
        return {name: now.rows(name) for name in WAREHOUSE_TABLES}

    def player_statistics(self) -> DataFrame:
        """Player statistics, from the sums that loads keep by match where they cover all deliveries."""
        now = self.log.latest()
        matches = self.log.read("match_info", schemas.MATCH_INFO, now)
        if not set(schemas.PLAYER_SUMS) <= now.parts.keys():
            return analytics.player_statistics(self.log.read("match_innings", schemas.MATCH_INNINGS, now), matches)
        return analytics.statistics_of_sums(*[self.log.read(name, schema, now) for name, schema in schemas.PLAYER_SUMS.items()], matches)


def _read(load: Load, name: str) -> DataFrame:
    return load.read(name, schemas.WAREHOUSE[name])


def _add(load: Load, name: str, df: DataFrame) -> int:
    return load.add(name, schemas.conform(df, schemas.WAREHOUSE[name]))


def add_deliveries(load: Load, df: DataFrame) -> int:
    """Add deliveries, and their sums by match and player unless the fact holds rows that have none."""
    kept = not load.parts.get("match_innings") or set(schemas.PLAYER_SUMS) <= load.parts.keys()
    rows = _add(load, "match_innings", df)
    if kept:
        new = load.added("match_innings", schemas.MATCH_INNINGS)
        for name, sums in (("batting_sums", analytics.batting_sums), ("bowling_sums", analytics.bowling_sums)):
            load.parts.setdefault(name, {})
            load.add(name, schemas.conform(sums(new), schemas.PLAYER_SUMS[name]))
    return rows


def highest_id(load: Load, column: str, *names: str) -> int:
    """The highest id given out so far; looked up in the tables ``names`` before the first load only."""
    if column not in load.highest:
        load.highest[column] = max(max_id(_read(load, name), column) for name in names)
    return load.highest[column]


# --------------------------------------------------------------- batch build

def build_warehouse_batch(landed: DataFrame, powerplay_defaults: DataFrame, root: str,
                          rules: str = staging.BATCH, on_ambiguous: str = "fanout") -> dict:
    """The batch pipeline end to end: raw, staging, then the four tables.

    Raw documents are appended (each file name once), staging is rebuilt from
    the whole raw table (batch rules unless ``rules`` says otherwise), and teams, players, matches and
    deliveries replace the warehouse in that order, for readers all at once.  Running it again on the
    same input gives the same tables (ids may differ).  Returns the row count
    of every table in load order.
    """
    spark = landed.sparkSession
    root = root.rstrip("/")
    raw_path, stg_root = f"{root}/raw", f"{root}/staging"
    documents.bulk_load_raw(landed, raw_path)
    steps = staging.refresh_staging(documents.read_raw(spark, raw_path), powerplay_defaults, stg_root, rules)
    stg = staging.read_staging(spark, stg_root)

    def work(load: Load) -> dict[str, int]:
        for name in [*WAREHOUSE_TABLES, *schemas.PLAYER_SUMS]:
            load.parts.pop(name, None)
        counts = {"teams": _add(load, "teams", load_teams_full(stg["stg_teams"]))}
        teams = _read(load, "teams")
        counts["players"] = _add(load, "players", load_players_full(stg["stg_players"], teams))
        counts["match_info"] = _add(load, "match_info", load_matches_full(
            stg["stg_match_info"], teams, _read(load, "players"), on_ambiguous=on_ambiguous))
        counts["match_innings"] = add_deliveries(load, load_deliveries_full(
            stg["stg_match_innings"], _read(load, "match_info"), teams))
        load.highest.update(team_id=counts["teams"], player_id=counts["players"], match_id=counts["match_info"])
        return counts

    return {"raw_data": steps["stg_raw_data"], **steps, **Warehouse(spark, f"{root}/dw").log.run(work)}


# ---------------------------------------------------------- incremental loads

def load_teams_incremental(stg_teams: DataFrame, teams: DataFrame, start_after: int | None = None) -> DataFrame:
    """New teams: staged (name, type) pairs whose name is not yet a team, with new ids.

    Known names keep their row and type; NULL names are never appended.
    """
    fresh = (stg_teams.where(F.col("team_name").isNotNull()).select("team_name", "team_type").distinct()
             .join(teams.select("team_name"), "team_name", "left_anti"))
    start_after = max_id(teams, "team_id") if start_after is None else start_after
    return schemas.conform(assign_surrogate_keys(fresh, "team_id", start_after), schemas.TEAMS)


def merge_players(stg_players: DataFrame, teams: DataFrame, players: DataFrame,
                  start_after: int | None = None) -> DataFrame:
    """The whole players table after upserting one batch of staged (player, team) pairs.

    A known player keeps its id and gains the batch's team ids (a NULL team
    list stays NULL); a new name gets a new id; players absent from the batch
    are unchanged.  Team lists come back sorted and distinct.  Staged rows
    with a NULL player name are not players and are ignored.
    """
    batch = resolve_player_teams(stg_players.where(F.col("player_name").isNotNull()), teams) \
        .withColumnRenamed("teams", "new_teams")
    current = players.select("player_id", "player_name", "teams")
    merged = current.join(batch, "player_name", "full")
    known = merged.where(F.col("player_id").isNotNull()).select(
        "player_id", "player_name",
        F.when(F.col("new_teams").isNull(), F.array_sort(F.array_distinct("teams")))
         .otherwise(F.array_sort(F.array_union("teams", "new_teams"))).alias("teams"))
    new = merged.where(F.col("player_id").isNull()).select("player_name", F.col("new_teams").alias("teams"))
    new = assign_surrogate_keys(new, "player_id", max_id(players, "player_id") if start_after is None else start_after)
    return schemas.conform(known.unionByName(new), schemas.PLAYERS)


def new_player_keys(stg_players: DataFrame, players: DataFrame) -> DataFrame:
    """Fresh unique ids for staged player names not yet in the player dimension."""
    fresh = (stg_players.where(F.col("player_name").isNotNull()).select("player_name").distinct()
             .join(players.select("player_name"), "player_name", "left_anti"))
    return assign_surrogate_keys(fresh, "player_id", max_id(players, "player_id")) \
        .select("player_name", "player_id")


def load_matches_incremental(stg_match_info: DataFrame, teams: DataFrame, players: DataFrame,
                             match_info: DataFrame, start_after: int | None = None) -> DataFrame:
    """Staged matches whose file name is not yet loaded, resolved, with new match ids.

    The match dimension is first narrowed to the batch's own file names
    (broadcast when they are checked to be small), so it is scanned but not
    shuffled for the guard.
    """
    batch_files = small_lookup(stg_match_info.select("filename").distinct())
    loaded = match_info.select("filename").join(batch_files, "filename", "left_semi").distinct()
    fresh = stg_match_info.join(loaded, "filename", "left_anti")
    resolved = resolve_match_names(fresh, teams, players)
    start_after = max_id(match_info, "match_id") if start_after is None else start_after
    return schemas.conform(assign_surrogate_keys(resolved, "match_id", start_after), schemas.MATCH_INFO)


def load_deliveries_incremental(stg_innings: DataFrame, match_info: DataFrame, teams: DataFrame,
                                match_innings: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Staged deliveries of matches that have no delivery rows yet.

    Only the match ids of the batch's files are looked up in the fact, and
    only between the smallest and the largest of them.  New matches have ids
    above all earlier ones, so for a batch of new files the scan skips what
    earlier loads wrote.  Matches that have deliveries are ruled out before any
    delivery is resolved.  ``files`` names the batch's files where deliveries are
    not stored yet, so that they are flattened from their documents only once.
    """
    shared_root(stg_innings.sparkSession)
    batch_files = small_lookup((stg_innings if files is None else files).select("filename").distinct())
    matches = match_info.select("match_id", "filename").join(batch_files, "filename", "left_semi").checkpoint()
    first, last = matches.agg(F.min("match_id"), F.max("match_id")).first()
    loaded = (match_innings.select("match_id").where(F.col("match_id").between(F.lit(first), F.lit(last)))
              .join(small_lookup(matches.select("match_id")), "match_id", "left_semi").distinct())
    fresh = matches.join(loaded, "match_id", "left_anti").checkpoint()
    return resolve_deliveries(stg_innings, fresh, teams).select(*schemas.MATCH_INNINGS.fieldNames())


def load_dimensions(load: Load, staged: dict[str, DataFrame]) -> dict[str, int]:
    """Add a staged batch's new teams, and its players with their teams; the numbers of new rows."""
    added, first = {}, highest_id(load, "team_id", "teams")
    added["teams"] = _add(load, "teams", load_teams_incremental(staged["stg_teams"], _read(load, "teams"), first))
    load.highest["team_id"] = first + added["teams"]

    first, players, before = highest_id(load, "player_id", "players"), _read(load, "players"), load.rows("players")
    merged = merge_players(staged["stg_players"], _read(load, "teams"), players, first)
    load.drop("players")
    # Every known player is kept by the merge, so the table grows by the new names only.
    added["players"] = _add(load, "players", merged) - before
    load.highest["player_id"] = first + added["players"]
    return added


def apply_batch(load: Load, staged: dict[str, DataFrame]) -> dict[str, dict[str, int]]:
    """Load one staged batch: teams, players, matches, then deliveries.

    Returns, per table, the rows after the load and the rows added.
    """
    added = load_dimensions(load, staged)
    first = highest_id(load, "match_id", "match_info", "match_innings")
    added["match_info"] = _add(load, "match_info", load_matches_incremental(
        staged["stg_match_info"], _read(load, "teams"), _read(load, "players"), _read(load, "match_info"), first))
    load.highest["match_id"] = first + added["match_info"]
    added["match_innings"] = add_deliveries(load, load_deliveries_incremental(
        staged["stg_match_innings"], _read(load, "match_info"), _read(load, "teams"), _read(load, "match_innings")))
    return {name: {"row_count": load.rows(name), "added_rows": added[name]} for name in WAREHOUSE_TABLES}


def warehouse_incremental_load(wh: Warehouse, raw_batch: DataFrame, powerplay_defaults: DataFrame,
                               staging_root: str, batch: tuple[str, int] | None = None) -> dict[str, dict[str, int]] | None:
    """Stage one batch of new raw documents under incremental rules and load it into ``wh``.

    A stream's ``batch`` (its name and number) is loaded once; None comes back when it was.
    """
    staging.refresh_staging(raw_batch, powerplay_defaults, staging_root, staging.INCREMENTAL)
    staged = staging.read_staging(wh.spark, staging_root)
    return wh.log.run(lambda load: apply_batch(load, staged), batch)


def player_team_bridge(players: DataFrame) -> DataFrame:
    """One row per element of each player's team list (no row for a NULL or empty list)."""
    return players.select("player_id", "player_name", F.explode("teams").alias("team_id"))
