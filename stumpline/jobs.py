"""Runnable jobs over a folder of stored tables.

Each function takes a session and the folder holding the tables
(``match_docs.parquet``, ``powerplay_defaults.parquet``, ``teams.parquet``,
``players.parquet``, ``match_info.parquet``, ``match_innings.parquet``) and
returns its result as a DataFrame.  Jobs that write (loads, refreshes,
streams) work in a fresh folder under the session's shared checkpoint folder
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stumpline import schemas
from stumpline.plans import analytics, corrections, matches, quality, staging, warehouse
from stumpline.session import scratch_folder, shared_root
from stumpline.sources import catalog, documents, landing, tables
from stumpline.streaming import ingest


def _fact(spark, folder):
    return tables.read_table(spark, folder, "match_innings")


def _matches(spark, folder):
    return tables.read_table(spark, folder, "match_info")


def _defaults(spark, folder):
    return schemas.conform(tables.read_table(spark, folder, "powerplay_defaults"), schemas.POWERPLAY_DEFAULTS)


def _raw_docs(spark, folder, json_names_only=False):
    return documents.documents_of(tables.read_landed(spark, folder), json_names_only)


def _ingest_all(spark, folder, root):
    """Stream the landed records, be they one file or a folder of parts, into the raw table under ``root``."""
    ingest.run_raw_ingest(spark, tables.exported_path(folder, "match_docs"), f"{root}/raw", f"{root}/ingest_checkpoint")


# ------------------------------------------------------------- statistics

def batting_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, balls faced and dismissals per batter, format, gender and format type."""
    return analytics.batting_summary(_fact(spark, folder), _matches(spark, folder))


def bowling_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Runs conceded, legal balls and bowler's wickets per bowler and format."""
    return analytics.bowling_summary(_fact(spark, folder), _matches(spark, folder))


def player_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Batting and bowling records with averages and strike rates."""
    return analytics.player_statistics(_fact(spark, folder), _matches(spark, folder))


def player_statistics_view(spark: SparkSession, folder: str) -> DataFrame:
    """Player statistics published as the view ``player_statistics``, read once."""
    return analytics.player_statistics_view(spark, *[tables.relation_sql(spark, folder, name) for name in ("match_innings", "match_info")])


def top_players_by_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty player-statistics rows with the most runs."""
    return analytics.top_players_by_runs(player_statistics(spark, folder), 20)


def event_run_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's top run scorer(s), ties kept."""
    return analytics.event_run_leaders(_fact(spark, folder), _matches(spark, folder))


def event_wicket_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's leading wicket taker(s), ties kept."""
    return analytics.event_wicket_leaders(_fact(spark, folder), _matches(spark, folder))


def powerplay_strike_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best T20 powerplay strike rates (at least ten balls faced)."""
    return analytics.powerplay_strike_rate(_fact(spark, folder), _matches(spark, folder))


def death_over_sixes(spark: SparkSession, folder: str) -> DataFrame:
    """Ten batters with most sixes in T20 overs 17-20."""
    return analytics.death_over_sixes(_fact(spark, folder), _matches(spark, folder))


def international_centurions(spark: SparkSession, folder: str) -> DataFrame:
    """Hundreds per player in international Test, ODI and T20 matches."""
    return analytics.international_centurions(_fact(spark, folder), _matches(spark, folder))


def womens_odi_top_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """Five leading run scorers in women's ODIs."""
    return analytics.womens_odi_top_scorers(_fact(spark, folder), _matches(spark, folder))


def womens_odi_top_wicket_takers(spark: SparkSession, folder: str) -> DataFrame:
    """Five leading wicket takers in women's ODIs."""
    return analytics.womens_odi_top_wicket_takers(_fact(spark, folder), _matches(spark, folder))


def innings_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One scorecard line per innings."""
    return analytics.innings_scorecard(_fact(spark, folder))


def batter_innings_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each batter's score in each innings."""
    return analytics.batter_innings_scores(_fact(spark, folder))


def bowler_innings_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Each bowler's figures in each innings."""
    return analytics.bowler_innings_figures(_fact(spark, folder))


def partnership_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per batting pair in each innings."""
    return analytics.partnership_runs(_fact(spark, folder))


def team_win_record(spark: SparkSession, folder: str) -> DataFrame:
    """Played, won, lost and no-winner counts per team and format."""
    return analytics.team_win_record(_matches(spark, folder), tables.read_table(spark, folder, "teams"))


def phase_of_play_rates(spark: SparkSession, folder: str) -> DataFrame:
    """T20 run rates and wickets by phase of play and gender."""
    return analytics.phase_of_play_rates(_fact(spark, folder), _matches(spark, folder))


def toss_outcome_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How often the toss winner wins, by decision and format."""
    return analytics.toss_outcome_profile(_matches(spark, folder))


def player_team_history(spark: SparkSession, folder: str) -> DataFrame:
    """Players' teams resolved to names and types."""
    return analytics.player_team_history(tables.read_table(spark, folder, "players"),
                                         tables.read_table(spark, folder, "teams"))


def player_team_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """One row per player and team id."""
    return warehouse.player_team_bridge(tables.read_table(spark, folder, "players"))


def match_results(spark: SparkSession, folder: str) -> DataFrame:
    """Each match with both sides' names, runs and wickets, the winner and the player of the match."""
    return matches.match_results(_matches(spark, folder), tables.read_table(spark, folder, "teams"),
                                 tables.read_table(spark, folder, "players"), _fact(spark, folder))


def partnership_by_wicket(spark: SparkSession, folder: str) -> DataFrame:
    """Runs added for each wicket of each innings, with the batters involved."""
    return matches.partnership_by_wicket(_fact(spark, folder))


def event_player_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Every event's full run and wicket tables, with ranks."""
    return matches.event_player_rankings(_fact(spark, folder), _matches(spark, folder))


def venue_scoring_profile(spark: SparkSession, folder: str) -> DataFrame:
    """First-innings totals and successful chases by venue and format."""
    return matches.venue_scoring_profile(_fact(spark, folder), _matches(spark, folder))


def batter_bowler_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Every batter's record against every bowler, by format."""
    return matches.batter_bowler_matchups(_fact(spark, folder), _matches(spark, folder))


def career_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Each batter's record after every match."""
    return matches.career_progression(_fact(spark, folder), _matches(spark, folder))


# ---------------------------------------------------------------- quality

def warehouse_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows break each rule that the warehouse should keep."""
    return quality.warehouse_quality_report(*[tables.read_table(spark, folder, n) for n in warehouse.WAREHOUSE_TABLES])


def repair_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """One match for each file, deliveries without repeats, and those of unknown matches set aside; the deliveries."""
    return corrections.repair_warehouse(_matches(spark, folder), _fact(spark, folder), scratch_folder(spark, "repaired"))


def publish_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the warehouse and its player statistics under lasting names; what another session finds there."""
    catalog.publish_warehouse(_existing(spark, folder), scratch_folder(spark, "published"))
    return catalog.published_objects(spark.newSession())


def warehouse_census(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the four warehouse tables."""
    t = {n: tables.read_table(spark, folder, n) for n in warehouse.WAREHOUSE_TABLES}
    return quality.warehouse_census(t["teams"], t["players"], t["match_info"], t["match_innings"])


def extras_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries and extra runs per extra type."""
    return quality.extras_profile(_fact(spark, folder))


def dismissal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Dismissals per kind."""
    return quality.dismissal_profile(_fact(spark, folder))


def powerplay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries inside and outside the powerplay."""
    return quality.powerplay_profile(_fact(spark, folder))


def ambiguous_team_names(spark: SparkSession, folder: str) -> DataFrame:
    """Team names held by several team ids."""
    return quality.ambiguous_team_names(tables.read_table(spark, folder, "teams"))


def orphan_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries whose match id has no match row."""
    return quality.orphan_deliveries(_fact(spark, folder), _matches(spark, folder))


def duplicate_delivery_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Matches with exactly repeated delivery rows."""
    return quality.duplicate_delivery_rows(_fact(spark, folder))


def duplicate_match_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Files loaded into the match dimension more than once."""
    return quality.duplicate_match_loads(_matches(spark, folder))


# ------------------------------------------------------- landing and raw

def stage_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Files in the landing folder with size and modification time."""
    return landing.stage_manifest(tables.read_landed(spark, folder))


def records_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records per file name."""
    return landing.records_per_file(tables.read_landed(spark, folder))


def quarantine_bad_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that are not one match document, with the reason, in their own table."""
    return documents.quarantine_bad_documents(tables.read_landed(spark, folder),
                                              scratch_folder(spark, "quarantine"))


def raw_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-load landed files into a new raw table and return it."""
    raw_path = scratch_folder(spark, "raw")
    documents.bulk_load_raw(tables.read_landed(spark, folder), raw_path)
    return documents.read_raw(spark, raw_path)


def raw_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rows of the raw documents (the rows a bulk load of the folder holds)."""
    return documents.raw_preview(_raw_docs(spark, folder), 10)


def inspect_match_info(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded document's ``info`` subtree as JSON text."""
    return documents.inspect_match_info(_raw_docs(spark, folder))


def raw_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous ingest of the landed files into a new raw table (run to completion)."""
    root = scratch_folder(spark, "stream")
    _ingest_all(spark, folder, root)
    return documents.read_raw(spark, f"{root}/raw")


def ingest_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Landed .json names loaded into the raw table by the continuous ingest, and those pending."""
    return documents.ingest_backlog(tables.read_landed(spark, folder), raw_stream_ingest(spark, folder))


def raw_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every row the raw change feed delivers after a full continuous ingest."""
    root = scratch_folder(spark, "feed")
    _ingest_all(spark, folder, root)
    return ingest.consume_change_feed(spark, f"{root}/raw", f"{root}/feed_checkpoint", f"{root}/delivered")


# ---------------------------------------------------------------- staging

def stage_teams_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Staged teams under batch rules."""
    return staging.stage_teams(_raw_docs(spark, folder), staging.BATCH)


def stage_teams_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Staged teams of continuously ingested documents under incremental rules."""
    return staging.stage_teams(_raw_docs(spark, folder, True), staging.INCREMENTAL)


def stage_players_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Staged (player, team) pairs under batch rules."""
    return staging.stage_players(_raw_docs(spark, folder), staging.BATCH)


def stage_players_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Staged (player, team) pairs under incremental rules."""
    return staging.stage_players(_raw_docs(spark, folder, True), staging.INCREMENTAL)


def stage_match_info_batch(spark: SparkSession, folder: str) -> DataFrame:
    """One staged match row per document, batch rules."""
    return staging.stage_match_info(_raw_docs(spark, folder), staging.BATCH)


def stage_match_info_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """One staged match row per ingested document, incremental rules."""
    return staging.stage_match_info(_raw_docs(spark, folder, True), staging.INCREMENTAL)


def stage_deliveries_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery flattened, batch rules."""
    return staging.stage_deliveries(_raw_docs(spark, folder), _defaults(spark, folder), staging.BATCH)


def stage_deliveries_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery of ingested documents flattened, incremental rules."""
    return staging.stage_deliveries(_raw_docs(spark, folder, True), _defaults(spark, folder),
                                    staging.INCREMENTAL)


def staging_batch_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild staging from a fresh raw table; report the staged row counts."""
    root = scratch_folder(spark, "staging")
    documents.bulk_load_raw(tables.read_landed(spark, folder), f"{root}/raw")
    counts = staging.refresh_staging(documents.read_raw(spark, f"{root}/raw"), _defaults(spark, folder),
                                     f"{root}/staging", staging.BATCH)
    return quality.counts_frame(spark, counts)


def staging_stream_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream-driven staging refresh; the staged row counts of the last micro-batch."""
    root = scratch_folder(spark, "stream-staging")
    _ingest_all(spark, folder, root)
    counts = ingest.run_staging_refresh(spark, f"{root}/raw", _defaults(spark, folder), f"{root}/staging",
                                        f"{root}/staging_checkpoint")
    return quality.counts_frame(spark, counts)


def schema_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Staged values longer than their declared column widths."""
    return staging.schema_conformance(_staged_batch(spark, folder))


# -------------------------------------------------------------- warehouse

def _parsed_once(spark, folder, json_names_only=False):
    """Documents parsed once and checkpointed, for jobs that stage several tables from them."""
    shared_root(spark)
    return _raw_docs(spark, folder, json_names_only).checkpoint(eager=True)


def _staged(spark, folder, rules, json_names_only=False):
    raw = _parsed_once(spark, folder, json_names_only)
    heads = staging.without_innings(raw).checkpoint(eager=True)
    return staging.stage_all(raw, _defaults(spark, folder), rules, heads)


def _staged_batch(spark, folder):
    return _staged(spark, folder, staging.BATCH)


def load_teams_full(spark: SparkSession, folder: str) -> DataFrame:
    """Team dimension rebuilt from staged teams."""
    return warehouse.load_teams_full(_staged_batch(spark, folder)["stg_teams"])


def _full_dims(spark, folder):
    stg = _staged_batch(spark, folder)
    teams = warehouse.load_teams_full(stg["stg_teams"])
    players = warehouse.load_players_full(stg["stg_players"], teams)
    return stg, teams, players


def load_players_full(spark: SparkSession, folder: str) -> DataFrame:
    """Player dimension rebuilt from staged players."""
    return _full_dims(spark, folder)[2]


def load_matches_full(spark: SparkSession, folder: str) -> DataFrame:
    """Match dimension rebuilt from staged matches."""
    stg, teams, players = _full_dims(spark, folder)
    return warehouse.load_matches_full(stg["stg_match_info"], teams, players)


def load_deliveries_full(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery fact rebuilt from staged deliveries."""
    stg, teams, players = _full_dims(spark, folder)
    loaded = warehouse.load_matches_full(stg["stg_match_info"], teams, players)
    return warehouse.load_deliveries_full(stg["stg_match_innings"], loaded, teams)


def _batch_build(spark, folder):
    root = scratch_folder(spark, "warehouse")
    return warehouse.build_warehouse_batch(tables.read_landed(spark, folder), _defaults(spark, folder), root)


def build_warehouse_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Whole batch load; row counts of the four warehouse tables."""
    steps = _batch_build(spark, folder)
    return quality.counts_frame(spark, {n: steps[n] for n in warehouse.WAREHOUSE_TABLES})


def step_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts after each step of the batch load."""
    return quality.counts_frame(spark, _batch_build(spark, folder), step=True)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Match counts across layers after a batch load."""
    s = _batch_build(spark, folder)
    return quality.counts_frame(spark, {"RAW MATCHES": s["raw_data"], "STAGING MATCHES": s["stg_match_info"],
                                        "DW MATCHES": s["match_info"], "DW DELIVERIES": s["match_innings"]},
                                label="metric", value="value")


def restate_corrected_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, then replace the matches whose files were delivered again with new content."""
    root, landed, defaults = scratch_folder(spark, "restated"), tables.read_landed(spark, folder), _defaults(spark, folder)
    warehouse.build_warehouse_batch(landed, defaults, root)
    return corrections.restate_matches(landed, defaults, root)


def trace_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each landed file's match reached the warehouse, and if not, why."""
    return corrections.trace_landed_files(tables.read_landed(spark, folder), _defaults(spark, folder), scratch_folder(spark, "traced"))


def compare_load_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that batch and incremental rules stage differently."""
    return corrections.compare_load_rules(_parsed_once(spark, folder, True), _defaults(spark, folder))


def docs_to_event_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """From landed files: build the warehouse in memory and return each event's top run scorer(s)."""
    stg, teams, players = _full_dims(spark, folder)
    loaded = warehouse.load_matches_full(stg["stg_match_info"], teams, players)
    fact = warehouse.load_deliveries_full(stg["stg_match_innings"], loaded, teams)
    return analytics.event_run_leaders(fact, loaded)


def _existing(spark, folder):
    return {n: tables.read_table(spark, folder, n) for n in warehouse.WAREHOUSE_TABLES}


def _staged_incremental(spark, folder):
    return _staged(spark, folder, staging.INCREMENTAL, json_names_only=True)


def load_teams_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Teams appended to the existing team dimension by one ingested batch."""
    return warehouse.load_teams_incremental(_staged_incremental(spark, folder)["stg_teams"],
                                            tables.read_table(spark, folder, "teams"))


def _incremental_dims(spark, folder):
    stg = _staged_incremental(spark, folder)
    old = _existing(spark, folder)
    teams = old["teams"].unionByName(warehouse.load_teams_incremental(stg["stg_teams"], old["teams"]))
    return stg, old, teams


def merge_players(spark: SparkSession, folder: str) -> DataFrame:
    """The player dimension after upserting one ingested batch."""
    stg, old, teams = _incremental_dims(spark, folder)
    return warehouse.merge_players(stg["stg_players"], teams, old["players"])


def load_matches_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Matches appended by one ingested batch."""
    stg, old, teams = _incremental_dims(spark, folder)
    players = warehouse.merge_players(stg["stg_players"], teams, old["players"])
    return warehouse.load_matches_incremental(stg["stg_match_info"], teams, players, old["match_info"])


def load_deliveries_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries appended by one ingested batch."""
    stg, old, teams = _incremental_dims(spark, folder)
    players = warehouse.merge_players(stg["stg_players"], teams, old["players"])
    new_matches = warehouse.load_matches_incremental(stg["stg_match_info"], teams, players, old["match_info"])
    known = old["match_info"].unionByName(new_matches)
    return warehouse.load_deliveries_incremental(stg["stg_match_innings"], known, teams, old["match_innings"],
                                                 files=stg["stg_match_info"])


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh ids for staged player names not yet in the player dimension."""
    stg = staging.stage_players(_raw_docs(spark, folder), staging.BATCH)
    return warehouse.new_player_keys(stg, tables.read_table(spark, folder, "players"))


def warehouse_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all ingested documents as one batch to the given warehouse; sizes after the load."""
    root = scratch_folder(spark, "incremental")
    wh = warehouse.Warehouse(spark, f"{root}/dw", base=folder)
    out = warehouse.warehouse_incremental_load(wh, _raw_docs(spark, folder, True), _defaults(spark, folder),
                                               f"{root}/staging")
    rows = [(n, v["row_count"], v["added_rows"]) for n, v in out.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, added_rows bigint")


def warehouse_stream_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the given warehouse current from the raw change feed; final table sizes."""
    root = scratch_folder(spark, "stream-warehouse")
    _ingest_all(spark, folder, root)
    wh = warehouse.Warehouse(spark, f"{root}/dw", base=folder)
    ingest.run_warehouse_refresh(spark, f"{root}/raw", _defaults(spark, folder), wh, f"{root}/staging",
                                 f"{root}/warehouse_checkpoint")
    return quality.counts_frame(spark, wh.counts())


def raw_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document of each landed file name (earliest landing, when valid)."""
    return _raw_docs(spark, folder)

