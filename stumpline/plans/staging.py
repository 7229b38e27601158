"""Staging: flatten raw match documents into four staging tables.

Two rule sets exist side by side and are chosen with ``rules``:

* ``"batch"`` — the full rebuild: rows with a NULL team or player name are
  dropped, the margin tests runs first and falls back to ``No Result``,
  the extra type is the first present of a fixed priority list, and
  powerplay bounds come from per-delivery overrides, else the lookup table.
* ``"incremental"`` — the continuous load: nothing is dropped, the margin
  tests wickets first and falls back to ``no result``, the extra type is the
  smallest key of the extras object, and powerplay bounds come from the
  innings' own first powerplay, else the lookup table.

All extraction is done with variant paths on the parsed document, in one
narrow pass per table; only the ``distinct`` of teams and players shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stumpline import schemas
from stumpline.operators.flatten import flatten_object, flatten_with_index
from stumpline.operators.lookups import small_lookup
from stumpline.sources import tables
from stumpline.sources.commits import part_writer

BATCH = "batch"
INCREMENTAL = "incremental"
RULES = (BATCH, INCREMENTAL)

# Extra types in the order the batch rules test them.
EXTRA_PRIORITY = ("wides", "noballs", "byes", "legbyes", "penalty")

# Fallback powerplay end over when the lookup has no row (batch rules).
FALLBACK_END_OVER = {"T20": 6, "ODI": 10}

# The typed shape of the innings subtree that the delivery flatten reads.
INNINGS_SHAPE = (
    "array<struct<team:string,"
    "powerplays:array<struct<`from`:double,`to`:double>>,"
    "overs:array<struct<`over`:bigint,"
    "deliveries:array<struct<batter:string,bowler:string,non_striker:string,"
    "runs:struct<batter:bigint,extras:bigint,total:bigint>,"
    "extras:map<string,string>,"
    "wickets:array<struct<kind:string,player_out:string>>,"
    "powerplay_start:double,powerplay_end:double>>>>>>"
)


def _check(rules: str) -> None:
    if rules not in RULES:
        raise ValueError(f"rules must be one of {RULES}, not {rules!r}")


def doc_path(path: str, type_: str = "string", doc: str = "raw_file") -> Column:
    """Value at a JSON path of the document, cast to ``type_``; NULL when missing or not castable."""
    return F.try_variant_get(F.col(doc), path, type_)


def stage_teams(raw: DataFrame, rules: str = BATCH) -> DataFrame:
    """Distinct (team_name, team_type) over every element of ``info.teams``."""
    _check(rules)
    cands = raw.select(F.explode(doc_path("$.info.teams", "array<string>")).alias("team_name"),
                       doc_path("$.info.team_type").alias("team_type"))
    if rules == BATCH:
        cands = cands.where(F.col("team_name").isNotNull())
    return cands.distinct()


def stage_players(raw: DataFrame, rules: str = BATCH) -> DataFrame:
    """Distinct (player_name, team_name) from the squads object ``info.players``."""
    _check(rules)
    squads = raw.select(doc_path("$.info.players", "map<string,array<string>>").alias("squads"))
    members = flatten_object(squads, F.col("squads"), "team_name", "names", keep=[])
    cands = members.select(F.explode("names").alias("player_name"), "team_name")
    if rules == BATCH:
        cands = cands.where(F.col("player_name").isNotNull())
    return cands.distinct()


def match_margin(rules: str = BATCH, doc: str = "raw_file") -> Column:
    """The result margin text: ``"N runs"``, ``"N wickets"`` or a no-result label."""
    runs_text = doc_path("$.info.outcome.by.runs", doc=doc)
    wickets_text = doc_path("$.info.outcome.by.wickets", doc=doc)
    if rules == BATCH:
        # Key presence decides: a JSON null margin is present, and gives NULL.
        has_runs = F.try_variant_get(F.col(doc), "$.info.outcome.by.runs", "variant").isNotNull()
        has_wickets = F.try_variant_get(F.col(doc), "$.info.outcome.by.wickets", "variant").isNotNull()
        return (F.when(has_runs, F.concat(runs_text, F.lit(" runs")))
                .when(has_wickets, F.concat(wickets_text, F.lit(" wickets")))
                .otherwise(F.lit("No Result")))
    return (F.when(wickets_text.isNotNull(), F.concat(wickets_text, F.lit(" wickets")))
            .when(runs_text.isNotNull(), F.concat(runs_text, F.lit(" runs")))
            .otherwise(F.lit("no result")))


def stage_match_info(raw: DataFrame, rules: str = BATCH) -> DataFrame:
    """One row per document, names unresolved: first date, first two teams, first player of the match."""
    _check(rules)
    return raw.select(
        doc_path("$.info.match_type").alias("match_type"),
        doc_path("$.info.gender").alias("gender"),
        doc_path("$.info.season").alias("season"),
        doc_path("$.info.city").alias("city"),
        doc_path("$.info.venue").alias("venue"),
        doc_path("$.info.dates[0]", "date").alias("match_date"),
        doc_path("$.info.teams[0]").alias("team1"),
        doc_path("$.info.teams[1]").alias("team2"),
        doc_path("$.info.toss.winner").alias("toss_winner"),
        doc_path("$.info.toss.decision").alias("toss_decision"),
        doc_path("$.info.outcome.winner").alias("match_winner"),
        match_margin(rules).alias("margin"),
        doc_path("$.info.event.name").alias("event_name"),
        doc_path("$.info.team_type").alias("event_type"),
        doc_path("$.info.player_of_match[0]").alias("pom"),
        F.col("filename"),
    )


def extra_type(extras: Column, rules: str = BATCH) -> Column:
    """The delivery's extra type from its extras object."""
    if rules == BATCH:
        out = None
        for name in EXTRA_PRIORITY:
            cond = F.map_contains_key(extras, F.lit(name))
            out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
        return out
    return F.array_min(F.map_keys(extras))


def stage_deliveries(raw: DataFrame, powerplay_defaults: DataFrame, rules: str = BATCH, places: bool = False) -> DataFrame:
    """One row per delivery of every over of every innings.

    ``inning_id`` and ``ball_in_over`` are 1-based positions; ``over`` is the
    over's own 0-based field plus one.  Only the first wicket of a delivery is
    kept.  The lookup of default powerplay overs is joined per document,
    before the deliveries are exploded.  ``places`` adds a column ``place``: where
    in its document a delivery stands.
    """
    _check(rules)
    defaults = small_lookup(
        powerplay_defaults.select(F.col("match_type").alias("pp_match_type"),
                                  F.col("start_over").alias("pp_start"), F.col("end_over").alias("pp_end")))
    docs = raw.select("filename", doc_path("$.info.match_type").alias("match_type"),
                      doc_path("$.innings", INNINGS_SHAPE).alias("innings"))
    docs = docs.join(defaults, docs.match_type == defaults.pp_match_type, "left").drop("pp_match_type")
    keep = ["filename", "match_type", "pp_start", "pp_end"]
    inns = flatten_with_index(docs, F.col("innings"), "i", "inning", keep)
    inns = inns.select(*keep, "i", F.col("inning.team").alias("batting_team"),
                       F.get(F.col("inning.powerplays"), 0).alias("pp"),
                       F.col("inning.overs").alias("overs"))
    keep2 = keep + ["i", "batting_team", "pp"]
    overs = flatten_with_index(inns, F.col("overs"), "j", "ov", keep2)
    overs = overs.select(*keep2, "j", (F.col("ov.over") + 1).alias("over"), F.col("ov.deliveries").alias("deliveries"))
    keep3 = keep2 + ["j", "over"]
    dels = flatten_with_index(overs, F.col("deliveries"), "k", "d", keep3)

    over = F.col("over")
    if rules == BATCH:
        start = F.coalesce(F.ceil("d.powerplay_start"), F.col("pp_start"), F.lit(1))
        fallback_end = F.lit(0)
        for mtype, end_over in FALLBACK_END_OVER.items():
            fallback_end = F.when(F.col("match_type") == mtype, F.lit(end_over)).otherwise(fallback_end)
        end = F.coalesce(F.ceil("d.powerplay_end"), F.col("pp_end"), fallback_end)
        flag = F.when(over.between(start, end), F.lit(1)).otherwise(F.lit(0))
    else:
        start = F.coalesce(F.ceil("pp.from"), F.col("pp_start"))
        end = F.coalesce(F.ceil("pp.to"), F.col("pp_end"))
        flag = F.when(start.isNotNull() & end.isNotNull() & over.between(start, end), F.lit(1)).otherwise(F.lit(0))

    wicket = F.get(F.col("d.wickets"), 0)
    return dels.select(
        (F.col("i") + 1).cast("bigint").alias("inning_id"),
        over.alias("over"),
        F.col("batting_team"),
        (F.col("k") + 1).cast("bigint").alias("ball_in_over"),
        F.col("d.batter").alias("batter"),
        F.col("d.bowler").alias("bowler"),
        F.col("d.non_striker").alias("non_striker"),
        F.col("d.runs.batter").alias("runs_batter"),
        extra_type(F.col("d.extras"), rules).alias("extra_type"),
        F.col("d.runs.extras").alias("runs_extras"),
        F.col("d.runs.total").alias("runs_total"),
        wicket.getField("kind").alias("dismissal_kind"),
        wicket.getField("player_out").alias("out_player"),
        start.cast("double").alias("powerplays_start_over"),
        end.cast("double").alias("powerplays_end_over"),
        flag.cast("int").alias("is_powerplay"),
        F.col("filename"),
        *([F.struct("i", "j", "k").alias("place")] if places else []),
    )


def without_innings(raw: DataFrame) -> DataFrame:
    """The documents with their ``info`` only: a small part of each, and all that three of the tables need."""
    info = F.try_variant_get("raw_file", "$.info", "variant")
    return raw.select(F.to_variant_object(F.struct(info.alias("info"))).alias("raw_file"), "filename")


def stage_all(raw: DataFrame, powerplay_defaults: DataFrame, rules: str = BATCH,
              heads: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four staging tables of one set of raw documents, by table name.

    With ``heads``, the stored result of :func:`without_innings`, only the
    deliveries read whole documents.
    """
    heads = raw if heads is None else heads
    return {
        "stg_teams": stage_teams(heads, rules),
        "stg_players": stage_players(heads, rules),
        "stg_match_info": stage_match_info(heads, rules),
        "stg_match_innings": stage_deliveries(raw, powerplay_defaults, rules),
    }


def refresh_staging(raw: DataFrame, powerplay_defaults: DataFrame, staging_root: str,
                    rules: str = BATCH) -> dict[str, int]:
    """Replace the staging snapshot and the four staging tables; return their row counts.

    The raw rows are written once as ``stg_raw_data``, so the raw table is
    scanned once per refresh.  Their ``info`` is kept apart as well, so only
    the deliveries are staged from whole documents.
    Staging is replaced on every run, never appended.
    """
    spark = raw.sparkSession
    root = staging_root.rstrip("/")
    counts = {"stg_raw_data": tables.write_counted(raw.select("raw_file", "filename"), f"{root}/stg_raw_data")}
    snapshot = spark.read.parquet(f"{root}/stg_raw_data")
    part_writer(without_innings(snapshot)).mode("overwrite").parquet(f"{root}/stg_raw_info")
    heads = spark.read.parquet(f"{root}/stg_raw_info")
    for name, df in stage_all(snapshot, powerplay_defaults, rules, heads).items():
        counts[name] = tables.write_counted(schemas.conform(df, schemas.STAGING_TABLES[name]), f"{root}/{name}")
    return counts


def read_staging(spark, staging_root: str) -> dict[str, DataFrame]:
    """The staging tables written by :func:`refresh_staging`."""
    root = staging_root.rstrip("/")
    return {name: spark.read.parquet(f"{root}/{name}") for name in ["stg_raw_data", *schemas.STAGING_TABLES]}


def width_violations(df: DataFrame, table: str) -> DataFrame:
    """Values of ``df`` longer than their column's declared width in ``table``.

    One row per distinct (table_name, column_name, value) with the number of
    rows carrying it.  Widths count characters, trailing spaces included.
    Only overlong values are exploded, so conforming rows cost one filter.
    """
    string_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    checks = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value"),
                 F.lit(schemas.column_width(table, c)).alias("width"))
        for c in string_cols])
    over = F.filter(checks, lambda s: F.char_length(s["value"]) > s["width"])
    return (df.select(F.explode(over).alias("v"))
            .groupBy(F.lit(table).alias("table_name"), F.col("v.column_name").alias("column_name"),
                     F.col("v.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def within_widths(df: DataFrame, table: str) -> Column:
    """True for rows whose every string fits its declared width (loadable rows)."""
    cond = F.lit(True)
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string":
            c = F.col(f"`{f.name}`")
            cond = cond & (c.isNull() | (F.char_length(c) <= schemas.column_width(table, f.name)))
    return cond


def schema_conformance(staged: dict[str, DataFrame]) -> DataFrame:
    """Every overlong value across the staging tables, as one report."""
    parts = [width_violations(df, name) for name, df in staged.items() if name in schemas.STAGING_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
