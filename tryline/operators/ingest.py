"""Scoping the landed files to one competition and season.

The registry lists every match of every competition. A match belongs to the
season extract when its registry kickoff lies in the season window and the
first row of its landed file either carries the target competition id or is
unlabelled with two member clubs as sides (a "rescue"). Rescued rows that
repeat a labelled fixture are dropped, the rest get the target labels. Team
and player files are then scoped to the matches that survive.

Every step is a filter, a semi/anti join or an aggregate keyed by match or
player id, so the work spreads by those ids and no step gathers a whole
table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.config import DEFAULT_SCOPE, SeasonScope
from tryline.functions.columns import fixture_key, nan_to_null, parse_file_date
from tryline.schemas import PLAYER_COLUMNS, SEASON_MATCH_COLUMNS, TEAM_MEASURES


def _bound(text: str):
    return F.lit(text).cast("timestamp_ntz")


def season_window(df: DataFrame, scope: SeasonScope = DEFAULT_SCOPE, col: str = "date") -> DataFrame:
    """Rows whose kickoff lies in the season window, both ends inclusive."""
    return df.where(F.col(col).between(_bound(scope.start), _bound(scope.end)))


def registry_season_window(registry: DataFrame, scope: SeasonScope = DEFAULT_SCOPE) -> DataFrame:
    """One registry row per in-window match id (listed copies collapse)."""
    return season_window(registry, scope).dropDuplicates(["match_id"])


def first_file_rows(details: DataFrame) -> DataFrame:
    """The first row of each landed match file; later revision rows drop."""
    return details.where(F.col("file_row") == 0)


def candidate_rows(registry: DataFrame, details: DataFrame, scope: SeasonScope = DEFAULT_SCOPE) -> DataFrame:
    """First file rows of in-window registry matches, dated by the registry.

    The file's own date text is kept as ``file_date`` for auditing; scores
    have NaN read as NULL. Files with no in-window registry row are never read.
    """
    candidates = registry_season_window(registry, scope).select(
        "match_id", F.col("date").alias("registry_date")
    )
    first = first_file_rows(details).withColumnRenamed("date", "file_date")
    joined = first.join(candidates, "match_id", "inner")
    return joined.select(
        *[
            F.col("registry_date").alias("date") if c == "date"
            else nan_to_null(c).alias(c) if c in ("home_score", "away_score")
            else F.col(c)
            for c in SEASON_MATCH_COLUMNS
        ],
        "file_date",
    )


def member_ids(ref_team: DataFrame) -> DataFrame:
    """Source team ids of the curated member clubs."""
    return ref_team.select(F.col("source_team_id").alias("member_id")).where(
        F.col("member_id").isNotNull()
    ).distinct()


def labelled_matches(rows: DataFrame, scope: SeasonScope = DEFAULT_SCOPE) -> DataFrame:
    """Rows labelled with the target competition id."""
    return rows.where(F.col("competition_id") == F.lit(scope.competition_id))


def rescue_candidates(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Unlabelled rows whose home and away source ids are both members."""
    unlabelled = rows.where(F.col("competition_id").isNull())
    home_ok = unlabelled.join(
        members.withColumnRenamed("member_id", "home_team_id"), "home_team_id", "left_semi"
    )
    return home_ok.join(
        members.withColumnRenamed("member_id", "away_team_id"), "away_team_id", "left_semi"
    ).select(*rows.columns)


def with_fixture(df: DataFrame) -> DataFrame:
    return df.withColumn("fixture", fixture_key("date", "home_team_id", "away_team_id"))


def shadowed_rescues(candidates: DataFrame, labelled: DataFrame) -> DataFrame:
    """Rescue candidates whose fixture a labelled match already holds, with the
    smallest such labelled id."""
    holders = with_fixture(labelled).groupBy("fixture").agg(F.min("match_id").alias("shadowed_by"))
    return with_fixture(candidates).join(holders, "fixture", "inner").select(
        "match_id", "shadowed_by", "date"
    )


def rescued_matches(candidates: DataFrame, labelled: DataFrame, scope: SeasonScope = DEFAULT_SCOPE) -> DataFrame:
    """Rescue candidates not shadowed by a labelled fixture, given the target
    id and the smallest competition name the labelled rows carry."""
    keys = with_fixture(labelled).select("fixture")
    kept = with_fixture(candidates).join(keys, "fixture", "left_anti").drop("fixture")
    names = labelled.groupBy("competition_id").agg(F.min("competition").alias("_name"))
    backfilled = kept.withColumn("competition_id", F.lit(scope.competition_id)).join(
        names, "competition_id", "left"
    )
    return backfilled.withColumn("competition", F.col("_name")).select(*candidates.columns)


def combine_season_rows(labelled: DataFrame, candidates: DataFrame, scope: SeasonScope = DEFAULT_SCOPE) -> DataFrame:
    """Labelled rows plus the rescued candidates, with a ``rescued`` flag,
    kept inside the season window."""
    rescued = rescued_matches(candidates, labelled, scope)
    both = labelled.withColumn("rescued", F.lit(False)).unionByName(
        rescued.withColumn("rescued", F.lit(True))
    )
    return season_window(both, scope)


def season_match_rows(
    registry: DataFrame, details: DataFrame, ref_team: DataFrame, scope: SeasonScope = DEFAULT_SCOPE
) -> DataFrame:
    """Season matches with ``file_date`` (raw text) and a ``rescued`` flag."""
    rows = candidate_rows(registry, details, scope)
    return combine_season_rows(labelled_matches(rows, scope), rescue_candidates(rows, member_ids(ref_team)), scope)


def season_matches(
    registry: DataFrame, details: DataFrame, ref_team: DataFrame, scope: SeasonScope = DEFAULT_SCOPE
) -> DataFrame:
    """One row per target-league match of the season."""
    return season_match_rows(registry, details, ref_team, scope).select(*SEASON_MATCH_COLUMNS)


def fixture_keys(rows: DataFrame) -> DataFrame:
    """Fixture key of each row and how many rows share it."""
    keyed = with_fixture(rows).select("match_id", "fixture")
    sizes = keyed.groupBy("fixture").agg(F.count(F.lit(1)).alias("fixture_size"))
    return keyed.join(sizes, "fixture", "inner").select("match_id", "fixture", "fixture_size")


def repaired_match_dates(season_rows: DataFrame) -> DataFrame:
    """Season matches whose file date text is missing, unreadable or names
    another instant than the registry date that replaced it."""
    parsed = season_rows.withColumn("_parsed", parse_file_date("file_date"))
    return parsed.where(
        F.col("_parsed").isNull() | (F.col("_parsed") != F.col("date"))
    ).select(
        "match_id",
        F.col("file_date"),
        F.col("date").alias("registry_date"),
        F.datediff(F.to_date("date"), F.to_date("_parsed")).cast("long").alias("day_shift"),
    )


def missing_match_files(registry: DataFrame, details: DataFrame, scope: SeasonScope = DEFAULT_SCOPE) -> DataFrame:
    """In-window registry matches that have no landed file at all."""
    candidates = season_window(registry, scope).select("match_id").distinct()
    return candidates.join(details.select("match_id"), "match_id", "left_anti")


def season_participants(matches: DataFrame) -> DataFrame:
    """Distinct source ids playing home or away in the matches."""
    ids = matches.select(F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
    return ids.where(F.col("team_id").isNotNull()).distinct()


def season_team_stats(team_history: DataFrame, matches: DataFrame) -> DataFrame:
    """Team rows of the matches for participating teams, squad as JSON text.

    ``team_history`` should already read NaN as NULL. Repeated rows stay.
    """
    teams = season_participants(matches)
    scoped = team_history.join(matches.select("match_id"), "match_id", "left_semi").join(
        teams, "team_id", "left_semi"
    )
    return scoped.select(
        "team_id", "match_id", F.to_json("players").alias("players"), *TEAM_MEASURES
    )


def squad_json(team_history: DataFrame) -> DataFrame:
    """Each team row's squad list as JSON array text, with its size."""
    players = F.col("players")
    return team_history.select(
        "team_id",
        "match_id",
        F.to_json(players).alias("squad"),
        F.when(players.isNotNull(), F.size(players)).cast("long").alias("squad_size"),
    )


def squad_roster(team_history: DataFrame, participants: DataFrame) -> DataFrame:
    """Distinct players named in any squad of the participating teams, over
    their whole history."""
    rows = team_history.select("team_id", "players").join(participants, "team_id", "left_semi")
    ids = rows.select(F.explode("players").alias("player_id"))
    return ids.where(F.col("player_id").isNotNull()).distinct()


def season_player_stats(player_history: DataFrame, roster: DataFrame, matches: DataFrame) -> DataFrame:
    """Appearance rows of roster players in the matches.

    ``player_history`` should already read NaN as NULL. Repeated rows stay;
    ``player_name`` moves last.
    """
    scoped = player_history.join(matches.select("match_id"), "match_id", "left_semi").join(
        roster, "player_id", "left_semi"
    )
    ordered = [c for c in PLAYER_COLUMNS if c != "player_name"] + ["player_name"]
    return scoped.select(*ordered)


def missing_player_files(roster: DataFrame, player_history: DataFrame) -> DataFrame:
    """Roster players with no landed player rows at all."""
    return roster.join(player_history.select("player_id"), "player_id", "left_anti")


def ingest_summary(
    registry: DataFrame,
    season_rows: DataFrame,
    team_stats: DataFrame,
    player_stats: DataFrame,
    scope: SeasonScope = DEFAULT_SCOPE,
) -> DataFrame:
    """One-row summary of an extract: counts of candidates, matches, rescues,
    stored team and player rows, distinct players, and the date range.

    The inputs are stacked into one narrow tagged relation and reduced by a
    single aggregate, so every count is computed with partial aggregation.
    """
    ts = "timestamp_ntz"
    none_ts = F.lit(None).cast(ts)
    none_b = F.lit(None).cast("boolean")
    none_s = F.lit(None).cast("string")
    tagged = (
        season_window(registry, scope).select("match_id").distinct()
        .select(F.lit("candidate").alias("kind"), F.col("match_id").alias("id"), none_ts.alias("date"), none_b.alias("rescued"))
        .unionByName(season_rows.select(F.lit("match").alias("kind"), F.col("match_id").alias("id"), F.col("date"), F.col("rescued")))
        .unionByName(team_stats.select(F.lit("team").alias("kind"), none_s.alias("id"), none_ts.alias("date"), none_b.alias("rescued")))
        .unionByName(player_stats.select(F.lit("player").alias("kind"), F.col("player_id").alias("id"), none_ts.alias("date"), none_b.alias("rescued")))
    )
    kind = F.col("kind")
    return tagged.agg(
        F.count_if(kind == "candidate").cast("long").alias("candidates"),
        F.count_if(kind == "match").cast("long").alias("matches"),
        F.count_if((kind == "match") & F.col("rescued")).cast("long").alias("rescued"),
        F.count_if(kind == "team").cast("long").alias("team_rows"),
        F.count_if(kind == "player").cast("long").alias("player_rows"),
        F.count_distinct(F.when(kind == "player", F.col("id"))).cast("long").alias("players"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
