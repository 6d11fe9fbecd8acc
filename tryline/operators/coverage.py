"""How complete the season's stats and the curated lookups are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def season_stats_coverage(matches: DataFrame, team_history: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Per match and source team id: stats rows of the team, its squad, how many of
    the squad have a player row for the match, and players who appear for the team.

    Squads are compared player by player: a row per name, not a list per team. A
    missing squad is NULL, an empty one 0."""
    side = ["match_id", "team_id"]
    sides = matches.select("match_id", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")).distinct()
    rows = team_history.join(sides, side, "left_semi").select(*side, "players")
    stats = rows.groupBy(*side).agg(F.count(F.lit(1)).alias("_rows"), F.max(F.col("players").isNotNull()).alias("_listed"))
    squads = rows.select(*side, F.explode("players").alias("player_id")).where(F.col("player_id").isNotNull()).distinct()
    appeared = player_stats.select("match_id", "player_id").distinct().withColumn("_appeared", F.lit(1))
    members = squads.join(appeared, ["match_id", "player_id"], "left").groupBy(*side).agg(
        F.count(F.lit(1)).alias("_squad"), F.count("_appeared").alias("_with_stats")
    )
    playing = player_stats.select(*side, "player_id").distinct().groupBy(*side).agg(F.count("player_id").alias("_players"))
    joined = sides.join(stats, side, "left").join(members, side, "left").join(playing, side, "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        *side,
        F.coalesce("_rows", zero).alias("team_rows"),
        F.when(F.col("_listed"), F.coalesce("_squad", zero)).alias("squad"),
        F.when(F.col("_listed"), F.coalesce("_with_stats", zero)).alias("squad_with_stats"),
        F.coalesce("_players", zero).alias("players"),
    )


def lookup_evidence(matches: DataFrame, ref_team: DataFrame, aliases: DataFrame, venues: DataFrame) -> DataFrame:
    """Which clubs the matches tie to each raw team name and venue, in how many of
    the matches that have it, and which club the lookup names today.

    A name is tied to the club whose source id the side bears, a venue to the clubs
    that play there by their mapped names."""
    def sides(value: str, tie: str) -> F.Column:
        return F.array(*[F.struct(F.col(value.format(p)).alias("source_value"), F.col(tie.format(p)).alias("tie")) for p in ("home", "away")])

    clubs = ref_team.select(F.col("source_team_id").alias("tie"), "team_id")
    mapped = aliases.select(F.col("source_team_name").alias("tie"), "team_id")
    found = None
    for lookup, each, ties in (("team_name", sides("{}_team", "{}_team_id"), clubs), ("venue", sides("venue_id", "{}_team"), mapped)):
        rows = matches.select("match_id", F.inline(each)).where(F.col("source_value").isNotNull()).join(ties, "tie", "left")
        rows = rows.select(F.lit(lookup).alias("lookup"), "source_value", "team_id", "match_id")
        found = rows if found is None else found.unionByName(rows)
    value = ["lookup", "source_value"]
    tied = found.distinct().groupBy(*value, "team_id").agg(F.count(F.lit(1)).alias("matches"))
    totals = found.select(*value, "match_id").distinct().groupBy(*value).agg(F.count(F.lit(1)).alias("total"))
    current = aliases.select(F.lit("team_name").alias("lookup"), F.col("source_team_name").alias("source_value"), F.col("team_id").alias("current_team_id"))
    current = current.unionByName(venues.select(F.lit("venue").alias("lookup"), F.col("venue_id").alias("source_value"), F.col("team_id").alias("current_team_id")))
    return tied.where(F.col("team_id").isNotNull()).join(totals, value).join(current, value, "left").select(
        *value, "team_id", "matches", "total", (F.col("matches") == F.col("total")).alias("in_every_match"), "current_team_id"
    )
