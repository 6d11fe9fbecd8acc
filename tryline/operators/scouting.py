"""The player-match fact, and the scouting figures of players and clubs.

Figures are summed and counted per player or club first and only then turned into
one row per measure, so the long form never holds a row per appearance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.functions.columns import date_key, surrogate_key
from tryline.operators.dimensions import UNKNOWN_POSITION
from tryline.operators.ranking import with_lower_counts
from tryline.schemas import PLAYER_MEASURES, TEAM_MEASURES

#: What a player did in a match; the first two measures describe the body.
PLAYING_MEASURES = PLAYER_MEASURES[2:]
#: Decimals to which averages are told apart.
PRECISION = 6


def fact_player_match(stg: DataFrame, resolved: DataFrame, ref_team: DataFrame, ref_position: DataFrame) -> DataFrame:
    """Every cleaned appearance with its keys, home flag and measures; rows equal
    in all of these appear once.

    ``resolved`` holds the season matches with their true home side. The date is the
    match's, not the one in the player's file."""
    clubs = ref_team.groupBy("source_team_id").agg(F.min("team_id").alias("club"))
    own = clubs.select(F.col("source_team_id").alias("team_id"), F.col("club").alias("_club"))
    other = clubs.select(F.col("source_team_id").alias("team_vs_id"), F.col("club").alias("_opponent"))
    positions = ref_position.groupBy("position").agg(F.min("position_id").alias("position_id"))
    matches = resolved.select("match_id", "date", "resolved_home")
    joined = stg.join(matches, "match_id").join(own, "team_id", "left").join(other, "team_vs_id", "left").join(positions, "position", "left")
    return joined.select(
        surrogate_key("player_id").alias("player_key"),
        surrogate_key("_club").alias("team_key"),
        surrogate_key("_opponent").alias("opponent_key"),
        "match_id",
        date_key("date").alias("date_key"),
        F.coalesce("position_id", F.lit(UNKNOWN_POSITION)).cast("long").alias("position_key"),
        F.when(F.col("_club") == F.col("resolved_home"), "Y").when(F.col("_club") != F.col("resolved_home"), "N").alias("is_home"),
        *PLAYER_MEASURES,
    ).distinct()


def _sums(measures: list[str]) -> list[F.Column]:
    return [c for m in measures for c in (F.sum(m).alias(f"{m}_sum"), F.count(m).alias(f"{m}_count"))]


def _long(df: DataFrame, keys: list[str], measures: list[str], parts: list[str]) -> DataFrame:
    """One row per key and measure that has values, from columns ``<measure>_<part>``."""
    each = F.array(*[F.struct(F.lit(m).alias("measure"), *[F.col(f"{m}_{p}").alias(p) for p in parts]) for m in measures])
    return df.select(*keys, F.inline(each)).where(F.col("count") > 0)


def player_scouting_profile(fact: DataFrame, dim_player: DataFrame, ref_position: DataFrame) -> DataFrame:
    """Average of each measure per player, and the share of the other players of
    the position group whose average is lower (NULL for a player alone).

    Averages are per match first, which also counts a match once however many rows a
    player has for it."""
    per_match = fact.groupBy("player_key", "match_id").agg(*_sums(PLAYING_MEASURES))
    totals = per_match.groupBy("player_key").agg(*[c for m in PLAYING_MEASURES for c in (
        F.sum(f"{m}_sum").alias(f"{m}_sum"), F.sum(f"{m}_count").alias(f"{m}_count"),
        F.count_if(F.col(f"{m}_count") > 0).alias(f"{m}_appearances"))])
    groups = ref_position.select(F.col("position_id").alias("primary_position_key"), "position_group")
    players = dim_player.select("player_key", "player_id", "name", "primary_position_key").join(groups, "primary_position_key", "left")
    figures = _long(
        totals.join(players, "player_key"), ["player_id", "name", "position_group"], PLAYING_MEASURES, ["sum", "count", "appearances"]
    ).withColumn("average", F.col("sum") / F.col("count")).withColumn("_level", F.round("average", PRECISION))
    placed = with_lower_counts(figures, ["position_group", "measure"], "_level")
    return placed.select(
        "player_id", "name", "position_group", "measure", "appearances", "average",
        F.when(F.col("others") > 0, F.col("lower") / F.col("others")).alias("percentile"),
    )


def team_scouting_profile(side_rows: DataFrame) -> DataFrame:
    """Average of each team measure per club over all its matches, at home and away,
    with the league's average and the club's rank (1 is the highest; ties share it).

    ``side_rows`` are read once: home and away sums add up to those of all matches."""
    rows = side_rows.where(F.col("team_id").isNotNull()).distinct()
    venue = F.when(F.col("is_home") == "Y", "home").otherwise("away")
    halves = rows.groupBy("team_id", venue.alias("venue")).agg(*_sums(TEAM_MEASURES))
    both = halves.withColumn("venue", F.explode(F.array(F.lit("all"), "venue")))
    pooled = both.groupBy("team_id", "venue").agg(*[F.sum(c).alias(c) for c in halves.columns[2:]])
    figures = _long(pooled, ["team_id", "venue"], TEAM_MEASURES, ["sum", "count"])
    league = figures.groupBy("venue", "measure").agg((F.sum("sum") / F.sum("count")).alias("league_average"))
    averages = figures.withColumn("average", F.col("sum") / F.col("count")).withColumn("_level", -F.round("average", PRECISION))
    return with_lower_counts(averages, ["venue", "measure"], "_level").join(league, ["venue", "measure"]).select(
        "team_id", "venue", "measure", F.col("count").alias("matches"), "average", "league_average", (F.col("lower") + 1).alias("rank")
    )
