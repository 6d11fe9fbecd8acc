"""Fills gaps in the season's team stats from other landed figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.schemas import PLAYER_MEASURES, TEAM_MEASURES

#: Places of the sources of a value, best first: the team's own stats, those filed under
#: a duplicate of the match, then the players' figures for the match and for a duplicate.
TEAM, DUPLICATE, PLAYERS = 0, 1, 2
#: Measures that player files have under the same name.
SHARED_MEASURES = [m for m in TEAM_MEASURES if m in PLAYER_MEASURES]


def duplicate_ids(mirrors: DataFrame, shadowed: DataFrame) -> DataFrame:
    """Each kept match (``match_id``) with the ids that describe the same fixture
    (``source_id``): mirrored duplicates, and unlabelled matches hidden behind it or them."""
    kept = mirrors.select(F.col("match_id").alias("shadowed_by"), "kept_match_id")
    hidden = shadowed.join(kept, "shadowed_by", "left").select(
        F.coalesce("kept_match_id", "shadowed_by").alias("match_id"), F.col("match_id").alias("source_id")
    )
    return mirrors.select(F.col("kept_match_id").alias("match_id"), F.col("match_id").alias("source_id")).unionAll(hidden).distinct()


def completed_team_stats(matches: DataFrame, duplicates: DataFrame, team_history: DataFrame, player_history: DataFrame) -> DataFrame:
    """One row per match, side and team measure with the first value known of it and
    where that comes from; of duplicates, the smallest id goes first.

    NaN measures are expected as NULL. Player rows are reduced to one row per side before
    they are turned into one row per measure."""
    side = ["match_id", "team_id"]
    sides = matches.select("match_id", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")).distinct()
    ids = sides.select(*side, F.col("match_id").alias("source_id"), F.lit(TEAM).alias("place")).unionAll(
        sides.join(duplicates, "match_id").select(*side, "source_id", F.lit(DUPLICATE).alias("place"))
    )
    landed = ["source_id", "team_id"]
    team = ids.join(team_history.select(F.col("match_id").alias("source_id"), "team_id", *TEAM_MEASURES), landed)
    appearances = player_history.select(F.col("match_id").alias("source_id"), "team_id", "player_id", *SHARED_MEASURES)
    per_player = appearances.join(ids, landed, "left_semi").groupBy(*landed, "player_id").agg(*[F.max(m).alias(m) for m in SHARED_MEASURES])
    players = ids.withColumn("place", F.col("place") + PLAYERS).join(per_player.groupBy(*landed).agg(*[F.sum(m).alias(m) for m in SHARED_MEASURES]), landed)
    # the bare ids keep sides and measures of which nothing is known
    found = ids.unionByName(team, allowMissingColumns=True).unionByName(players, allowMissingColumns=True)
    each = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in TEAM_MEASURES])
    first = F.min(F.when(F.col("value").isNotNull(), F.struct("place", "source_id", "value"))).alias("first")
    place = F.col("first.place")
    source = F.when(place == TEAM, "team").when(place == DUPLICATE, "duplicate").when(place >= PLAYERS, "players")
    return found.select(*side, "place", "source_id", F.inline(each)).groupBy(*side, "measure").agg(first).select(
        *side, "measure", F.col("first.value").alias("value"), source.alias("source")
    )
