"""Which source team ids belong to one club.

Clubs appear under second ids in other competitions. Two ids are taken for one club if
they share a name and enough players; a club is all ids that such links join.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Players whom two ids of one club have at least in common.
SHARED_PLAYERS = 5


def plain_name(name: str | None) -> str | None:
    """``name`` without accents, case or surplus white space."""
    if name is None:
        return None
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).casefold().split())


@F.pandas_udf(StringType())
def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def smallest_reachable(links: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The smallest id (``club_id``) that each id of ``links`` (columns ``a`` and ``b``)
    reaches, itself included. ``stage`` stores a table and reads it back.

    Each id takes the smallest label among its neighbours, then the label of that label,
    which halves long chains; it ends when neighbours agree everywhere."""
    edges = stage(links.select("a", "b").unionAll(links.select("b", "a")).distinct())
    labels = edges.select(F.col("a").alias("team_id"), F.col("a").alias("club_id")).distinct()
    while True:
        near = edges.join(labels.withColumnRenamed("team_id", "b"), "b").groupBy(F.col("a").alias("team_id")).agg(F.min("club_id").alias("_near"))
        moved = stage(labels.join(near, "team_id").select("team_id", F.least("club_id", "_near").alias("club_id"), (F.col("_near") < F.col("club_id")).alias("_moved")))
        if moved.where("_moved").isEmpty():
            return moved.select("team_id", "club_id")
        onward = moved.select(F.col("team_id").alias("club_id"), F.col("club_id").alias("_next"))
        labels = stage(moved.join(onward, "club_id").select("team_id", F.col("_next").alias("club_id")))


def club_identities(
    details: DataFrame, team_history: DataFrame, ref_team: DataFrame, stage: Callable[[DataFrame], DataFrame], shared: int = SHARED_PLAYERS
) -> DataFrame:
    """The club of every source team id: its smallest id, its number of ids and the
    curated club that any of them is known as.

    Squads are compared only for ids that share a name, and through the players that
    they share, so ids without a common player never meet."""
    raw = details.select(F.inline(F.array(*[
        F.struct(F.col(f"{p}_team_id").alias("team_id"), F.col(f"{p}_team").alias("name")) for p in ("home", "away")
    ]))).where(F.col("team_id").isNotNull()).distinct()
    names = stage(raw.select("team_id", _plain_names("name").alias("name")).distinct())
    common = names.groupBy("name").agg(F.min("team_id").alias("_least"), F.max("team_id").alias("_most")).where("_least < _most").select("name")
    squads = team_history.select("team_id", F.explode("players").alias("player_id")).where(F.col("player_id").isNotNull()).distinct()
    members = stage(names.join(common, "name").join(squads, "team_id"))
    pairs = members.withColumnRenamed("team_id", "a").join(members.withColumnRenamed("team_id", "b"), ["name", "player_id"]).where("a < b")
    links = pairs.groupBy("name", "a", "b").agg(F.count(F.lit(1)).alias("_players")).where(F.col("_players") >= shared)
    ids = names.select("team_id").distinct().join(smallest_reachable(links, stage), "team_id", "left").select(
        "team_id", F.coalesce("club_id", "team_id").alias("club_id")
    )
    curated = ref_team.groupBy(F.col("source_team_id").alias("team_id")).agg(F.min("team_id").alias("_curated"))
    clubs = ids.join(curated, "team_id", "left").groupBy("club_id").agg(F.count(F.lit(1)).alias("ids"), F.min("_curated").alias("ref_team_id"))
    return ids.join(clubs, "club_id").select("team_id", "club_id", "ids", "ref_team_id")
