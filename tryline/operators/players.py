"""Player appearance cleaning and per-player summaries.

Known source errors are fixed with caller-supplied rules: exclusions drop
rows, corrections rename a player under one id, and patches rewrite the raw
table. Summaries (position counts, modal name and club) aggregate first and
rank afterwards, so a player with a huge number of rows reaches the ranking
step as a handful of pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tryline.config import DEFAULT_PLAYER_RULES, PlayerRules


def exclude_rows(df: DataFrame, exclusions) -> DataFrame:
    """Drop rows whose player_id and one other column equal a rule.

    A rule keeps a row only where ``not (player_id = id and column = value)``
    is true, so a NULL in the compared column of that player's rows drops
    the row too.
    """
    for column, player_id, value in exclusions:
        hit = (F.col("player_id") == F.lit(player_id)) & (F.col(column) == F.lit(value))
        df = df.where(~hit)
    return df


def correct_names(df: DataFrame, corrections) -> DataFrame:
    """Replace a wrong name under a given player id; the first rule wins."""
    if not corrections:
        return df
    expr = None
    for player_id, wrong, right in corrections:
        cond = (F.col("player_id") == F.lit(player_id)) & (F.col("name") == F.lit(wrong))
        expr = F.when(cond, F.lit(right)) if expr is None else expr.when(cond, F.lit(right))
    return df.withColumn("name", expr.otherwise(F.col("name")))


def clean_player_stats(season_player_stats: DataFrame, rules: PlayerRules = DEFAULT_PLAYER_RULES) -> DataFrame:
    """Cleaned appearances: exclusions (on the names as landed), then name
    corrections, then the always-empty ``player_name`` dropped."""
    kept = exclude_rows(season_player_stats, rules.exclusions)
    return correct_names(kept, rules.corrections).drop("player_name")


def patch_player_table(raw: DataFrame, patches) -> DataFrame:
    """Rewrite names where both the name and the club label equal a rule
    (exact text); every row is kept and the column order is unchanged."""
    if not patches:
        return raw
    expr = None
    for wrong, team, right in patches:
        cond = (F.col("name") == F.lit(wrong)) & (F.col("team") == F.lit(team))
        expr = F.when(cond, F.lit(right)) if expr is None else expr.when(cond, F.lit(right))
    return raw.withColumn("name", expr.otherwise(F.col("name")))


def positioned_rows(df: DataFrame) -> DataFrame:
    """Appearances that carry a position."""
    return df.where(F.col("position").isNotNull())


def position_counts(positioned: DataFrame) -> DataFrame:
    """Appearances per player and position label."""
    return positioned.groupBy("player_id", "position").agg(F.count(F.lit(1)).alias("appearances"))


def top_positions(counts: DataFrame, k: int = 3) -> DataFrame:
    """Each player's ``k`` most played positions, most played first, ties by
    label."""
    w = Window.partitionBy("player_id").orderBy(F.col("appearances").desc(), F.col("position").asc())
    ranked = counts.withColumn("position_rank", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("position_rank") <= k).select(
        "player_id", "position_rank", "position", "appearances"
    )


def modal_value(df: DataFrame, key: str, value: str, recency: str = "game_date") -> DataFrame:
    """The most frequent ``value`` per ``key`` (NULL counts as a value); ties
    go to the latest ``recency``, then the smaller value, NULLs last."""
    counted = df.groupBy(key, value).agg(
        F.count(F.lit(1)).alias("_n"), F.max(recency).alias("_latest")
    )
    w = Window.partitionBy(key).orderBy(
        F.col("_n").desc(), F.col("_latest").desc_nulls_last(), F.col(value).asc_nulls_last()
    )
    return counted.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).select(key, value)


def modal_attributes(positioned: DataFrame) -> DataFrame:
    """Each positioned player's modal name and modal source club id."""
    names = modal_value(positioned, "player_id", "name")
    teams = modal_value(positioned, "player_id", "team_id")
    return names.join(teams, "player_id", "inner").select("player_id", "name", "team_id")


def player_name_variants(player_history: DataFrame) -> DataFrame:
    """Players whose rows carry two or more distinct non-null names.

    Rows are first counted per (player, name), which combines map-side and
    leaves a handful of rows per player; the per-player step then counts
    names and sums rows without a distinct-count expansion."""
    per_name = player_history.groupBy("player_id", "name").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_name.groupBy("player_id")
        .agg(F.count("name").alias("variants"), F.sum("_n").cast("long").alias("appearances"))
        .where(F.col("variants") >= 2)
    )


def same_day_double_appearances(player_history: DataFrame) -> DataFrame:
    """Player ids seen for two or more clubs on one day.

    The few days with differing clubs are found first, by an aggregate that
    combines map-side; only their rows take part in the distinct counts."""
    rows = player_history.where(F.col("game_date").isNotNull() & F.col("team_id").isNotNull())
    days = (
        rows.groupBy(F.col("player_id").alias("_player"), F.col("game_date").alias("_day"))
        .agg(F.min("team_id").alias("_low"), F.max("team_id").alias("_high"))
        .where(F.col("_low") != F.col("_high"))
    )
    same_day = F.col("player_id").eqNullSafe(F.col("_player")) & (F.col("game_date") == F.col("_day"))
    return (
        rows.join(days, same_day, "left_semi")
        .groupBy("player_id", "game_date")
        .agg(F.count_distinct("team_id").alias("teams"), F.count_distinct("match_id").alias("matches"))
    )


def player_club_history(player_history: DataFrame) -> DataFrame:
    """Every club of each player: appearances, first and last game date and
    the club label used most (ties to the smaller label).

    One pass over the history counts rows per (player, club, label); the
    second, small step folds labels into the club row. The most used label
    is the smallest (-count, label) pair among non-null labels."""
    rows = player_history.where(F.col("team_id").isNotNull())
    per_label = rows.groupBy("player_id", "team_id", "team").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("game_date").alias("_first"),
        F.max("game_date").alias("_last"),
    )
    best = F.min(F.when(F.col("team").isNotNull(), F.struct((-F.col("_n")).alias("neg_n"), F.col("team"))))
    return per_label.groupBy("player_id", "team_id").agg(
        F.sum("_n").cast("long").alias("appearances"),
        F.min("_first").alias("first_game"),
        F.max("_last").alias("last_game"),
        best["team"].alias("team"),
    )


def player_season_totals(stg: DataFrame) -> DataFrame:
    """Season totals per player: distinct matches and summed measures."""
    measures = [
        "tries", "points", "carries", "metres_carried", "line_breaks", "tackles_made",
        "tackles_missed", "turnovers_won", "yellow_cards", "red_cards",
    ]
    return stg.groupBy("player_id").agg(
        F.count_distinct("match_id").alias("appearances"), *[F.sum(m).alias(m) for m in measures]
    )
