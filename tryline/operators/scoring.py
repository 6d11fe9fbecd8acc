"""Scores and league points of each side.

Each side's score is compared with the score its own scoring events imply
(the derived score). When the two reported scores of a match fit the
opponents' derived scores better than their own, the source filed them
against the wrong sides; the reported scores are then exchanged. Points come
from the corrected scores.

Opponents are paired on distinct side variants (match, slug, reported and
derived score) with a copy count, not on raw rows. A match whose team row
was landed many times therefore pairs two variants, and the bag of rows the
pairing stands for is expanded only where a report asks for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.config import DEFAULT_SCORING, ScoringRules
from tryline.functions.columns import (
    derived_score,
    is_score_swapped,
    losing_bonus,
    match_points,
    surrogate_key,
    total_points,
    total_tries,
    try_bonus,
)
from tryline.schemas import TEAM_MEASURES


def with_derived_score(side_rows: DataFrame, rules: ScoringRules = DEFAULT_SCORING) -> DataFrame:
    return side_rows.withColumn("derived_score", derived_score(rules=rules))


def score_pairs(side_rows: DataFrame, rules: ScoringRules = DEFAULT_SCORING) -> DataFrame:
    """One row per (side variant, opponent variant) of a match, with
    ``copies`` = how many raw row pairs it stands for, the swap flag and the
    corrected scores. Sides with a NULL slug have no opponent."""
    variants = (
        with_derived_score(side_rows, rules)
        .where(F.col("team_id").isNotNull())
        .groupBy("match_id", "team_id", F.col("team_score").alias("reported_score"), "derived_score")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    b = variants.alias("b")
    o = variants.alias("o")
    paired = b.join(
        o, (F.col("b.match_id") == F.col("o.match_id")) & (F.col("b.team_id") != F.col("o.team_id"))
    )
    r, d = F.col("b.reported_score"), F.col("b.derived_score")
    r2, d2 = F.col("o.reported_score"), F.col("o.derived_score")
    swapped = is_score_swapped(r, d, r2, d2, rules.swap_tolerance)
    return paired.select(
        F.col("b.match_id").alias("match_id"),
        F.col("b.team_id").alias("team_id"),
        F.col("o.team_id").alias("opponent_id"),
        r.alias("reported_score"),
        d.alias("derived_score"),
        r2.alias("opponent_reported_score"),
        F.when(swapped, r2).otherwise(r).alias("team_score"),
        F.when(swapped, r).otherwise(r2).alias("opponent_score"),
        swapped.alias("is_score_swapped"),
        (F.col("b.n") * F.col("o.n")).alias("copies"),
    )


def expand_copies(df: DataFrame, chunk: int = 4096) -> DataFrame:
    """Repeat each row ``copies`` times (restores bag semantics). Copies are
    made ``chunk`` at a time, and the chunks are spread over tasks first, so a
    match whose team row was landed very many times is shared out."""
    n = F.col("copies").cast("long")
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))
    keys = [c for c in ("match_id", "team_id") if c in df.columns]
    spread = df.where(n > 0).withColumn("_chunk", F.explode(chunks)).repartition("_chunk", *keys)
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk).cast("int")
    return spread.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), size))).drop("_copy", "_chunk", "copies")


def team_match_scores(results: DataFrame) -> DataFrame:
    """Reported, derived and corrected scores, one row per side row that has
    an opponent."""
    return results.where("has_scores").select(
        "match_id", "team_id", F.col("team_score").alias("reported_score"), "derived_score",
        F.col("corrected_score").alias("team_score"), "opponent_score", "is_score_swapped",
    )


def opponent_pairs(pairs: DataFrame) -> DataFrame:
    """Each side with its opponent and the two reported scores."""
    return expand_copies(pairs).select(
        "match_id", "team_id", "opponent_id",
        F.col("reported_score").alias("team_score"),
        F.col("opponent_reported_score").alias("opponent_score"),
    )


def side_results(
    side_rows: DataFrame, pairs: DataFrame, rules: ScoringRules = DEFAULT_SCORING
) -> DataFrame:
    """Each side row with its corrected scores, swap flag and points.

    ``has_scores`` is false for a side with no opponent row (a NULL slug, an
    unmapped opponent, or both sides mapped to one club); it has no scores, swap
    flag or points. Other sides' points follow the rules: result points are NULL
    without both scores, the bonuses are never NULL.
    """
    # The opponent's row may be repeated with other values. The variant landed
    # most often counts, of equals the smallest, so each side has one result.
    variant = F.struct(
        (-F.col("copies")).alias("rarity"), "opponent_id", F.col("opponent_reported_score").isNull().alias("unscored"),
        "opponent_reported_score", F.col("team_score").alias("corrected_score"), "opponent_score", "is_score_swapped",
    )
    info = pairs.groupBy(
        F.col("match_id").alias("_p_match_id"), F.col("team_id").alias("_p_team_id"),
        F.col("reported_score").alias("_p_reported"), F.col("derived_score").alias("_p_derived"),
    ).agg(F.min(variant).alias("_v")).select(
        "_p_match_id", "_p_team_id", "_p_reported", "_p_derived",
        *[F.col(f"_v.{c}").alias(c) for c in ("opponent_id", "corrected_score", "opponent_score", "is_score_swapped")],
    )
    rows = with_derived_score(side_rows, rules)
    cond = (
        (rows["match_id"] == info["_p_match_id"])
        & (rows["team_id"] == info["_p_team_id"])
        & rows["team_score"].eqNullSafe(info["_p_reported"])
        & rows["derived_score"].eqNullSafe(info["_p_derived"])
    )
    joined = rows.join(info, cond, "left")
    s, o = F.col("corrected_score"), F.col("opponent_score")
    has_scores = F.col("_p_match_id").isNotNull()
    points = match_points(s, o, rules)
    losing = F.when(has_scores, losing_bonus(s, o, rules))
    tries_bonus = F.when(has_scores, try_bonus(total_tries("tries", "penalty_tries", rules), rules))
    return joined.select(
        *side_rows.columns,
        "derived_score",
        has_scores.alias("has_scores"),
        "opponent_id",
        "corrected_score",
        "opponent_score",
        "is_score_swapped",
        points.alias("match_points"),
        losing.alias("losing_bonus_point"),
        tries_bonus.alias("try_bonus_point"),
        total_points(points, losing, tries_bonus).alias("total_points"),
    )


def team_match_points(results: DataFrame) -> DataFrame:
    """League points, one row per side row that has an opponent."""
    return results.where("has_scores").select(
        "match_id", "team_id", "match_points", "try_bonus_point", "losing_bonus_point", "total_points"
    )


def fact_team_match(results: DataFrame) -> DataFrame:
    """The team-match fact: the side's key, measures, corrected scores, swap
    flag and points. A side without an opponent has all seven score and
    points columns NULL."""
    return results.select(
        surrogate_key("team_id").alias("team_key"),
        "match_id", "date_key", "kickoff_time", "is_home", "is_away",
        *TEAM_MEASURES,
        F.col("corrected_score").alias("team_score"),
        "opponent_score", "is_score_swapped",
        "match_points", "losing_bonus_point", "try_bonus_point", "total_points",
    )


def score_swaps(results: DataFrame) -> DataFrame:
    """Matches whose reported scores were exchanged between the sides, with
    both sides' reported and corrected scores."""
    rows = results.where(F.col("team_id").isNotNull() & F.col("has_scores"))
    swapped_matches = rows.where(F.col("is_score_swapped")).select("match_id").distinct()
    side = F.struct("team_id", F.col("team_score").alias("reported"), F.col("corrected_score").alias("corrected"))
    per_match = rows.join(swapped_matches, "match_id", "left_semi").groupBy("match_id").agg(
        F.min(F.when(F.col("is_home") == "Y", side)).alias("h"),
        F.min(F.when(F.col("is_home") == "N", side)).alias("a"),
    )
    return per_match.select(
        "match_id",
        F.col("h.team_id").alias("home_team_id"),
        F.col("a.team_id").alias("away_team_id"),
        F.col("h.reported").alias("reported_home"),
        F.col("a.reported").alias("reported_away"),
        F.col("h.corrected").alias("corrected_home"),
        F.col("a.corrected").alias("corrected_away"),
    )


def score_discrepancies(scores: DataFrame) -> DataFrame:
    """Scores rows whose reported score differs from the derived one."""
    r, d = F.col("reported_score"), F.col("derived_score")
    return scores.where(r.isNotNull() & d.isNotNull() & (r != d)).select(
        "match_id", "team_id", "reported_score", "derived_score", (r - d).alias("gap"), "is_score_swapped"
    )
