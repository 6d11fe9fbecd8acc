"""Strength ratings of all teams on one scale.

The ratings solve a least-squares problem with one unknown per team. Teams and their
meetings stay in Spark tables; each step of the solver is one join and one sum over
the meetings, and only three totals reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rating of an average team.
AVERAGE = 100.0
#: Largest error of any strength, in match points.
TOLERANCE = 1e-4


def team_strengths(scored: DataFrame, stage: Callable[[DataFrame], DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """Strength of each team, and what playing at home is worth, in match points.

    ``scored`` holds one row per match with both sides and scores. A match is expected to
    end with the home advantage plus the difference of the strengths as its margin; the
    strengths and the advantage minimise the squared errors plus the squared strengths,
    which keeps a team with few matches near the average. ``stage`` stores a table and
    reads it back.

    The home advantage is eliminated first. Conjugate gradients, scaled by each team's
    number of matches, find the strengths. No eigenvalue of the problem is below 1, so the
    length of the remaining residual bounds the error of every strength."""
    margin = F.col("hs") - F.col("as")
    played = scored.where(margin.isNotNull())
    sides = played.select(F.inline(F.array(*[
        F.struct(F.col(f"{own}.team_id").alias("team_id"), F.col(f"{other}.team_id").alias("opponent"),
                 (sign * margin).alias("margin"), F.lit(sign).alias("home"))
        for own, other, sign in (("h", "a", 1), ("a", "h", -1))
    ])))
    meetings = stage(sides.groupBy("team_id", "opponent").agg(
        F.count(F.lit(1)).alias("times"), F.sum("margin").alias("margin"), F.sum("home").alias("home")
    ))
    teams = stage(meetings.groupBy("team_id").agg(
        F.sum("times").alias("matches"), F.sum("margin").alias("margin"), F.sum("home").alias("home")
    ))
    # every match counts once for each side
    matches = (teams.agg(F.sum("matches")).first()[0] or 0) / 2
    if not matches:
        return teams.select("team_id", "matches", F.lit(AVERAGE).alias("rating"), F.lit(0.0).alias("home_advantage"))
    home_margin = played.agg(F.sum(margin)).first()[0]

    def with_product(state: DataFrame) -> DataFrame:
        """Adds ``w``, the matrix times ``u`` but for the share of the home advantage."""
        others = meetings.join(state.select(F.col("team_id").alias("opponent"), "u"), "opponent")
        sums = others.groupBy("team_id").agg(F.sum(F.col("times") * F.col("u")).alias("_others"))
        return state.join(sums, "team_id").select("*", ((F.col("matches") + 1) * F.col("u") - F.col("_others")).alias("w")).drop("_others")

    residual = F.col("margin") - F.col("home") * (home_margin / matches)
    state = stage(with_product(teams.select(
        "team_id", "matches", "home", F.lit(0.0).alias("x"), residual.alias("r"), F.lit(0.0).alias("p"), F.lit(0.0).alias("s"),
        (residual / (F.col("matches") + 1)).alias("u"),
    )))
    last_gamma = last_alpha = None
    while True:
        gamma, product, home, square, advantage = state.agg(
            F.sum(F.col("r") * F.col("u")), F.sum(F.col("w") * F.col("u")), F.sum(F.col("home") * F.col("u")),
            F.sum(F.col("r") * F.col("r")), F.sum(F.col("home") * F.col("x")),
        ).first()
        if square <= tolerance**2:
            return state.select(
                "team_id", "matches", (F.lit(AVERAGE) + F.col("x")).alias("rating"), F.lit((home_margin - advantage) / matches).alias("home_advantage")
            )
        beta = gamma / last_gamma if last_gamma else 0.0
        delta = product - home**2 / matches
        alpha = gamma / (delta - beta * gamma / last_alpha if last_alpha else delta)
        step = state.withColumn("p", F.col("u") + beta * F.col("p")).withColumn(
            "s", F.col("w") - F.col("home") * (home / matches) + beta * F.col("s")
        ).withColumn("x", F.col("x") + alpha * F.col("p")).withColumn("r", F.col("r") - alpha * F.col("s"))
        state = stage(with_product(step.withColumn("u", F.col("r") / (F.col("matches") + 1)).drop("w")))
        last_gamma, last_alpha = gamma, alpha
