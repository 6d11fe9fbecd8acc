"""Whole-history audits across all competitions and seasons.

These read every landed row, so they are built as keyed aggregates and
equi-joins on match ids: the work spreads by match or competition with
map-side partial aggregation, and no competition's rows gather in one task.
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
    nan_to_null,
    ordered_pair,
    round_half_away,
    total_points,
    total_tries,
    try_bonus,
)
from tryline.operators.ingest import first_file_rows
from tryline.schemas import TEAM_MEASURES


def registry_first_rows(registry: DataFrame, details: DataFrame) -> DataFrame:
    """First file row of every registry match, dated by the registry."""
    reg = registry.select("match_id", F.col("date").alias("_reg_date")).dropDuplicates(["match_id"])
    first = first_file_rows(details).drop("date")
    return first.join(reg, "match_id", "inner").withColumnRenamed("_reg_date", "date")


def competition_season_matches(registry: DataFrame, details: DataFrame) -> DataFrame:
    """Matches per competition and calendar year of the registry date."""
    rows = registry_first_rows(registry, details)
    scored = nan_to_null("home_score").isNotNull() & nan_to_null("away_score").isNotNull()
    return rows.groupBy("competition_id", F.year("date").cast("long").alias("year")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(scored).cast("long").alias("with_scores"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def competition_score_audit(
    registry: DataFrame, details: DataFrame, team_history: DataFrame, rules: ScoringRules = DEFAULT_SCORING
) -> DataFrame:
    """Per competition: matches, matches with derived scores for both sides,
    and how many disagree with or exchange the reported scores."""
    rows = registry_first_rows(registry, details).select(
        "match_id", "competition_id", "home_team_id", "away_team_id",
        nan_to_null("home_score").alias("rh"), nan_to_null("away_score").alias("ra"),
    )
    derived = team_history.select(
        "match_id", "team_id",
        derived_score(
            nan_to_null("tries"), nan_to_null("conversions"), nan_to_null("penalty_goals"),
            nan_to_null("drop_goals"), rules,
        ).alias("d"),
    ).groupBy("match_id", "team_id").agg(F.min("d").alias("d"))
    home = derived.select("match_id", F.col("team_id").alias("home_team_id"), F.col("d").alias("dh"))
    away = derived.select("match_id", F.col("team_id").alias("away_team_id"), F.col("d").alias("da"))
    joined = rows.join(home, ["match_id", "home_team_id"], "left").join(away, ["match_id", "away_team_id"], "left")
    both = F.col("dh").isNotNull() & F.col("da").isNotNull()
    rh, ra, dh, da = F.col("rh"), F.col("ra"), F.col("dh"), F.col("da")
    mismatch = both & F.coalesce((rh != dh) | (ra != da), F.lit(False))
    exchanged = both & F.coalesce((rh == da) & (ra == dh) & (rh != ra), F.lit(False))
    return joined.groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(both).cast("long").alias("both_stats"),
        F.count_if(mismatch).cast("long").alias("mismatched"),
        F.count_if(exchanged).cast("long").alias("exchanged"),
    )


def approx_players_per_competition(player_history: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """Estimated distinct players and exact rows per competition.

    HyperLogLog++ sketches merge map-side, so the estimate costs a fixed
    amount of memory per competition whatever its size."""
    return player_history.groupBy("competition_id").agg(
        F.approx_count_distinct("player_id", relative_error).alias("players"),
        F.count(F.lit(1)).alias("rows"),
    )


def _side(prefix: str) -> F.Column:
    return F.struct(
        F.lit(prefix).alias("side"), F.col(f"{prefix}_team_id").alias("team_id"),
        nan_to_null(f"{prefix}_score").alias("reported"),
    )


def _one_row_per_side(team_history: DataFrame, measures: list[str]) -> DataFrame:
    """The measures of each match and team, copies counting once, NaN as NULL."""
    values = team_history.select("match_id", "team_id", F.struct(*[nan_to_null(m).alias(m) for m in measures]).alias("_m"))
    return values.groupBy("match_id", "team_id").agg(F.min("_m").alias("_m")).select("match_id", "team_id", "_m.*")


#: Team measures that scores and try bonuses follow from.
SCORING_MEASURES = ["tries", "penalty_tries", "conversions", "penalty_goals", "drop_goals"]


def penalty_try_audit(
    registry: DataFrame, details: DataFrame, team_history: DataFrame, rules: ScoringRules = DEFAULT_SCORING
) -> DataFrame:
    """Per competition: do reported scores say that the tries measure leaves penalty
    tries out (``separate``), or that it counts them (``included``)?

    A side with penalty tries shows it by the gap between its reported score and the
    one derived from its other scoring: the whole worth of a penalty try, or at most
    its conversion. ``bonus_depends`` counts sides whose try bonus hangs on the answer."""
    worth = rules.try_points + rules.conversion_points
    stats = _one_row_per_side(team_history.where(nan_to_null("penalty_tries") > 0), SCORING_MEASURES)
    sides = registry_first_rows(registry, details).select("match_id", "competition_id", F.inline(F.array(_side("home"), _side("away"))))
    gap = F.col("reported") - derived_score(rules=rules)
    awarded, tries = F.col("penalty_tries"), F.col("tries")
    rows = stats.join(sides, ["match_id", "team_id"]).where(F.col("reported").isNotNull() & tries.isNotNull())
    separate = gap == worth * awarded
    included = (gap == rules.conversion_points * awarded) | (gap == 0)
    return rows.groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("sides"),
        F.count_if(separate).alias("separate"),
        F.count_if(included).alias("included"),
        F.count_if(~separate & ~included).alias("unclear"),
        F.count_if((tries < rules.try_bonus_threshold) & (tries + awarded >= rules.try_bonus_threshold)).alias("bonus_depends"),
    )


def distinct_fixtures(matches: DataFrame, venues: DataFrame, ref_team: DataFrame) -> DataFrame:
    """One match row per fixture of a competition: of rows with equal date, sides and
    scores in either order, the one whose home side owns the venue, then the smallest id."""
    owners = venues.join(ref_team.select("team_id", "source_team_id"), "team_id").groupBy("venue_id").agg(
        F.min("source_team_id").alias("_owner")
    )
    teams, scores = ordered_pair("home_team_id", "away_team_id"), ordered_pair(round_half_away("home_score"), round_half_away("away_score"))
    away_from_home = ~F.coalesce(F.col("home_team_id") == F.col("_owner"), F.lit(False))
    rest = [c for c in matches.columns if c != "match_id"]
    kept = matches.join(owners, "venue_id", "left").groupBy(
        "competition_id", "date", *[c.alias(f"_g{i}") for i, c in enumerate((*teams, *scores))]
    ).agg(F.min(F.struct(away_from_home.alias("_away"), "match_id", *[F.col(c).alias(f"_{c}") for c in rest])).alias("_kept"))
    return kept.select("_kept.match_id", *[F.col(f"_kept._{c}").alias(c) for c in rest])


def scored_matches(
    registry: DataFrame, details: DataFrame, team_history: DataFrame, ref_team: DataFrame, venues: DataFrame,
    rules: ScoringRules = DEFAULT_SCORING,
) -> DataFrame:
    """Every fixture of every competition once, with its season (August to July), both
    sides (``h`` and ``a``) and their corrected scores (``hs`` and ``as``).

    Both sides of a match are folded into one row, so opponents need no join of the
    sides with themselves."""
    rows = registry_first_rows(registry, details).where(
        F.col("competition_id").isNotNull() & (F.col("home_team_id") != F.col("away_team_id"))
    )
    season = F.year("date") - (F.month("date") < 8).cast("int")
    matches = distinct_fixtures(rows.select(
        "match_id", "competition_id", "date", "venue_id", "home_team_id", "away_team_id",
        nan_to_null("home_score").alias("home_score"), nan_to_null("away_score").alias("away_score"),
    ), venues, ref_team)
    sides = matches.select("match_id", "competition_id", season.cast("long").alias("season"), F.inline(F.array(_side("home"), _side("away"))))
    with_stats = sides.join(_one_row_per_side(team_history, SCORING_MEASURES), ["match_id", "team_id"], "left")
    side = F.struct(
        "team_id", "reported", derived_score(rules=rules).alias("derived"), total_tries("tries", "penalty_tries", rules).alias("tries")
    )
    folded = with_stats.groupBy("match_id", "competition_id", "season").agg(
        F.max(F.when(F.col("side") == "home", side)).alias("h"), F.max(F.when(F.col("side") == "away", side)).alias("a")
    )
    swapped = is_score_swapped("h.reported", "h.derived", "a.reported", "a.derived", rules.swap_tolerance)
    return folded.select(
        "match_id", "competition_id", "season", "h", "a",
        F.when(swapped, F.col("a.reported")).otherwise(F.col("h.reported")).alias("hs"),
        F.when(swapped, F.col("h.reported")).otherwise(F.col("a.reported")).alias("as"),
    )


def league_history(scored: DataFrame, rules: ScoringRules = DEFAULT_SCORING) -> DataFrame:
    """Standings of every competition and season by source team id, from ``scored_matches``."""

    def result(own: str, score: str, other: str) -> F.Column:
        return F.struct(F.col(f"{own}.team_id").alias("team_id"), F.col(f"{own}.tries").alias("tries"),
                        F.col(score).alias("own"), F.col(other).alias("other"))

    results = scored.select("competition_id", "season", F.inline(F.array(result("h", "hs", "as"), result("a", "as", "hs"))))
    own, other = F.col("own"), F.col("other")
    points = match_points(own, other, rules)
    total = total_points(points, losing_bonus(own, other, rules), try_bonus("tries", rules))
    played = own.isNotNull() & other.isNotNull()
    return results.groupBy("competition_id", "season", "team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(played).alias("played"),
        F.count_if(own > other).alias("won"),
        F.count_if(own == other).alias("drawn"),
        F.count_if(own < other).alias("lost"),
        F.coalesce(F.sum(F.when(played, own)), F.lit(0.0)).alias("points_for"),
        F.coalesce(F.sum(F.when(played, other)), F.lit(0.0)).alias("points_against"),
        F.coalesce(F.sum(total), F.lit(0)).cast("long").alias("league_points"),
    )


def winning_factors(scored: DataFrame, team_history: DataFrame) -> DataFrame:
    """Per competition and team measure, over the decided matches that know it for both
    sides: how often the winner had more of it, how often the loser, and both averages.

    Sums and counts combine before the shuffle, so a competition may hold any number
    of matches."""
    home_won = F.col("hs") > F.col("as")
    decided = scored.where(F.col("hs") != F.col("as")).select("match_id", "competition_id", F.inline(F.array(
        F.struct(F.col("h.team_id").alias("team_id"), home_won.alias("won")), F.struct(F.col("a.team_id").alias("team_id"), (~home_won).alias("won"))
    )))
    measures = F.struct(*TEAM_MEASURES)
    pairs = decided.join(_one_row_per_side(team_history, TEAM_MEASURES), ["match_id", "team_id"]).groupBy("match_id", "competition_id").agg(
        F.max(F.when(F.col("won"), measures)).alias("w"), F.max(F.when(~F.col("won"), measures)).alias("l")
    )
    each = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"w.{m}").alias("winner"), F.col(f"l.{m}").alias("loser")) for m in TEAM_MEASURES])
    known = pairs.select("competition_id", F.inline(each)).where(F.col("winner").isNotNull() & F.col("loser").isNotNull())
    return known.groupBy("competition_id", "measure").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("winner") > F.col("loser")).alias("higher_won"),
        F.count_if(F.col("winner") < F.col("loser")).alias("higher_lost"),
        F.avg("winner").alias("winner_average"),
        F.avg("loser").alias("loser_average"),
    )
