"""Dimensions of the star schema.

Keys are MD5-based surrogate keys of the natural id, recomputed wherever a
table needs them, so the fact and the dimensions can be built in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tryline.config import DEFAULT_CALENDAR, CalendarSpan
from tryline.functions.columns import calendar_parts, date_key, short_name, surrogate_key
from tryline.operators.players import modal_attributes, position_counts, top_positions

UNKNOWN_POSITION = -1


def dim_stadium(ref_stadium: DataFrame) -> DataFrame:
    """Every curated stadium with its key."""
    return ref_stadium.select(surrogate_key("stadium_id").alias("stadium_key"), *ref_stadium.columns)


def dim_position(ref_position: DataFrame) -> DataFrame:
    """The curated positions, the unknown row included."""
    return ref_position.select(
        "position_id", "position", "position_description", "position_group", "position_unit", "shirt_number"
    )


def team_key_lookup(ref_team: DataFrame) -> DataFrame:
    """Team key of each curated club with its source id."""
    return ref_team.select("team_id", "source_team_id", surrogate_key("team_id").alias("team_key"))


def dim_team(ref_team: DataFrame, ref_stadium: DataFrame) -> DataFrame:
    """Curated clubs with key, short name and primary home stadium key.

    The stadium condition sits in the join, so a club without a primary home
    keeps its row with a NULL stadium key."""
    homes = ref_stadium.where(F.col("venue_type") == "Primary Home").select(
        F.col("club_name").alias("team_name"), "stadium_id"
    )
    joined = ref_team.join(homes, "team_name", "left")
    passthrough = [
        "nickname", "short_code", "year_formed", "squad_size", "club_captain", "mascot_name",
        "mascot_description", "home_shirt_details", "away_shirt_details", "third_strip_details",
        "kit_manufacturer", "main_shirt_sponsor", "premiership_titles", "last_premiership_title",
        "european_champions_cup_titles", "social_media_handle", "official_website", "chairperson",
        "director_of_rugby", "head_coach",
    ]
    return joined.select(
        surrogate_key("team_id").alias("team_key"),
        "team_id",
        "team_name",
        short_name("team_name").alias("team_name_short"),
        *passthrough,
        surrogate_key("stadium_id").alias("home_stadium_key"),
    )


def round_days(ref_rounds: DataFrame) -> DataFrame:
    """One row per day of each round, ends inclusive; a round that ends
    before it starts covers no day."""
    days = F.when(
        F.col("start_date") <= F.col("end_date"), F.sequence("start_date", "end_date")
    )
    return ref_rounds.select(
        "round_id", "season", "competition", "round_type", F.explode(days).alias("date_day")
    ).withColumn("date_id", date_key("date_day"))


def date_spine(spark: SparkSession, calendar: CalendarSpan = DEFAULT_CALENDAR) -> DataFrame:
    """Every day of the calendar span."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(calendar.start.isoformat()).cast("date"), F.lit(calendar.end.isoformat()).cast("date"))
        ).alias("date_day")
    )


def dim_date(spark: SparkSession, ref_rounds: DataFrame, calendar: CalendarSpan = DEFAULT_CALENDAR) -> DataFrame:
    """Calendar days with their parts and the rounds that cover them. A day
    in no round keeps one row with NULL round columns; a day in several
    rounds gets one row per round."""
    days = date_spine(spark, calendar)
    rounds = round_days(ref_rounds).drop("date_id")
    joined = days.join(rounds, "date_day", "left")
    return joined.select(
        date_key("date_day").alias("date_id"),
        "date_day",
        *calendar_parts("date_day"),
        "round_id",
        "season",
        "competition",
        "round_type",
    )


def dim_player(positioned: DataFrame, ref_position: DataFrame, ref_team: DataFrame) -> DataFrame:
    """One row per positioned player: modal name, modal club key and the keys
    of the three most played positions (-1 when unknown or absent)."""
    attrs = modal_attributes(positioned)
    top = top_positions(position_counts(positioned), 3)
    ids = ref_position.select("position", "position_id")
    keyed = top.join(ids, "position", "left").withColumn(
        "position_key", F.coalesce(F.col("position_id"), F.lit(UNKNOWN_POSITION).cast("long"))
    )

    def rank_key(i: int):
        return F.max(F.when(F.col("position_rank") == i, F.col("position_key")))

    pivoted = keyed.groupBy("player_id").agg(
        rank_key(1).alias("_p1"), rank_key(2).alias("_p2"), rank_key(3).alias("_p3")
    )
    clubs = ref_team.select(F.col("source_team_id").alias("team_id"), F.col("team_id").alias("_slug"))
    joined = attrs.join(pivoted, "player_id", "left").join(clubs, "team_id", "left")
    unknown = F.lit(UNKNOWN_POSITION).cast("long")
    return joined.select(
        surrogate_key("player_id").alias("player_key"),
        "player_id",
        "name",
        surrogate_key("_slug").alias("team_key"),
        F.coalesce("_p1", unknown).alias("primary_position_key"),
        F.coalesce("_p2", unknown).alias("secondary_position_key"),
        F.coalesce("_p3", unknown).alias("tertiary_position_key"),
    )
