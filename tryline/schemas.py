"""Declared schemas of the landed tables and lookups.

Reading with a declared schema keeps type drift in one file from silently
changing a whole table, and lets Spark skip schema inference.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 36 team measures of a landed team file, in file order.
TEAM_MEASURES = [
    "tries", "penalty_tries", "conversions", "penalty_goals", "drop_goals",
    "red_cards", "yellow_cards", "entries_22m", "conversion_22m", "line_breaks",
    "carries", "kicks", "post_contact_metres", "dominant_tackles", "tackles_made",
    "tackles_missed", "turnovers_won", "tackle_turnover", "tackle_offload_allowed",
    "ruck_speed_0_3_pct", "ruck_speed_3_6_pct", "ruck_speed_6_plus_pct",
    "rucks_won", "clean_breaks", "lineouts_won", "passes", "penalties_conceded",
    "possession", "total_scrums", "scrums_won", "tackles", "total_lineouts",
    "metres_carried", "try_assists", "turnovers", "offloads",
]

# Text columns of a landed player file, in file order (before game_date).
PLAYER_TEXT = [
    "player_id", "name", "player_name", "team", "team_id", "team_vs",
    "team_vs_id", "position", "match_id", "competition", "competition_id",
    "want_team", "want_teamvs",
]

# The 43 per-appearance measures of a landed player file, in file order.
PLAYER_MEASURES = [
    "weight_kg", "height_cm", "carries", "carries_per_minute", "metres_carried",
    "meters_run", "runs", "line_breaks", "clean_breaks", "defenders_beaten",
    "offloads", "offload", "passes", "try_assists", "tries", "points", "kicks",
    "kicks_from_hand", "kick_percent_success", "conversion_goals",
    "penalty_goals", "drop_goals_converted", "tackles_made", "tackles_completed",
    "tackles_missed", "missed_tackles", "dominant_tackles",
    "total_tackles_per_minute", "tackles", "lineouts_won", "lineout_won_steal",
    "total_lineouts", "mauls_won", "rucks_won", "ruck_turnovers", "turnovers_won",
    "turnovers_lost", "turnovers_conceded", "turnover_knock_on",
    "penalties_conceded", "total_free_kicks_conceded", "red_cards", "yellow_cards",
]


def _s(name: str) -> StructField:
    return StructField(name, StringType())


def _d(name: str) -> StructField:
    return StructField(name, DoubleType())


def _l(name: str) -> StructField:
    return StructField(name, LongType())


MATCH_REGISTRY = StructType([
    _s("match_id"), _s("home_team"), _s("away_team"),
    StructField("date", TimestampNTZType()),
])

MATCH_DETAILS = StructType([
    _s("match_id"), _l("file_row"), _s("date"), _s("home_team_id"), _s("home_team"),
    _d("home_score"), _s("away_team_id"), _s("away_team"), _d("away_score"),
    _s("venue_id"), _s("competition_id"), _s("competition"), _l("season"),
    _s("kickoff_time"),
])

TEAM_HISTORY = StructType(
    [_s("team_id"), _s("match_id"), StructField("players", ArrayType(StringType()))]
    + [_d(m) for m in TEAM_MEASURES]
)

PLAYER_HISTORY = StructType(
    [_s(c) for c in PLAYER_TEXT] + [_l("game_date")] + [_d(m) for m in PLAYER_MEASURES]
)

REF_TEAM = StructType([
    _s("team_id"), _s("team_name"), _s("nickname"), _s("short_code"),
    _l("year_formed"), _l("squad_size"), _s("club_captain"), _s("mascot_name"),
    _s("mascot_description"), _s("home_shirt_details"), _s("away_shirt_details"),
    _s("third_strip_details"), _s("kit_manufacturer"), _s("main_shirt_sponsor"),
    _l("premiership_titles"), _s("last_premiership_title"),
    _l("european_champions_cup_titles"), _s("social_media_handle"),
    _s("official_website"), _s("chairperson"), _s("director_of_rugby"),
    _s("head_coach"), _s("source_team_id"),
])

REF_TEAM_NAME_MAPPING = StructType([_s("source_team_name"), _s("team_id")])
REF_VENUE_TEAM_MAPPING = StructType([_s("venue_id"), _s("team_id")])
REF_MATCH_HOME_TEAM_OVERRIDE = StructType([_s("match_id"), _s("team_id")])

REF_STADIUM = StructType([
    _s("stadium_id"), _s("club_name"), _s("stadium_name"), _s("nickname"),
    _s("venue_type"), _s("city"), _s("county"), _s("postcode"), _s("address"),
    _d("latitude"), _d("longitude"), _l("capacity"), _s("pitch_surface"),
    _l("year_opened"),
])

REF_POSITION = StructType([
    _l("position_id"), _s("position"), _s("position_description"),
    _s("position_group"), _s("position_unit"), _s("shirt_number"),
])

REF_ROUNDS = StructType([
    _l("round_id"), _s("season"), _s("competition"), _s("round_type"),
    StructField("start_date", DateType()), StructField("end_date", DateType()),
])

TABLE_SCHEMAS: dict[str, StructType] = {
    "match_registry": MATCH_REGISTRY,
    "match_details": MATCH_DETAILS,
    "team_history": TEAM_HISTORY,
    "player_history": PLAYER_HISTORY,
    "ref_team": REF_TEAM,
    "ref_team_name_mapping": REF_TEAM_NAME_MAPPING,
    "ref_venue_team_mapping": REF_VENUE_TEAM_MAPPING,
    "ref_match_home_team_override": REF_MATCH_HOME_TEAM_OVERRIDE,
    "ref_stadium": REF_STADIUM,
    "ref_position": REF_POSITION,
    "ref_rounds": REF_ROUNDS,
}

# Columns of the season match table, in published order.
SEASON_MATCH_COLUMNS = [
    "match_id", "date", "home_team_id", "home_team", "home_score", "away_team_id",
    "away_team", "away_score", "venue_id", "competition_id", "competition",
    "season", "kickoff_time",
]

# Columns of the raw season player table, in published order.
PLAYER_COLUMNS = PLAYER_TEXT + ["game_date"] + PLAYER_MEASURES
