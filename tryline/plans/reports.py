"""Season reports and whole-history audits, as queries over a folder.

Each function takes ``(spark, base_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tryline.config import DEFAULT_SCORING
from tryline.operators import clubs, coverage, history, players, ratings, reports, scouting
from tryline.plans.season import Season


def league_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season standings per club."""
    return reports.league_table(Season(spark, base_dir).results)


def league_table_without_penalty_try_bonus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season standings with penalty tries left out of the try bonus, to
    size how much counting them changes the table."""
    rules = replace(DEFAULT_SCORING, penalty_tries_in_bonus=False)
    return reports.league_table(Season(spark, base_dir, scoring_rules=rules).results)


def standings_by_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative league points per club after each league round."""
    s = Season(spark, base_dir)
    return reports.standings_by_round(s.results, s.tables.ref_rounds)


def team_season_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season sums of the team measures per club."""
    return reports.team_season_totals(Season(spark, base_dir).team_match_stats)


def home_away_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each club's results at home and away."""
    return reports.home_away_record(Season(spark, base_dir).results)


def head_to_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record between every pair of clubs that met."""
    return reports.head_to_head(Season(spark, base_dir).results)


def team_form(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each club's last five results."""
    return reports.team_form(Season(spark, base_dir).results)


def discipline_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards and penalties conceded per club."""
    return reports.discipline_table(Season(spark, base_dir).team_match_stats)


def player_season_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season totals per player."""
    return players.player_season_totals(Season(spark, base_dir).stg_player_stats)


def top_try_scorers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The season's leading try scorers (ties at the cut all kept)."""
    s = Season(spark, base_dir)
    return reports.top_try_scorers(players.player_season_totals(s.stg_player_stats), s.dim_player)


def player_team_tries_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team tries that differ from the sum of the players' tries."""
    s = Season(spark, base_dir)
    return reports.player_team_tries_check(s.season_team_stats, s.season_player_stats)


def player_scouting_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each player's averages and their standing in the position group."""
    s = Season(spark, base_dir)
    return scouting.player_scouting_profile(s.fact_player_match, s.dim_player, s.tables.ref_position)


def team_scouting_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each club's averages at home, away and in all, against the league."""
    return scouting.team_scouting_profile(Season(spark, base_dir).team_match_stats)


def season_stats_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which team and player rows the season's matches lack."""
    s = Season(spark, base_dir)
    return coverage.season_stats_coverage(s.season_matches, s.tables.team_history, s.season_player_stats)


def lookup_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clubs that the season's matches tie to each raw team name and venue."""
    s = Season(spark, base_dir)
    t = s.tables
    return coverage.lookup_evidence(s.season_matches, t.ref_team, t.ref_team_name_mapping, t.ref_venue_team_mapping)


def penalty_try_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the tries measure includes penalty tries, per competition."""
    t = Season(spark, base_dir).tables
    return history.penalty_try_audit(t.match_registry, t.match_details, t.team_history)


def league_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standings of every competition and season."""
    return history.league_history(Season(spark, base_dir).scored_matches)


def winning_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which team measures go with winning in each competition."""
    s = Season(spark, base_dir)
    return history.winning_factors(s.scored_matches, s.tables.team_history)


def team_strength_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All teams of the registry rated on one scale."""
    s = Season(spark, base_dir)
    return ratings.team_strengths(s.write_step(s.scored_matches), s.write_step)


def club_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The club of every source team id."""
    s = Season(spark, base_dir)
    t = s.tables
    return clubs.club_identities(t.match_details, t.team_history, t.ref_team, s.write_step)


def completed_team_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The season's team stats with gaps filled from duplicates and players."""
    return Season(spark, base_dir).completed_team_stats


def same_day_double_appearances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player ids seen for two clubs on one day."""
    return players.same_day_double_appearances(Season(spark, base_dir).tables.player_history)


def player_club_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every club of each player over the whole career."""
    return players.player_club_history(Season(spark, base_dir).tables.player_history)


def player_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players whose rows carry more than one spelling of their name."""
    return players.player_name_variants(Season(spark, base_dir).tables.player_history)


def competition_season_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match counts per competition and calendar year."""
    t = Season(spark, base_dir).tables
    return history.competition_season_matches(t.match_registry, t.match_details)


def competition_score_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per competition: stats coverage and score disagreements."""
    t = Season(spark, base_dir).tables
    return history.competition_score_audit(t.match_registry, t.match_details, t.team_history)


def approx_players_per_competition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct players per competition."""
    return history.approx_players_per_competition(Season(spark, base_dir).tables.player_history)
