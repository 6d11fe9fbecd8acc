"""Rule parameters with their default values.

Everything that a league or season could change lives here as frozen
dataclasses, so jobs take them as arguments instead of hard-coding them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class SeasonScope:
    """Which matches belong to the extract.

    ``start`` and ``end`` are kickoff instants as ``YYYY-MM-DD HH:MM:SS`` text,
    both inclusive (the end is midnight, so a match on the last day after
    midnight is out of scope).
    """

    competition_id: str = "5e0d7a3c"
    start: str = "2025-08-01 00:00:00"
    end: str = "2026-07-01 00:00:00"


@dataclass(frozen=True)
class ScoringRules:
    """How scores are derived from scoring events and how points are awarded."""

    # points per try, conversion, penalty goal and drop goal
    try_points: int = 5
    conversion_points: int = 2
    penalty_goal_points: int = 3
    drop_goal_points: int = 3
    # largest gap between a reported and a derived score still read as "the same"
    swap_tolerance: float = 2.0
    win_points: int = 4
    draw_points: int = 2
    loss_points: int = 0
    # a loss by at most this many points earns the losing bonus point
    losing_bonus_margin: float = 7.0
    # this many tries (penalty tries included) earn the try bonus point
    try_bonus_threshold: float = 4.0
    # penalty tries count towards the try bonus but not towards the derived score
    penalty_tries_in_bonus: bool = True


@dataclass(frozen=True)
class CalendarSpan:
    """Days covered by the date dimension, both ends inclusive."""

    start: date = date(2025, 1, 1)
    end: date = date(2026, 12, 31)


@dataclass(frozen=True)
class PlayerRules:
    """Known errors in the landed player files.

    ``exclusions``: (column, player_id, value) - drop a row when its player_id
    and that column both equal the rule; columns are ``team_id`` or ``name``.
    ``corrections``: (player_id, wrong name, right name); the first match wins.
    ``patches``: (wrong name, team label, right name) used to rewrite the raw
    player table.
    """

    exclusions: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)
    corrections: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)
    patches: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)


DEFAULT_SCOPE = SeasonScope()
DEFAULT_SCORING = ScoringRules()
DEFAULT_CALENDAR = CalendarSpan()
# Known errors of the public match-data source, as curated for the 2025/26
# season: two rows to exclude, three names to correct and one raw-table patch.
KNOWN_SOURCE_FIXES = PlayerRules(
    exclusions=(
        ("team_id", "5fbe8077", "30ca1553"),
        ("name", "96ac148c", "Tom Gordon"),
    ),
    corrections=(
        ("0fb75fc2", "Ollie Callan", "Ollie Allan"),
        ("54bc2b1c", "George Barton", "George Martin"),
        ("2b69c803", "Tom Gordon", "Thomas Gordon"),
    ),
    patches=(("Sam Grahamslaw", "Northampton", "Sam Graham"),),
)

DEFAULT_PLAYER_RULES = KNOWN_SOURCE_FIXES
