"""The season model: every derived table of the extract and the team-match
star schema, built from one folder of landed tables.

Most properties are lazy DataFrames. The few steps that many others read
(in-window candidate rows, season matches, the squad roster, season player
rows, side rows and side results) are materialised once when first used, which cuts the
lineage: later plans start from the stored rows instead of repeating the
whole history scan in every branch. With a checkpoint folder configured
(``spark.checkpoint.dir``) each is written there once as a Parquet table
and read back, which survives the loss of executors and gives the planner
real sizes for its join choices; otherwise they are persisted to memory and
local disk and recomputed from lineage if lost.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tryline.config import (
    DEFAULT_CALENDAR,
    DEFAULT_PLAYER_RULES,
    DEFAULT_SCOPE,
    DEFAULT_SCORING,
    CalendarSpan,
    PlayerRules,
    ScoringRules,
    SeasonScope,
)
from tryline.operators import completion, dimensions, history, ingest, matches, players, scoring, scouting
from tryline.schemas import SEASON_MATCH_COLUMNS
from tryline.session import checkpoint_dir, warehouse_dir
from tryline.sources.files import materialize
from tryline.sources.tables import Tables


class Season:
    """All derived tables of one season, from the tables in ``base_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        scope: SeasonScope = DEFAULT_SCOPE,
        scoring_rules: ScoringRules = DEFAULT_SCORING,
        player_rules: PlayerRules = DEFAULT_PLAYER_RULES,
        calendar: CalendarSpan = DEFAULT_CALENDAR,
        materialize: str = "auto",
    ):
        self.spark = spark
        self.tables = Tables(spark, base_dir)
        self.scope = scope
        self.scoring_rules = scoring_rules
        self.player_rules = player_rules
        self.calendar = calendar
        if materialize == "auto":
            materialize = "checkpoint" if checkpoint_dir(spark) else "persist"
        if materialize not in ("checkpoint", "persist", "none"):
            raise ValueError(f"unknown materialize mode {materialize!r}")
        self.materialize = materialize
        self._stored: list[DataFrame] = []
        self._run_dir: str | None = None
        self._steps = 0

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialise a step that many plans read (see module docs)."""
        if self.materialize == "checkpoint":
            return self.write_step(df)
        if self.materialize == "persist":
            stored = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._stored.append(stored)
            return stored
        return df

    def write_step(self, df: DataFrame) -> DataFrame:
        """Write a step as a table and read it back, in any mode. Loops need this: their
        plans would double with every turn if steps were only persisted."""
        if self._run_dir is None:
            root = checkpoint_dir(self.spark) or f"{warehouse_dir(self.spark).rstrip('/')}/tryline/steps"
            self._run_dir = f"{root.rstrip('/')}/tryline-{uuid.uuid4().hex}"
        self._steps += 1
        path = f"{self._run_dir}/step-{self._steps}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    @property
    def table_root(self) -> str:
        """Folder of this library's stored tables."""
        return f"{warehouse_dir(self.spark).rstrip('/')}/tryline/tables"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Publish a table of this season under the warehouse, release the
        staged steps and return the stored table."""
        try:
            return materialize(df, name, "table", self.table_root)
        finally:
            self.release()

    def release(self) -> None:
        """Drop persisted steps from the cache and remove the checkpoint
        tables this model wrote. DataFrames derived from them must not be
        used afterwards."""
        for df in self._stored:
            df.unpersist()
        self._stored.clear()
        if self._run_dir is not None:
            jvm = self.spark.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(self._run_dir)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._run_dir = None

    # ---- ingest -------------------------------------------------------
    @cached_property
    def candidate_rows(self) -> DataFrame:
        t = self.tables
        return self.stage(ingest.candidate_rows(t.match_registry, t.match_details, self.scope))

    @cached_property
    def labelled(self) -> DataFrame:
        return ingest.labelled_matches(self.candidate_rows, self.scope)

    @cached_property
    def rescue_candidates(self) -> DataFrame:
        return ingest.rescue_candidates(self.candidate_rows, ingest.member_ids(self.tables.ref_team))

    @cached_property
    def season_rows(self) -> DataFrame:
        """Season matches with the raw file date and a rescue flag."""
        return self.stage(ingest.combine_season_rows(self.labelled, self.rescue_candidates, self.scope))

    @cached_property
    def season_matches(self) -> DataFrame:
        return self.season_rows.select(*SEASON_MATCH_COLUMNS)

    @cached_property
    def participants(self) -> DataFrame:
        return ingest.season_participants(self.season_matches)

    @cached_property
    def season_team_stats(self) -> DataFrame:
        return ingest.season_team_stats(self.tables.team_history_clean, self.season_matches)

    @cached_property
    def roster(self) -> DataFrame:
        return self.stage(ingest.squad_roster(self.tables.team_history, self.participants))

    @cached_property
    def scoped_player_rows(self) -> DataFrame:
        """Season player rows straight from the landed table, for a single reader."""
        return ingest.season_player_stats(self.tables.player_history_clean, self.roster, self.season_matches)

    @cached_property
    def season_player_stats(self) -> DataFrame:
        return self.stage(self.scoped_player_rows)

    # ---- side rows ----------------------------------------------------
    @cached_property
    def resolved(self) -> DataFrame:
        t = self.tables
        return matches.resolve_sides(
            self.season_matches,
            t.ref_team_name_mapping,
            t.ref_venue_team_mapping,
            t.ref_match_home_team_override,
        )

    @cached_property
    def kept_matches(self) -> DataFrame:
        return matches.dedup_fixtures(self.resolved)

    @cached_property
    def mirrors(self) -> DataFrame:
        return matches.mirrored_duplicates(self.resolved)

    @cached_property
    def side_rows(self) -> DataFrame:
        sides = matches.unpivot_sides(self.kept_matches)
        return self.stage(matches.attach_team_stats(sides, self.season_team_stats))

    @cached_property
    def team_match_stats(self) -> DataFrame:
        return matches.team_match_stats(self.side_rows)

    @cached_property
    def completed_team_stats(self) -> DataFrame:
        shadowed = ingest.shadowed_rescues(self.rescue_candidates, self.labelled)
        t = self.tables
        return completion.completed_team_stats(
            self.kept_matches, completion.duplicate_ids(self.mirrors, shadowed), t.team_history_clean, t.player_history_clean
        )

    # ---- all history --------------------------------------------------
    @cached_property
    def scored_matches(self) -> DataFrame:
        """Every fixture of every competition with its corrected scores."""
        t = self.tables
        return history.scored_matches(
            t.match_registry, t.match_details, t.team_history, t.ref_team, t.ref_venue_team_mapping, self.scoring_rules
        )

    # ---- scores and points -------------------------------------------
    @cached_property
    def pairs(self) -> DataFrame:
        return scoring.score_pairs(self.team_match_stats, self.scoring_rules)

    @cached_property
    def results(self) -> DataFrame:
        return self.stage(scoring.side_results(self.team_match_stats, self.pairs, self.scoring_rules))

    @cached_property
    def team_match_scores(self) -> DataFrame:
        return scoring.team_match_scores(self.results)

    @cached_property
    def team_match_points(self) -> DataFrame:
        return scoring.team_match_points(self.results)

    @cached_property
    def fact_team_match(self) -> DataFrame:
        return scoring.fact_team_match(self.results)

    # ---- players and dimensions --------------------------------------
    @cached_property
    def stg_player_stats(self) -> DataFrame:
        return players.clean_player_stats(self.season_player_stats, self.player_rules)

    @cached_property
    def positioned(self) -> DataFrame:
        return players.positioned_rows(self.stg_player_stats)

    @cached_property
    def dim_player(self) -> DataFrame:
        t = self.tables
        return dimensions.dim_player(self.positioned, t.ref_position, t.ref_team)

    @cached_property
    def fact_player_match(self) -> DataFrame:
        t = self.tables
        return scouting.fact_player_match(self.stg_player_stats, self.resolved, t.ref_team, t.ref_position)

    @cached_property
    def dim_team(self) -> DataFrame:
        return dimensions.dim_team(self.tables.ref_team, self.tables.ref_stadium)

    @cached_property
    def dim_stadium(self) -> DataFrame:
        return dimensions.dim_stadium(self.tables.ref_stadium)

    @cached_property
    def dim_position(self) -> DataFrame:
        return dimensions.dim_position(self.tables.ref_position)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.tables.ref_rounds, self.calendar)

    def marts(self) -> dict[str, DataFrame]:
        return {
            "fact_team_match": self.fact_team_match,
            "dim_player": self.dim_player,
            "dim_team": self.dim_team,
            "dim_stadium": self.dim_stadium,
            "dim_position": self.dim_position,
            "dim_date": self.dim_date,
        }
