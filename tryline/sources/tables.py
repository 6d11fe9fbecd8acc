"""Access to the landed tables of one folder.

Each table is one Parquet dataset ``<base_dir>/<name>.parquet`` (a file or a
directory of part files). Tables are read lazily with their declared schema,
so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tryline.functions.columns import nan_to_null
from tryline.schemas import PLAYER_MEASURES, TABLE_SCHEMAS, TEAM_MEASURES


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def load_seed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a curated lookup kept as a headed CSV file with its declared
    schema. Quoted fields may hold commas, quotes and line breaks; text columns such
    as ``last_premiership_title`` (a year or ``N/A``) and ``shirt_number``
    (``4/5``) stay text as it stands, and empty text is NULL. A row or header that
    does not fit the schema fails the read instead of turning into NULLs."""
    schema = TABLE_SCHEMAS[name]
    rows = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .option("lineSep", "\n")
        .option("escape", '"')
        .csv(path)
    )
    return rows.select(*[
        F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else f.name for f in schema
    ])


def without_nan(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn NaN into NULL in the given double columns, keeping column order."""
    wanted = set(columns)
    return df.select(
        *[nan_to_null(c).alias(c) if c in wanted else c for c in df.columns]
    )


class Tables:
    """The landed tables and curated lookups of one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def match_registry(self) -> DataFrame:
        return self.table("match_registry")

    @cached_property
    def match_details(self) -> DataFrame:
        return self.table("match_details")

    @cached_property
    def team_history(self) -> DataFrame:
        return self.table("team_history")

    @cached_property
    def team_history_clean(self) -> DataFrame:
        """Team files with NaN measures read as NULL."""
        return without_nan(self.team_history, TEAM_MEASURES)

    @cached_property
    def player_history(self) -> DataFrame:
        return self.table("player_history")

    @cached_property
    def player_history_clean(self) -> DataFrame:
        """Player files with NaN measures read as NULL."""
        return without_nan(self.player_history, PLAYER_MEASURES)

    @cached_property
    def ref_team(self) -> DataFrame:
        return self.table("ref_team")

    @cached_property
    def ref_team_name_mapping(self) -> DataFrame:
        return self.table("ref_team_name_mapping")

    @cached_property
    def ref_venue_team_mapping(self) -> DataFrame:
        return self.table("ref_venue_team_mapping")

    @cached_property
    def ref_match_home_team_override(self) -> DataFrame:
        return self.table("ref_match_home_team_override")

    @cached_property
    def ref_stadium(self) -> DataFrame:
        return self.table("ref_stadium")

    @cached_property
    def ref_position(self) -> DataFrame:
        return self.table("ref_position")

    @cached_property
    def ref_rounds(self) -> DataFrame:
        return self.table("ref_rounds")
