"""Brings stored tables up to date after a new delivery of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tryline.operators.changes import changed_keys
from tryline.plans.season import Season
from tryline.sources.files import latest_version, materialize, publish_table

FACT = "fact_team_match"


def refresh_fact_team_match(season: Season, root: str) -> DataFrame:
    """Updates the team-match fact stored under ``root`` to what ``season`` now holds,
    and returns the matches whose rows changed, with their numbers of rows.

    A match can change through others, for instance when the match that hid it as a
    duplicate is withdrawn; so the fact is computed anew and compared, not patched by the
    files that arrived. Readers see the old version until the new one is complete. If
    nothing changed, no version is written. The first refresh reports every match as added."""
    spark = season.spark
    fact = season.stage(season.fact_team_match)
    stored = latest_version(spark, root, FACT)
    before = spark.read.parquet(stored) if stored else fact.limit(0)
    try:
        changes = materialize(changed_keys(before, fact, "match_id"), f"{FACT}_changes", "table", root)
        if stored is None or not changes.isEmpty():
            publish_table(fact, root, FACT)
        return changes
    finally:
        season.release()
