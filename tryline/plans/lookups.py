"""Loading the curated lookups from the text files in which they are kept."""

from __future__ import annotations

import logging
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tryline.schemas import TABLE_SCHEMAS
from tryline.session import warehouse_dir
from tryline.sources.files import publish_table, read_published
from tryline.sources.tables import load_seed

log = logging.getLogger(__name__)

LOOKUPS = [name for name in TABLE_SCHEMAS if name.startswith("ref_")]


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column: its type, the table's rows, and how many values and
    distinct values it holds."""
    counts = table.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.struct(F.count(c), F.count_distinct(c)).alias(f"_{c}") for c in table.columns],
    )
    columns = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("column_type"), "rows",
                 F.col(f"_{f.name}.col1").alias("filled"), F.col(f"_{f.name}.col2").alias("distinct_values"))
        for f in table.schema
    ])
    return counts.select(F.lit(name).alias("table_name"), F.inline(columns))


def load_lookups(spark: SparkSession, text_dir: str, output_root: str | None = None) -> DataFrame:
    """Load each lookup ``<text_dir>/<name>.csv`` whole into a table of its name, in
    place of its old contents, and report what its columns hold.

    A lookup with a value that doesn't fit its column, a line with too many or too
    few fields, or other columns than declared is not loaded: it is logged, keeps its
    old table and gives no rows. A missing file is an error."""
    root = output_root or f"{warehouse_dir(spark).rstrip('/')}/tryline/lookups"
    profiles = []
    for name in LOOKUPS:
        try:
            publish_table(load_seed(spark, f"{text_dir.rstrip('/')}/{name}.csv", name), root, name)
        except AnalysisException:
            raise
        except (PySparkException, Py4JJavaError) as error:
            log.warning("%s is not loaded: %s", name, str(error).splitlines()[0])
            continue
        profiles.append(column_profile(read_published(spark, root, name), name))
    if not profiles:
        return spark.createDataFrame(
            [], "table_name string, column_name string, column_type string, rows long, filled long, distinct_values long"
        )
    return reduce(DataFrame.unionByName, profiles)
