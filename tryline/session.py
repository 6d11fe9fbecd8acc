"""Session settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes (merging shuffle partitions up to the
# advisory size rather than keeping one per core), splits skewed join
# partitions, and the session zone is pinned so timestamp parsing never
# depends on the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "tryline",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total stored size of the given files or folders, from file-system
    metadata (no data is read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(conf)
        if fs.exists(jpath):
            total += fs.getContentSummary(jpath).getLength()
    return total


def suggest_shuffle_partitions(
    spark: SparkSession, paths: list[str], target_bytes: int = 256 * 1024 * 1024, expansion: float = 3.0
) -> int:
    """Shuffle partitions so that each holds about ``target_bytes`` of
    decoded rows: stored Parquet size times ``expansion`` (columnar
    compression), never fewer than the cores. Adaptive execution then merges
    partitions that turn out small, so erring high is the cheaper side."""
    cores = spark.sparkContext.defaultParallelism
    wanted = int(input_bytes(spark, paths) * expansion // target_bytes) + 1
    return max(cores, wanted)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def warehouse_dir(spark: SparkSession) -> str:
    """Root of the session's warehouse, where published tables live by default."""
    return spark.conf.get("spark.sql.warehouse.dir")
