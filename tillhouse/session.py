"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # AQE is needed to split skewed join partitions and to size output files.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Backfills and streams repeat the same few hundred plans, and the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query runs in its own session, so isolation would recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # The database that exposes the lake's tables to SQL.
    "spark.sql.globalTempDatabase": "datalake",
    "spark.ui.enabled": "false",
}

# Spark's defaults assume remote storage. Listing and opening files is much cheaper on local disk.
LOCAL_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.files.openCostInBytes": "512k",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, in local mode unless ``spark-submit`` or ``settings`` sets a master."""
    overrides = dict(settings or {})
    spark = (
        SparkSession.builder.appName("tillhouse")
        .config(map=SETTINGS | overrides)
        .getOrCreate()
    )
    if is_local(spark):
        cores = str(spark.sparkContext.defaultParallelism)
        for key, value in (
            LOCAL_SETTINGS | {"spark.sql.shuffle.partitions": cores}
        ).items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the driver's JVM and disk."""
    return spark.sparkContext.master.split("[")[0] == "local"
