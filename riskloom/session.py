"""Spark session setup for the CLI."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Default Spark configuration for the jobs. Values set by the cluster or spark-submit take precedence.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "riskloom") -> SparkSession:
    """Return the active session unchanged, or create one if there is none."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    startup_conf = (
        SparkConf()
        .setAppName(app_name)
        .set("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    context_conf = SparkContext.getOrCreate(startup_conf).getConf()
    missing_defaults = {
        key: value
        for key, value in DEFAULT_SETTINGS.items()
        if not context_conf.contains(key)
    }
    return SparkSession.builder.config(map=missing_defaults).getOrCreate()
