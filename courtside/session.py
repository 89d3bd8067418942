"""Build a SparkSession tuned for these jobs. Any other session gives the same results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Without this, Spark averages shuffle block sizes above 2000 partitions, which hides skewed join keys.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and micro-batches run more distinct stages than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Spark clean up an iteration's checkpoint once the next one has replaced it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "courtside", overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master and resource settings are left to ``spark-submit``."""
    conf = SparkConf().setAll(
        list({**RECOMMENDED_SETTINGS, **(overrides or {})}.items())
    )
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block and restore them on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
