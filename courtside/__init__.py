"""Basketball play-by-play analytics on Apache Spark, focused on clutch performance."""

__version__ = "0.1.0"
