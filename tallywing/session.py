"""SparkSession factory for the CLI."""

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "tallywing", settings: dict | None = None
) -> SparkSession:
    """Return the active SparkSession, or create one.

    Configure the master, memory and shuffle partitions through ``spark-submit`` or ``settings``.
    The options set here do not affect the library's results.
    """
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        # Capturing a Python call site for every expression makes large plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=defaults | (settings or {})).getOrCreate()
