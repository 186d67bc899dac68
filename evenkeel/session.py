"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression makes building plans much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session. Master and memory must be set at launch via ``spark-submit``."""
    conf = {
        key: str(value) for key, value in {**_DEFAULTS, **(overrides or {})}.items()
    }
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
