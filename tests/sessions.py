"""SparkSession setup for tests."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

from evenkeel import settings
from evenkeel.session import build_session

# Low thresholds so that a few hundred rows trigger the query plans intended for billions.
LOW_THRESHOLD_CONF = {
    settings.BROADCAST_ROWS.key: 0,
    settings.MIN_HOT_ROWS.key: 8,
    settings.ROWS_PER_BUCKET.key: 250,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def create_local_session(base_dir: Path) -> SparkSession:
    """Create a local session that retries failed tasks once and stores files under ``base_dir``.

    The session time zone observes daylight saving time to expose time-zone-dependent results.
    """
    return build_session(
        "evenkeel-tests",
        {
            "spark.master": "local[8,2]",
            "spark.sql.shuffle.partitions": 8,
            "spark.checkpoint.dir": base_dir / "shared",
            "spark.sql.warehouse.dir": base_dir / "warehouse",
            "spark.sql.session.timeZone": "Europe/London",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
        },
    )
