"""Spark session setup for the CLI. The jobs also run in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Streams checkpoint every micro-batch, so let Spark clean up unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing each column's Python call site makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM won't JIT-compile larger methods, which whole-stage codegen produces for wide rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def start_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Master and resources come from spark-submit."""
    builder = SparkSession.builder.appName(f"vitrine {name}")
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()


def local_settings(cores: int, memory: str = "4g") -> dict[str, str]:
    """Return the Spark settings for local mode."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        # Saves tens of milliseconds per Python task versus TCP; boosting runs thousands of tasks.
        "spark.python.unix.domain.socket.enabled": "true",
    }
