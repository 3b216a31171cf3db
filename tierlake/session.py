"""Optional SparkSession builder with tuned defaults. The jobs work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A run reuses the same few plans; the default cache of 100 classes would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    # Accept duplicate JSON keys in variant columns; `sent_fields` keeps the raw value regardless.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if `local_cores` is set, else on the submitted master."""
    builder = SparkSession.builder.appName("tierlake").config(map=_SPARK_CONF)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]").config(
                "spark.sql.shuffle.partitions", local_cores
            )
            # Local files are cheap to open, so even a file of a few megabytes is worth splitting.
            .config("spark.sql.files.openCostInBytes", "128k")
        )
    return builder.config(map=dict(extra_conf or {})).getOrCreate()
