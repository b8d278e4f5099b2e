"""Session helpers: building a session and finding shared scratch space.

Jobs that cut lineage, land stream output or save models need a folder every
executor can reach. On a cluster that is ``spark.checkpoint.dir``; it is read
from the session and only set here when the session has none.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings every job of the library assumes: UTC calendar fields, adaptive
# execution for skewed keys and small shuffles, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "shoplens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this application.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``,
    else a folder under the warehouse directory (the shared table location);
    the context is pointed at the result so that ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a file or folder in any store that Spark reads."""
    try:
        spark.read.option("recursiveFileLookup", "true").text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), "work", f"{name}-{uuid.uuid4().hex}")


def materialize(df, name: str):
    """Write ``df`` as Parquet to a new folder under the shared checkpoint folder
    and return it read back: one job, and the lineage is cut after it."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
