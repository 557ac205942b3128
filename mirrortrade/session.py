"""Spark session settings and the shared work folder.

Scale choices that the whole package relies on:

* Adaptive query execution re-plans at runtime: it coalesces small shuffle
  partitions, turns sort-merge joins into broadcast joins when a side turns out
  small, and splits skewed join partitions.
* The work folder for stored intermediate tables is taken from the session's
  ``spark.checkpoint.dir`` (a shared folder on a cluster).  A default is set
  only when the session has none, which is the case in local runs and tests.
"""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every session of this package should carry.  Shuffle partition
# counts are left to the caller: they depend on the cluster, not on the code.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Also split a join side that an earlier join has partitioned: the mirror table joins on one key four times.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The JVM leaves longer methods interpreted; the diagnostics and moments of a fit make such methods.  Spark then splits them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def local_session(cores: int = 8, app_name: str = "mirrortrade", extra: dict | None = None) -> SparkSession:
    """A local session for development and tests, with the recommended settings."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_recommended_conf(spark)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, once for each Spark context.

    Python functions run on the executors import it there, also where it is not installed.
    """
    context = spark.sparkContext
    if getattr(context, "_mirrortrade_shipped", False):
        return
    here = os.path.dirname(os.path.abspath(__file__))
    base = os.path.join(tempfile.mkdtemp(prefix="mirrortrade-package-"), "mirrortrade")
    context.addPyFile(shutil.make_archive(base, "zip", os.path.dirname(here), os.path.basename(here)))
    context._mirrortrade_shipped = True


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings this package relies on on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """Root folder for stored intermediate tables and streaming checkpoints.

    Uses ``spark.checkpoint.dir`` when the session names one; otherwise creates
    a fresh local folder and registers it if the session runs on this machine
    alone.  On a cluster a folder of one machine would lose what others write.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="mirrortrade-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work root for one run's output."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
