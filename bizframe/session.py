"""Spark session settings and the shared work folder.

Every job in this package is a lazy DataFrame plan, so the only session
settings that matter are the ones that change semantics (time zone, ANSI
mode) or the physical plan (adaptive execution, shuffle width).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on for its semantics.  UTC keeps dates and
# naive timestamps stable; ANSI mode makes bad casts loud, so every lenient
# conversion in the library is an explicit try_* expression.
SEMANTIC_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}

# Settings for scale: adaptive execution re-plans joins from runtime sizes,
# coalesces small shuffle partitions and splits skewed join partitions.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the semantic and scale settings to an existing session."""
    for key, value in {**SEMANTIC_CONF, **SCALE_CONF}.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "bizframe", work_dir: str | None = None) -> SparkSession:
    """A local session for tests and small runs; the web UI stays off.

    Jobs that store results need ``work_dir``, unless Spark's own configuration
    already names a folder in ``spark.checkpoint.dir``.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**SEMANTIC_CONF, **SCALE_CONF}.items():
        builder = builder.config(key, value)
    if work_dir:
        builder = builder.config("spark.checkpoint.dir", work_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored results.

    It is the folder named by ``spark.checkpoint.dir``, not the subfolder that
    Spark creates under it for each application, so an unfinished job can be
    resumed by a new session.  A session without the setting is an error:
    tables written to a machine's own disk would be missing on all others.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir must name a folder that every executor can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run, so that frames
    returned by an earlier run of the same job stay readable."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def resumable_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder of a job over the files at ``source`` as they are now.

    A rerun over the same files (paths, sizes and times) gets the same folder
    and can go on where the last one stopped; changed input gets another one.
    """
    files = spark.read.format("binaryFile").load(source).select("path", "length", "modificationTime")
    state = repr(sorted(tuple(map(str, f)) for f in files.collect()))
    return f"{shared_dir(spark)}/{name}-{hashlib.sha1(state.encode()).hexdigest()[:16]}"
