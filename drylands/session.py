"""Spark session settings and the shared folders a job writes to."""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings the jobs are designed around.  AQE re-plans joins with runtime
# sizes (so a per-station table is broadcast only while it is small) and
# splits skewed shuffle partitions such as the one busy station in the
# request log.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "drylands",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names a shared, durable folder there.  Only when the session
    has none (a local run or a test) is a fresh private folder created and
    registered, so ``DataFrame.checkpoint`` always has somewhere to write.
    On a cluster a private folder would be lost on the executors, so a
    missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="drylands-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for tables, models and stream state that jobs write.

    ``spark.drylands.output.dir`` wins when set; otherwise the folder lives
    under the shared checkpoint folder.
    """
    base = spark.conf.get("spark.drylands.output.dir", None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/drylands"
    return "/".join([base.rstrip("/"), *parts])


def table_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the table ``name`` made from the input in ``data_dir`` lies, run after run.

    The next run overwrites the table or merges into it, so a frame that reads it
    is good until then.  Each input folder has tables of its own.
    """
    return output_dir(spark, "tables", hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12], name)


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote stores."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return path


def side_by_side(spark: SparkSession, *jobs: Callable[[], object], at_once: int = 2) -> list:
    """Run independent jobs from threads, so that one fills the cores another leaves idle; results in order.

    Few run at once, because each may hold a model's statistics in memory.
    """
    with ThreadPoolExecutor(at_once) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [job.result() for job in running]


def setting(spark: SparkSession, name: str, default):
    """A job setting from ``spark.drylands.<name>``, typed like its default."""
    raw = spark.conf.get(f"spark.drylands.{name}", None)
    if raw is None:
        return default
    return type(default)(raw)
