"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "floorcast",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write lineage cuts and their own scratch tables here, never to a
    machine-local folder.  The folder must be configured on the session.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and sc.master.startswith("local"):
        # A single-machine session: its own disk is the shared folder.
        path = tempfile.mkdtemp(prefix="floorcast-")
    if not path:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def lasting_dir(spark: SparkSession) -> str:
    """The shared folder as configured, the same in every session; for what later sessions must find.

    Spark gives each session a checkpoint folder of its own inside it.
    """
    shared_dir(spark)
    return spark.sparkContext.getCheckpointDir().rstrip("/").rpartition("/")[0]


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/floorcast/{job}/{uuid.uuid4().hex}"


def pinned(df):
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used where one intermediate is read twice and both reads must see the
    same partitioning (for example partition ids after a range shuffle): the
    reliable checkpoint fixes it once and cuts the lineage, so a lost
    executor cannot recompute a different layout.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def at_once(spark: SparkSession, job: Callable, items: Iterable, jobs: int = 4) -> list:
    """``job`` applied to each item, up to ``jobs`` of them running side by side.

    For runs of many short Spark jobs, such as fitting trees, which leave most
    cores idle when they run one after another.
    """
    items = list(items)
    if not items:
        return []
    with ThreadPool(min(jobs, len(items))) as pool:
        return pool.map(inheritable_thread_target(spark)(job), items, chunksize=1)
