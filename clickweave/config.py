"""Session settings and shared defaults.

All times are instants stored as Spark timestamps; every text rendering and
every calendar bucket is in UTC, so the session time zone is pinned to UTC.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Defaults of the clickstream job: watermark delay, window sizes, session timeout.
WATERMARK_DELAY_SECONDS = 120
PAGE_VIEW_WINDOW_SECONDS = 60
ACTIVE_USER_WINDOW_SECONDS = 300
ACTIVE_USER_SLIDE_SECONDS = 60
SESSION_TIMEOUT_SECONDS = 900

# Event types the producers send.
PAGE_VIEW = "page_view"
CLICK = "click"
SESSION_START = "session_start"
SESSION_END = "session_end"
KNOWN_EVENT_TYPES = (PAGE_VIEW, CLICK, SESSION_START, SESSION_END)

# Shop pages: the bag, the payment confirmation, and how addresses of items begin.
BAG_PAGE = "/bag"
PAID_PAGE = "/pay/done"
ITEM_PAGES = "/shop/item/"

# Width of the time buckets that split one user's ordered rows across tasks, so
# that a very active user never lands in a single task.  A task then holds at most
# one minute of one user's rows; the per-(user, bucket) table that joins buckets up
# has at most one row per user and minute.
ORDER_BUCKET_SECONDS = 60


def build_session(master: str | None = None, app_name: str = "clickweave",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  rocksdb_state: bool = False) -> SparkSession:
    """Create (or fetch) a session with the settings the library relies on.

    ``rocksdb_state`` keeps streaming state (windows, open sessions) in RocksDB
    instead of executor memory, for outputs with many keys.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # One watermark per query: late rows are judged against the watermark after the
        # previous micro-batch (see streaming.jobs.single_watermark).
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
        # Checkpointed intermediate tables are removed by Spark once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; dates and text times depend on it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_PRIVATE_BASE: list[str] = []


def shared_base(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data (``spark.checkpoint.dir``).

    A local session without that setting gets one private temporary folder per process
    instead.  On a cluster the setting is required, since executors don't share local disks.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    master = spark.conf.get("spark.master", "local")
    if master != "local" and not master.startswith("local["):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    if not _PRIVATE_BASE:
        _PRIVATE_BASE.append(tempfile.mkdtemp(prefix="clickweave-"))
    return _PRIVATE_BASE[0]


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables under the shared folder."""
    return shared_base(spark).rstrip("/") + f"/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (needed by Python functions).

    The package is zipped once per application into the work folder and added
    with ``addPyFile``, as one would ship it to a cluster with ``--py-files``.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    # A driver-side build artefact: addPyFile uploads it to every executor.
    target = tempfile.mkdtemp(prefix="clickweave-package-")
    archive = shutil.make_archive(os.path.join(target, "clickweave"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder ``DataFrame.checkpoint`` writes to, registered with the context if needed."""
    base = shared_base(spark)
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect sessions take the folder from the configuration alone.
        return base
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir()
