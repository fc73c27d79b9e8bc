"""Session settings and the shared working folder.

Jobs write their published tables and cut long lineages under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be shared storage
(HDFS, S3, ...) on a cluster; only a local-mode session falls back to a fresh
temporary folder when the setting is absent.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import threading
import time
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # streaming dedupe keeps every row key; RocksDB holds that state on local disk, not the JVM heap
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local-mode session with the settings the library assumes."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("curul")
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "16g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local-mode session with no setting, a new temporary folder is used
    (the driver and executors share one machine there) and remembered in the
    session as ``curul.shared.dir``. Elsewhere a missing setting raises.
    """
    sc = spark.sparkContext
    configured = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getConf().get("spark.checkpoint.dir", None)
        or spark.conf.get("curul.shared.dir", None)
    )
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "written tables and checkpoints survive the loss of an executor"
        )
    local = tempfile.mkdtemp(prefix="curul-")
    spark.conf.set("curul.shared.dir", local)
    return local


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (Spark adds a per-application
    subfolder under the shared root), set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(shared_root(spark))
    return sc.getCheckpointDir()


def warehouse_dir(spark: SparkSession) -> str:
    """Folder for published tables: ``curul.warehouse.dir`` if set, else a
    ``curul-warehouse`` folder in the shared root. It does not depend on the
    application, so published versions, merge targets and load progress
    survive a restart."""
    configured = spark.conf.get("curul.warehouse.dir", None)
    if configured:
        return configured.rstrip("/")
    return shared_root(spark) + "/curul-warehouse"


_last_version = 0
_version_lock = threading.Lock()


def new_version(after: str | None = None) -> str:
    """A fresh version label for an immutable write. Labels sort by age: each
    one is greater than those this process gave out before and than ``after``,
    the newest one that exists, whatever the clocks say."""
    global _last_version
    now = time.time_ns()
    stamp = int(time.strftime("%Y%m%d%H%M%S", time.gmtime(now // 10**9)) + f"{now % 10**9:09d}")
    newest = int(re.sub(r"[^0-9]", "", (after or "").split("-")[0]).ljust(23, "0"))
    with _version_lock:
        _last_version = stamp = max(stamp, _last_version + 1, newest + 1)
    digits = str(stamp)
    return f"{digits[:8]}T{digits[8:]}-{uuid.uuid4().hex[:8]}"


def table_path(root: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside a folder of tables."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def dataset_tag(root: str) -> str:
    """Short stable tag of a dataset folder, used to keep the state tables of
    jobs run over different datasets apart."""
    place = root.rstrip("/") if "://" in root else os.path.abspath(root)
    return hashlib.md5(place.encode("utf-8")).hexdigest()[:10]
