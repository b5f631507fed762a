"""Session helpers: shared work folders and shipping the package to executors.

Every job that cuts lineage or writes side tables puts them under the folder the
cluster names in ``spark.checkpoint.dir``, so that executor loss never loses state
that only one machine had.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registered with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared checkpoint folder for one job's side tables."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/kestrel-{name}-{uuid.uuid4().hex[:12]}"


def remove_tables(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job wrote under its own :func:`work_path`."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def task_count(spark: SparkSession) -> int:
    """Partitions that keep every core busy, and follow the session's setting for large tables."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def ship_package(spark: SparkSession) -> None:
    """Make ``kestrel`` importable in Python workers of a session created elsewhere."""
    sc = spark.sparkContext
    key = sc.applicationId
    with _SHIP_LOCK:
        if key not in _SHIPPED:
            _ship(sc)
            _SHIPPED.add(key)


def _ship(sc) -> None:
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="kestrel-pkg-")
    archive = os.path.join(out_dir, "kestrel.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)


def run_concurrently(fn, items, max_workers: int = 4) -> list:
    """Apply ``fn`` to each item from a small thread pool, keeping the input order.

    Independent fits (one per fold or config) each launch their own Spark jobs; running a
    few at once lets the scheduler fill idle executor slots while one job waits on its
    driver-side step. Results come back in the order of ``items``.
    """
    from concurrent.futures import ThreadPoolExecutor

    items = list(items)
    if len(items) <= 1 or max_workers <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(items))) as pool:
        return list(pool.map(fn, items))
