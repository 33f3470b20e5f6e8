"""Where jobs keep what they write, and the session settings they rely on."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Paths this process created; only these may be replaced by a later write.
_created_paths: set[str] = set()
# Storage folders made for local sessions that name none.
_local_roots: dict[int, str] = {}

# Settings the jobs are designed for on large inputs: adaptive execution re-plans joins
# and partition counts from runtime sizes and splits skewed join partitions; UTC keeps
# epoch-second timestamps the same everywhere.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it, so they survive the loss
    of an executor. When the setting is absent on a local master (a test or a laptop) a
    fresh folder is made for this process; on a cluster an absent setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or _local_roots.get(id(sc))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = _local_roots.setdefault(id(sc), tempfile.mkdtemp(prefix="pantry-"))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, below the storage root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    path = f"{storage_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
    mark_created(path)
    return path


def mark_created(path: str) -> None:
    _created_paths.add(path.rstrip("/"))


def created_here(path: str) -> bool:
    """True when ``path`` lies in a folder this process created."""
    path = path.rstrip("/")
    return any(path == p or path.startswith(p + "/") for p in _created_paths)


def write_mode(path: str, mode: str) -> str:
    """Checks a write mode: 'overwrite' replaces only output this process created."""
    if mode not in ("append", "overwrite", "error", "errorifexists", "ignore"):
        raise ValueError(f"unknown write mode {mode!r}")
    if mode == "overwrite" and not created_here(path):
        raise ValueError(f"refusing to overwrite {path}: it was not created by this run")
    return mode


def materialize(df, job: str = "materialized"):
    """Computes ``df`` once and cuts its lineage with a reliable checkpoint in the shared
    storage folder (``spark.checkpoint.dir``), so later plans and retried tasks read the
    saved rows instead of recomputing them. ``job`` names the step for readers of the
    code; the checkpoint folder is managed by Spark."""
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


def save_rows(df, job: str):
    """Computes ``df`` once, as Parquet in a new folder below the shared storage root, and returns
    it read back, so that later steps read only the columns they need."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
