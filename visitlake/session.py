"""Where jobs keep the tables and reports they write.

Tables must live on storage every executor can reach. The cluster names that
place in ``spark.checkpoint.dir``; jobs read it from the session. Only a
``local`` master with no such setting gets a fresh temporary folder, which is
what unit tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a local master without that setting, a new temporary folder is made and
    set as the checkpoint folder. On a cluster without it, this raises, since a
    machine-local folder is not visible to other executors.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            return configured.rstrip("/")
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder on shared storage for tables")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="visitlake-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a folder on shared storage for tables"
    )


def unique_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing path under the shared folder."""
    return f"{shared_dir(spark)}/visitlake/{purpose}-{uuid.uuid4().hex[:12]}"
