"""Where stateful jobs keep their tables when the caller names no warehouse.

Jobs run on a cluster must keep state on storage every executor and a
restarted driver can reach. The session's ``spark.checkpoint.dir`` names such
a folder; each run gets its own subfolder there. Only a local session without
that setting falls back to a fresh temporary folder, which it then also uses
as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from martflow.sources.warehouse import Warehouse


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="martflow-")
    sc.setCheckpointDir(root)
    return root


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A fresh, empty warehouse under the shared folder, named for its purpose."""
    return Warehouse(spark, f"{shared_root(spark)}/martflow/{purpose}-{uuid.uuid4().hex[:12]}")
