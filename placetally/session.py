"""Where jobs keep what they write.

Everything a job writes (staged files, lookup tables, warehouse tables,
quarantine) goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so that every executor sees it and it survives the
loss of any one machine. Only a local session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this application's outputs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="placetally-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def lasting_root(spark: SparkSession) -> str:
    """The shared folder that later sessions use too: Spark gives each
    application a folder of its own inside it."""
    return shared_root(spark).rsplit("/", 1)[0]


def folder_key(folder: str) -> str:
    """A short, stable name for an input folder."""
    tail = folder.rstrip("/").rsplit("/", 1)[-1] or "root"
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in tail)
    return f"{safe}-{hashlib.sha1(folder.encode()).hexdigest()[:10]}"


def output_root(spark: SparkSession, folder: str) -> str:
    """The stable output folder of jobs run on one input folder."""
    return f"{shared_root(spark)}/placetally/{folder_key(folder)}"


def lasting_folder(spark: SparkSession, folder: str, purpose: str) -> str:
    """The output folder of ``purpose`` that every session finds again."""
    return f"{lasting_root(spark)}/placetally/{folder_key(folder)}/{purpose}"


def fresh_folder(spark: SparkSession, folder: str, purpose: str) -> str:
    """A new, empty output folder for one run of ``purpose``."""
    return f"{output_root(spark, folder)}/{purpose}-{uuid.uuid4().hex[:12]}"
