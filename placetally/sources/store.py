"""Stored tables that are replaced together, on a shared file system.

Tables are folders of immutable versions; a numbered snapshot names the live
version of every table::

    <root>/<table>/v-<time>-<id>/part-*.parquet   data of one version
    <root>/_snapshots/00000000000000000007.json   all live versions

A writer fills new version folders and then creates the next snapshot, so
several tables change in one step. A reader takes one snapshot and stays with
it: it never sees a half-written table or a mixture of two refreshes, and a
stopped job leaves the last snapshot in place. File-system calls go through
Hadoop's FileSystem API, so the same code runs on local disk, HDFS or an
object store.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``; empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def files_state(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the number, size and newest time of the files of each path;
    missing paths count as empty. Nothing is listed on the Python side."""
    found = []
    for path in paths:
        fs, p = _fs(spark, path)
        if fs.exists(p):
            size, top = fs.getContentSummary(p), fs.getFileStatus(p)
            newest = max([top.getModificationTime(), *(s.getModificationTime() for s in fs.listStatus(p) if s.isDirectory())])
            found.append(f"{path} {size.getFileCount()} {size.getLength()} {newest}")
    return hashlib.sha1("\n".join(found).encode()).hexdigest()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created for its own scratch use."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: a temporary name, then a rename."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f"._{p.getName()}.{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    # One rename that replaces the old file: a stop leaves the old or the new text.
    replace = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(replace, 1)
    options[0] = replace.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri()).rename(fs.makeQualified(tmp), fs.makeQualified(p), options)


def write_new_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file whole; ``False`` if the name is taken."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f"._{p.getName()}.{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    # A rename without the overwrite option fails if another writer was first.
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri()).rename(fs.makeQualified(tmp), fs.makeQualified(p), options)
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def new_version() -> str:
    return f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _paths(version: dict) -> list[str]:
    return [*([version["path"]] if "path" in version else []), *version.get("changes", [])]


class TableStore:
    """Tables under one root folder, seen through one snapshot.

    ``snapshot`` holds, as plain data: ``tables``, a version per table name, and
    ``notes``, short texts that a writer keeps with them. A version has a
    ``path``; if bucketed, ``bucket_by`` and ``buckets``; and perhaps ``changes``,
    the paths of rows that came later. With a ``key``, these carry the file and
    line they come from, and of rows with an equal key the last line counts; rows
    of unknown origin come before all others. Without one they are all added.

    Between ``begin`` and ``publish`` commits are seen by this store alone.
    """

    #: Columns of changed rows that tell their order.
    ORDER = ("file_name", "line_no")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pending: dict[str, dict] | None = None
        self.refresh()

    def _newest(self) -> tuple[int, dict]:
        names = [n for n in list_names(self.spark, f"{self.root}/_snapshots") if not n.startswith(".")]
        if not names:
            return 0, {"tables": {}, "notes": {}}
        return int(names[-1].split(".")[0]), json.loads(read_text(self.spark, f"{self.root}/_snapshots/{names[-1]}"))

    def refresh(self) -> None:
        """Move on to the newest snapshot."""
        self.snapshot = self._newest()[1]

    def version(self, table: str) -> dict | None:
        return (self.pending or {}).get(table) or self.snapshot["tables"].get(table)

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """Table ``table`` as of this store's snapshot; empty if it was never written."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        version = self.version(table)
        return self.spark.createDataFrame([], schema) if version is None else self.open(version, schema)

    def open(self, version: dict, schema: StructType) -> DataFrame:
        if version.get("changes") and version.get("key"):
            return self.merged_with_order(version, schema).select(*schema.names)
        if not version.get("bucket_by"):
            return self.spark.read.schema(schema).parquet(*_paths(version))
        name = self._catalog_name(version["path"])
        if not self.spark.catalog.tableExists(name):
            cols = ", ".join(f"`{c}`" for c in version["bucket_by"])
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet "
                f"CLUSTERED BY ({cols}) SORTED BY ({cols}) INTO {version['buckets']} BUCKETS LOCATION '{version['path']}'"
            )
        return self.spark.table(name).select(*schema.names)

    def merged_with_order(self, version: dict, schema: StructType) -> DataFrame:
        """The rows of a version with the line that each comes from, null where unknown."""
        full = StructType([*schema.fields]).add("file_name", StringType()).add("line_no", LongType())
        rows = self.spark.read.schema(full).parquet(*_paths(version))
        key = version["key"]
        rest = [c for c in full.names if c not in key]
        last = F.max_by(F.struct(*rest), F.struct(*self.ORDER)).alias("last")
        return rows.groupBy(*key).agg(last).select(*(f"last.{c}" if c in rest else c for c in full.names))

    def _catalog_name(self, path: str) -> str:
        return f"placetally_v_{hashlib.sha1(path.encode()).hexdigest()[:20]}"

    def stage(self, table: str, df: DataFrame, bucket_by: tuple[str, ...] = (), buckets: int = 8) -> dict:
        """Write ``df`` as a new version that nobody reads yet.

        With ``bucket_by`` its rows are hashed on these columns into ``buckets``
        files. Tables bucketed alike join on them without a shuffle.
        """
        path = f"{self.root}/{table}/{new_version()}"
        if not bucket_by:
            df.write.mode("errorifexists").parquet(path)
            return {"path": path}
        (
            df.repartition(buckets, *bucket_by)
            .write.mode("errorifexists").format("parquet")
            .bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
            .option("path", path).saveAsTable(self._catalog_name(path))
        )
        return {"path": path, "bucket_by": list(bucket_by), "buckets": buckets}

    def begin(self, versions: dict[str, dict] | None = None) -> None:
        """Keep commits to this store until ``publish``, starting with ``versions``."""
        self.pending = dict(versions or {})

    def publish(self, notes: dict[str, str] | None = None) -> None:
        """Make all commits since ``begin`` visible in one step."""
        versions, self.pending = self.pending or {}, None
        self.commit(versions, notes)

    def commit(self, versions: dict[str, dict], notes: dict[str, str] | None = None) -> None:
        """Make ``versions`` live together; other tables stay as they are."""
        if self.pending is not None:
            self.pending |= versions
            return
        while True:
            number, newest = self._newest()
            changed = {"tables": newest["tables"] | versions, "notes": newest["notes"] | (notes or {})}
            if write_new_text(self.spark, f"{self.root}/_snapshots/{number + 1:020d}.json", json.dumps(changed)):
                self.snapshot = changed
                return

    def replace(self, table: str, df: DataFrame) -> None:
        self.commit({table: self.stage(table, df)})

    def fork(self, root: str) -> TableStore:
        """A store of its own under ``root`` that starts with this one's tables.
        No data is copied: versions never change."""
        copy = TableStore(self.spark, root)
        copy.commit(self.snapshot["tables"], self.snapshot["notes"])
        return copy


class Journal:
    """Durable record of finished steps of one run, one small JSON file each."""

    def __init__(self, spark: SparkSession, root: str, run_id: str):
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/_runs/{run_id}"

    def record(self, step_no: int, entry: dict) -> None:
        write_text(self.spark, f"{self.folder}/{step_no:03d}.json", json.dumps(entry))

    def note(self, name: str, text: str) -> None:
        write_text(self.spark, f"{self.folder}/{name}.txt", text)

    def noted(self, name: str) -> str | None:
        path = f"{self.folder}/{name}.txt"
        return read_text(self.spark, path) if exists(self.spark, path) else None

    def finished(self) -> dict[int, dict]:
        done = {}
        for name in list_names(self.spark, self.folder):
            if name.endswith(".json") and not name.startswith("."):
                done[int(name.split(".")[0])] = json.loads(
                    read_text(self.spark, f"{self.folder}/{name}")
                )
        return done
