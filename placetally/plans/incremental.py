"""Daily counts kept current as a wide feed gains date columns.

A feed is republished with one more running-total column a day. Instead of
differencing the whole history again, the job keeps, per feed, under a state
folder:

* a **rows** table: for every feed row (by its place in the publication), its
  padded codes, whether it is still complete, and its last kept total;
* **segments**: the daily rows produced by each publication, appended and
  never rewritten;
* a **manifest** (the commit point, replaced atomically): the headers seen,
  which of them were empty, the live rows version and the segment list.

A new publication reads only the new date columns (and columns that were
empty before, since they may have filled). The first new date is differenced
against each row's last kept total; a row with a missing cell in a new column
is marked incomplete, which retracts its earlier daily rows from the output.
When an earlier empty column fills, or a place no longer holds the same codes
and last total (rows appeared, vanished or moved), the increment cannot be applied and the feed is rebuilt from the publication in full. The
output is always what a full rebuild of the latest publication gives; running
again on the same publication changes nothing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.functions.dates import parse_header
from placetally.operators.series import array_of, non_empty_columns, quote_name, unpivot_dates
from placetally.plans.feeds import DAILY_COLUMNS, ID_COLUMNS, REQUIRED_IDS, total_sql, measure_tag, padded_keys
from placetally.sources import store

ROW_KEY = "row_key"


def positional_row_key(feed: DataFrame) -> Column:
    """Row key of a feed read from Parquet files: the file's place among the
    feed's files by name, and the row's position in it."""
    # The two lists of files write the slashes after the scheme differently.
    path = lambda file: F.regexp_replace(file, "^([^:/]+):/+", "$1:/")
    files = F.transform(F.array(*map(F.lit, sorted(feed.inputFiles()))), path)
    return F.concat_ws(":", F.array_position(files, path(F.col("_metadata.file_path"))), F.col("_metadata.row_index"))


class FeedState:
    """The kept state of one feed under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/manifest.json"

    def load(self) -> dict | None:
        if not store.exists(self.spark, self.manifest_path):
            return None
        return json.loads(store.read_text(self.spark, self.manifest_path))

    def save(self, manifest: dict) -> None:
        store.write_text(self.spark, self.manifest_path, json.dumps(manifest))

    def new_path(self, kind: str) -> str:
        return f"{self.root}/{kind}/{store.new_version()}-{uuid.uuid4().hex[:6]}"

    def output(self, manifest: dict) -> DataFrame:
        if not manifest["segments"]:
            return self.spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(
                DAILY_COLUMNS, ["string", "string", "date", "bigint", "string"])))
        rows = self.spark.read.parquet(manifest["rows"]).filter("complete").select(ROW_KEY)
        daily = self.spark.read.parquet(*manifest["segments"])
        return daily.join(rows, ROW_KEY, "left_semi").select(*DAILY_COLUMNS)


def _named(feed: DataFrame) -> tuple[DataFrame, list[str]]:
    """The feed with positional id names and its date column names."""
    body = [c for c in feed.columns if c != ROW_KEY]
    renames = {old: new for old, new in zip(body, ID_COLUMNS) if old != new}
    return feed.withColumnsRenamed(renames), body[len(ID_COLUMNS):]


def _dates(headers: list[str]):
    dates = [parse_header(h) for h in headers]
    bad = [h for h, d in zip(headers, dates) if d is None]
    if bad:
        raise ValueError(f"unreadable date headers: {bad[:5]}")
    return dates


def _rows_moved(frame: DataFrame, previous: DataFrame, kept: list[str]) -> bool:
    """Whether any place of the publication holds another row than before. Of
    the earlier date columns only the last one with values is read."""
    last = F.expr(total_sql(frame, kept[-1])) if kept else F.lit(None)

    def side(rows: DataFrame, total: Column, name: str) -> DataFrame:
        return rows.select(ROW_KEY, F.struct("statefips", "countyfips", total.cast("decimal(38,6)").alias("total")).alias(name))

    now = side(frame.select(ROW_KEY, *padded_keys(), last.alias("last_total")), F.col("last_total"), "now")
    both = now.join(side(previous, F.col("last_total"), "before"), ROW_KEY, "full_outer")
    return not both.filter(~F.col("now").eqNullSafe(F.col("before"))).isEmpty()


def refresh_feed(spark: SparkSession, feed: DataFrame, label: str, root: str) -> DataFrame:
    """Bring the daily counts of ``feed`` (with a ``row_key`` column) up to
    date in the state folder ``root`` and return them (``statefips,
    countyfips, reportdate, quantity, type``)."""
    state = FeedState(spark, root)
    manifest = state.load()
    frame, date_columns = _named(feed)
    if manifest is None:
        return _rebuild(spark, state, frame, date_columns, label)
    seen = set(manifest["headers"])
    new = [h for h in date_columns if h not in seen]
    recheck = [h for h in date_columns if h in set(manifest["empty"])]
    filled_again = non_empty_columns(frame, recheck) if recheck else []
    if filled_again or set(manifest["headers"]) - set(date_columns):
        return _rebuild(spark, state, frame, date_columns, label)
    if not new:
        return state.output(manifest)

    previous = spark.read.parquet(manifest["rows"])
    if _rows_moved(frame, previous, [h for h in manifest["headers"] if h not in set(manifest["empty"])]):
        return _rebuild(spark, state, frame, date_columns, label)

    kept_new = non_empty_columns(frame, new)
    dates = _dates(kept_new)
    joined = frame.select(ROW_KEY, *REQUIRED_IDS, array_of([total_sql(frame, c) for c in kept_new]).alias("_new")).join(
        previous, ROW_KEY
    )
    complete = F.col("complete") & F.forall("_new", lambda x: x.isNotNull())
    for c in REQUIRED_IDS:
        complete = complete & F.col(c).isNotNull()
    stepped = joined.select(
        ROW_KEY, "statefips", "countyfips", complete.alias("complete"), "last_total", "_new",
    )
    segment = None
    if kept_new:
        totals = F.concat(F.array(F.coalesce(F.col("last_total"), F.lit(0)).cast("decimal(38,6)")),
                          F.col("_new").cast("array<decimal(38,6)>"))
        differences = F.slice(F.transform(totals, lambda x, i: x - F.coalesce(F.get(totals, i - 1), F.lit(0))), 2,
                              len(kept_new))
        segment = state.new_path("segments")
        (
            stepped.filter("complete")
            .select(ROW_KEY, "statefips", "countyfips", F.inline(unpivot_dates(differences, dates)))
            .select(ROW_KEY, "statefips", "countyfips", "reportdate", F.col("quantity").cast("long").alias("quantity"),
                    F.lit(measure_tag(label)).alias("type"))
            .write.parquet(segment)
        )
    last = F.element_at("_new", -1) if kept_new else F.col("last_total")
    rows_path = state.new_path("rows")
    stepped.select(
        ROW_KEY, "statefips", "countyfips", "complete",
        last.cast("decimal(38,6)").alias("last_total"),
    ).write.parquet(rows_path)
    manifest = {
        "headers": manifest["headers"] + new,
        "empty": manifest["empty"] + [h for h in new if h not in set(kept_new)],
        "rows": rows_path,
        "segments": manifest["segments"] + ([segment] if segment else []),
    }
    state.save(manifest)
    return state.output(manifest)


def _rebuild(spark: SparkSession, state: FeedState, frame: DataFrame, date_columns: list[str], label: str) -> DataFrame:
    """Difference the whole publication and replace the state with it."""
    kept = non_empty_columns(frame, date_columns)
    dates = _dates(kept)
    totals = array_of([total_sql(frame, c) for c in kept]).cast("array<decimal(38,6)>")
    base = frame.select(ROW_KEY, *padded_keys(), *REQUIRED_IDS, totals.alias("_t"))
    complete = F.forall("_t", lambda x: x.isNotNull())
    for c in REQUIRED_IDS:
        complete = complete & F.col(c).isNotNull()
    rows = base.select(
        ROW_KEY, "statefips", "countyfips", complete.alias("complete"),
        F.element_at("_t", -1).alias("last_total") if kept else F.lit(None).cast("decimal(38,6)").alias("last_total"),
        "_t",
    )
    segment = state.new_path("segments")
    differences = F.transform("_t", lambda x, i: x - F.coalesce(F.get(F.col("_t"), i - 1), F.lit(0)))
    (
        rows.filter("complete")
        .select(ROW_KEY, "statefips", "countyfips", F.inline(unpivot_dates(differences, dates)))
        .select(ROW_KEY, "statefips", "countyfips", "reportdate", F.col("quantity").cast("long").alias("quantity"),
                F.lit(measure_tag(label)).alias("type"))
        .write.parquet(segment)
    )
    rows_path = state.new_path("rows")
    rows.drop("_t").write.parquet(rows_path)
    manifest = {
        "headers": list(date_columns),
        "empty": [h for h in date_columns if h not in set(kept)],
        "rows": rows_path,
        "segments": [segment],
    }
    state.save(manifest)
    return state.output(manifest)
