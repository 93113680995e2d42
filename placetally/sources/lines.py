"""Landed text files as numbered lines.

Staged CSV files are checked line by line, and a rejected line is reported by
file and line number, so the reader keeps both. Spark splits large files into
blocks read by different tasks; a line's number is the number of lines in the
earlier blocks of its file plus its position in its own block. The offsets, two
numbers for each block of 128 MB, are sent to every task; lines never move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files into ``file_name, line_no, raw_line`` (line_no 1-based).

    Empty lines are kept. ``file_name`` is the file's base name.
    """
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("raw_line"),
    )
    blocks = raw.groupBy("file_path", "block_start").agg(F.min("row_id").alias("first"), F.count("*").alias("lines"))
    whole = Window.partitionBy("file_path").orderBy("block_start")
    block = F.xxhash64("file_path", "block_start").alias("block")
    offsets = blocks.select(block, (F.sum("lines").over(whole) - F.col("lines") - F.col("first")).alias("offset"))
    return raw.withColumn("block", block).join(F.broadcast(offsets), "block").select(
        "file_name", (F.col("offset") + F.col("row_id") + 1).alias("line_no"), "raw_line"
    )
