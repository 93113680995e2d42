"""Readers for the raw CSV inputs: the population estimates file and the wide
cumulative feeds as they are downloaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The population file is Latin-1; Spark knows the encoding by its Java name.
POPULATION_ENCODING = "ISO-8859-1"


def read_population_csv(spark: SparkSession, path: str, encoding: str = POPULATION_ENCODING) -> DataFrame:
    """The population estimates file: every column as text (codes keep their
    leading zeros; ``build_population`` casts the two populations)."""
    return (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("inferSchema", False)
        .csv(path)
    )


def read_wide_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """A wide cumulative feed: four id columns, then one column per date, all
    as text; blank cells are null. The daily-count job reads the dates from
    the headers and the totals as numbers."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .csv(path)
    )
