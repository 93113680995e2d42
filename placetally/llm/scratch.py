"""Intermediate tables, written once to the shared folder and read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from placetally.session import shared_root


def scratch_path(df: DataFrame, purpose: str) -> str:
    """A new folder name under the shared folder of ``df``'s session."""
    return f"{shared_root(df.sparkSession)}/placetally-llm/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: later steps start from the
    files, so a lost executor costs a reread and nothing is computed twice."""
    path = scratch_path(df, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
