"""Readers of text tables, and written intermediate tables, shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunestar.session import stored
from tunestar.sources.tables import read_table

__all__ = ["documents", "read_table", "stored"]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
