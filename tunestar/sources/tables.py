"""Readers for the staged input tables of a data folder.

A data folder holds one Parquet dataset per table (``<folder>/<name>.parquet``):
``play_log`` (staged events), ``song_catalog`` (staged catalog records),
``log_lines`` (raw event log lines), ``catalog_files`` (raw catalog files) and
``user_snapshot`` (an earlier listener dimension).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunestar.session import configure


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "play_log")


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_catalog")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_files")


def user_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_snapshot")
