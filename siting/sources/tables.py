"""Readers for the input tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("stations_raw", "station_pages", "zip_crosswalk", "county_dim", "ev_counts")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stations_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations_raw")


def station_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_pages")


def zip_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zip_crosswalk")


def county_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "county_dim")


def ev_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ev_counts")
