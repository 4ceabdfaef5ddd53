"""Readers for the input tables, always with declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from ratepress import schemas


def _path(location: str, name: str) -> str:
    location = location.rstrip("/")
    return location if location.endswith(".parquet") else f"{location}/{name}.parquet"


def read_publishers(spark: SparkSession, location: str) -> DataFrame:
    """One row per source: layout, date and number conventions, codes, charset."""
    return spark.read.schema(schemas.PUBLISHERS).parquet(_path(location, "publishers"))


def read_windows(spark: SparkSession, location: str) -> DataFrame:
    """One row per reporting-run request (source, as_of)."""
    return spark.read.schema(schemas.WINDOWS).parquet(_path(location, "windows"))


def read_payloads(spark: SparkSession, location: str) -> DataFrame:
    """One row per landed HTTP response, body included."""
    return spark.read.schema(schemas.PAYLOADS).parquet(_path(location, "payloads"))


def read_bulletins(spark: SparkSession, location: str) -> DataFrame:
    """One row per daily bulletin of a bank that publishes workbooks."""
    return spark.read.schema(schemas.BULLETINS).parquet(_path(location, "bulletins"))


def read_all(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(payloads, publishers, windows) from a folder holding the three tables."""
    return read_payloads(spark, location), read_publishers(spark, location), read_windows(spark, location)
