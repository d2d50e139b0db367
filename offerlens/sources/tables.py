"""Reading the raw tables and writing processed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens import schemas


def raw_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table (Parquet) with its declared schema."""
    return spark.read.schema(schemas.RAW_SCHEMAS[name]).parquet(raw_path(source_dir, name))


def read_offer_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "offer_catalog")


def read_customer_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "customer_profiles")


def read_offer_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "offer_events")


def read_json(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a raw table shipped as JSON lines (or one JSON array per line)."""
    return spark.read.schema(schemas.RAW_SCHEMAS[name]).json(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what a previous run wrote."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stage(
    spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write ``df`` and read it back: cuts lineage and lets a job restart here.

    With ``partition_by``, filters on those columns prune whole folders when
    the table is read.  The read-back has ``df``'s columns in their order.
    """
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a small report as CSV with a header row."""
    df.write.mode("overwrite").option("header", True).csv(path)
