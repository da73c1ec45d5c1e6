"""Reading the input tables from a folder of Parquet files, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicgrid import schemas

_SCHEMAS = {
    "tweets": schemas.TWEETS,
    "points": schemas.POINTS,
    "grid_specs": schemas.GRID_SPECS,
    "area_requests": schemas.AREA_REQUESTS,
    "fake_keywords": schemas.FAKE_KEYWORDS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
