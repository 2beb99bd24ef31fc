"""Typed readers for the Parquet tables the jobs consume.

Each reader selects only the declared columns, so Spark prunes the Parquet
scan to them; filters added later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column types of every table the jobs read.
SCHEMAS: dict[str, dict[str, str]] = {
    "ratings": {"user_id": "bigint", "movie_id": "bigint", "rating": "double",
                "rated_at": "timestamp", "ingested_at": "timestamp"},
    "movies": {"movie_id": "bigint", "title": "string", "genres": "string"},
    "rating_lines": {"file": "string", "line_no": "bigint", "line": "string"},
    "title_lines": {"file": "string", "line_no": "bigint", "raw": "binary"},
    "feature_lines": {"file": "string", "line_no": "bigint", "line": "string"},
    "examples": {"row_id": "string", "label": "double", "features": "array<double>"},
    "fm_models": {"model_id": "bigint", "factors": "int", "w0": "double",
                  "w": "array<double>", "v": "array<array<double>>"},
    "rec_lists": {"user_id": "bigint", "movie_id": "bigint", "position": "int",
                  "algo": "string", "served_at": "timestamp"},
    "movie_vectors": {"movie_id": "bigint", "embedding": "array<double>"},
    "csv_lines": {"file": "string", "landed_at": "timestamp", "line_no": "bigint", "line": "string"},
    "vector_pairs": {"src_id": "bigint", "dst_id": "bigint"},
}


def ddl(name: str) -> str:
    """The table's schema as a DDL string, e.g. for a streaming reader."""
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS[name].items())


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared column types."""
    df = spark.read.parquet(table_path(tables_dir, name))
    columns = SCHEMAS.get(name)
    if columns is None:
        return df
    return df.select([F.col(c).cast(t).alias(c) for c, t in columns.items()])


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered ``userId,movieId,rating,timestamp`` CSV (epoch seconds) as Ratings."""
    raw = spark.read.csv(
        path, header=True,
        schema="userId bigint, movieId bigint, rating double, timestamp bigint")
    return raw.select(F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"),
                      "rating", F.col("timestamp").alias("rated_epoch"))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered UTF-8 ``movieId,title,genres`` CSV; titles may be quoted with ``""`` escapes."""
    raw = spark.read.csv(path, header=True, escape='"',
                         schema="movieId bigint, title string, genres string")
    return raw.select(F.col("movieId").alias("movie_id"), "title", "genres")
