"""Column expressions and table helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import new_work_dir

#: Word separators: the space and the ASCII controls from tab to carriage return.
SEPARATORS = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text as an array; empty for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    This cuts the lineage and keeps expensive columns from being computed
    again by every later use; a lost executor loses none of it.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def carried(docs: DataFrame, columns: list[str] | None = None) -> Column:
    """The named columns of ``docs`` (all by default) as the struct ``doc``.

    In a struct they cannot clash with the columns that an operator adds.
    """
    return F.struct(*[F.col(f"`{c}`") for c in columns or docs.columns]).alias("doc")


def with_text(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of the struct ``doc`` with another text, and ``n_chars`` to match it."""
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return [changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]
