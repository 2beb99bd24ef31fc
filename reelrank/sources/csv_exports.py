"""CSV exports held as one row per line: ``file, landed_at, line_no, line``.

A delivery is one ``(file, landed_at)``; a file may be delivered again under
its name, and its latest delivery then replaces the earlier ones.  Line 1 of
a delivery is its header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER = r"\A-?[0-9]+\z"
DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
# A field in quotes, where a quote is written as two, or one that does not start with a quote.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_CATALOG_LINE = rf"\A{_FIELD},{_FIELD},{_FIELD}\z"


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """The lines of every file's latest delivery."""
    latest = lines.groupBy("file").agg(F.max("landed_at").alias("landed_at"))
    return lines.join(latest, ["file", "landed_at"], "left_semi")


def parse_rating_exports(lines: DataFrame, every_file: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split the lines of ``-ratings-`` files into (ratings, lines that do not parse).

    A rating line has exactly the fields user, movie, rating and epoch
    seconds, each trimmed of spaces, tabs and carriage returns; quotes have no
    meaning.  Off-scale ratings are kept.  Headers are in neither result.
    With ``every_file`` the names of files don't matter.
    """
    fields = F.transform(F.split("line", ",", -1), lambda f: F.trim(f, F.lit(" \t\r")))

    def number(i: int, pattern: str, kind: str) -> Column:
        return F.when(F.get("_fields", i).rlike(pattern), F.get("_fields", i).try_cast(kind))

    parsed = (lines.where((F.lit(every_file) | F.col("file").contains("-ratings-")) & (F.col("line_no") > 1))
              .withColumn("_fields", fields)
              .select("file", "landed_at", "line_no", "line", F.size("_fields").alias("_n"),
                      number(0, INTEGER, "bigint").alias("user_id"), number(1, INTEGER, "bigint").alias("movie_id"),
                      number(2, DECIMAL, "double").alias("rating"), number(3, INTEGER, "bigint").alias("rated_epoch")))
    values = ["user_id", "movie_id", "rating", "rated_epoch"]
    good = F.coalesce(F.col("_n") == 4, F.lit(False))
    for value in values:
        good = good & F.col(value).isNotNull()
    return (parsed.where(good).select("file", "landed_at", "line_no", *values),
            parsed.where(~good).select("file", "landed_at", "line_no", "line"))


def parse_catalog_exports(lines: DataFrame) -> DataFrame:
    """``movie_id, title, genres`` of the lines of ``-movies.csv`` files.

    Fields may be quoted.  Lines without exactly three fields, with an
    unclosed quote or without an integer id are dropped.  Empty titles and
    genres become null; other text stays as written, and repeated ids stay.
    """
    def field(i: int) -> Column:
        raw = F.regexp_extract("_line", _CATALOG_LINE, i)
        inner = F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(raw.startswith('"'), inner).otherwise(raw), F.lit(""))

    return (lines.where(F.col("file").endswith("-movies.csv") & (F.col("line_no") > 1))
            .select(F.regexp_replace("line", r"\r\z", "").alias("_line"))
            .where(F.col("_line").rlike(_CATALOG_LINE))
            .select(field(1).alias("_id"), field(2).alias("title"), field(3).alias("genres"))
            .select(F.when(F.col("_id").rlike(INTEGER), F.col("_id").try_cast("bigint")).alias("movie_id"), "title", "genres")
            .where(F.col("movie_id").isNotNull()))
