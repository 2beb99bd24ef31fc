"""Parsers for raw text exports held as one row per line.

Each parser takes a DataFrame of ``file string, line_no bigint, line string``
(or ``raw binary`` for the ISO-8859-1 title file) and returns typed rows.
Splitting, trimming and number checks are built-in string functions, so a
parser is a single narrow stage with no Python in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# An integer field: an optional minus sign followed by digits.
INTEGER_PATTERN = r"^-?[0-9]+$"
# Characters trimmed from both ends of a tab-separated id field.
ID_TRIM_CHARS = " \t\r"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file, line_no, line`` rows, ``line_no`` from 1 per file.

    A large file is read as many splits in parallel, and no step gathers a
    whole file into one task.  Within a split, rows keep their order and
    their ids from ``monotonically_increasing_id`` are consecutive, so a
    line's number is the count of lines in the file's earlier splits plus
    its offset inside its own split.  The earlier-split counts are a prefix
    sum over a table with one row per split, which is then joined back.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = (raw.groupBy("_path", "_block")
              .agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))))
    line_no = F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)
    return (raw.join(splits, ["_path", "_block"])
            .select("file", line_no.cast("long").alias("line_no"), "line"))


def _integer_field(field: Column) -> Column:
    """The field as a 64-bit integer, or null when it is not one."""
    trimmed = F.trim(field, F.lit(ID_TRIM_CHARS))
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint"))


def _interaction_fields(lines: DataFrame, every_file: bool = False) -> DataFrame:
    fields = F.split(F.col("line"), "\t", -1)
    return (lines.where(F.lit(True) if every_file else F.col("file").endswith(".data"))
            .withColumn("_n_fields", F.size(fields))
            .withColumn("user_id", _integer_field(F.element_at(fields, 1)))
            .withColumn("movie_id", F.when(F.col("_n_fields") >= 2,
                                           _integer_field(F.element_at(fields, 2)))))


def _interaction_ok() -> Column:
    return (F.col("_n_fields") >= 2) & F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()


def parse_interaction_lines(lines: DataFrame, keep_position: bool = False, every_file: bool = False) -> DataFrame:
    """Tab-separated ``user item [rating [time]]`` lines of ``.data`` files as id pairs.

    Field 1 is the user and field 2 the movie; later fields are ignored.  A
    line with fewer than two fields, or whose first two fields (trimmed of
    spaces, tabs and carriage returns) are not 64-bit integers, is dropped.
    Repeated lines are kept.  With ``every_file`` the names of files don't matter.
    """
    parsed = _interaction_fields(lines, every_file).where(_interaction_ok())
    columns = (["file", "line_no"] if keep_position else []) + ["user_id", "movie_id"]
    return parsed.select(*columns)


def interaction_line_rejects(lines: DataFrame) -> DataFrame:
    """The ``.data`` lines that :func:`parse_interaction_lines` drops, as stored."""
    parsed = _interaction_fields(lines)
    return parsed.where(~_interaction_ok()).select("file", "line_no", "line")


def _tokens(line: Column, pattern: str = r"\S+") -> Column:
    return F.regexp_extract_all(line, F.lit(pattern), 0)


class MalformedLineError(ValueError):
    """Raised when a strict parser meets a line it cannot read."""


def parse_rating_lines(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Whitespace-separated ``user item rating [...]`` lines of ``.base`` files.

    Fields are split on runs of white space (leading white space ignored).
    With ``strict`` (the default) any line with fewer than three fields or an
    unparsable field fails the read, naming the file and line number of the
    first bad line; otherwise bad lines are dropped.
    """
    tokens = _tokens(F.col("line"))
    parsed = (lines.where(F.col("file").endswith(".base"))
              .withColumn("_tokens", tokens)
              .withColumn("user_id", F.when(F.element_at("_tokens", 1).rlike(INTEGER_PATTERN),
                                            F.element_at("_tokens", 1).try_cast("bigint")))
              .withColumn("movie_id", F.when(F.element_at("_tokens", 2).rlike(INTEGER_PATTERN),
                                             F.try_element_at("_tokens", F.lit(2)).try_cast("bigint")))
              .withColumn("rating", F.element_at("_tokens", 3).try_cast("double")))
    ok = ((F.size("_tokens") >= 3) & F.col("user_id").isNotNull()
          & F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    if strict:
        first_bad = (parsed.where(~ok).select("file", "line_no", "line")
                     .orderBy("file", "line_no").limit(1).collect())
        if first_bad:
            bad = first_bad[0]
            raise MalformedLineError(
                f"{bad['file']}:{bad['line_no']}: malformed rating line {bad['line']!r}")
    return parsed.where(ok).select("user_id", "movie_id", "rating")


def parse_title_lines(title_lines: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """Headerless ``id|title|...`` lines, decoded from ``encoding``, as one title per id.

    No quoting: quote characters belong to the title.  Empty lines, lines
    whose first field is not an integer and lines with an empty title are
    skipped.  When an id occurs on several lines the greatest title (by code
    point) wins, since a distributed scan has no notion of the last line.
    """
    text = F.decode(F.col("raw"), encoding)
    fields = F.split(text, r"\|", -1)
    parsed = (title_lines
              .withColumn("_fields", fields)
              .withColumn("movie_id", _integer_field(F.element_at("_fields", 1)))
              .withColumn("title", F.when(F.size("_fields") >= 2, F.element_at("_fields", 2))))
    kept = parsed.where(F.col("movie_id").isNotNull() & F.col("title").isNotNull()
                        & (F.col("title") != ""))
    return kept.groupBy("movie_id").agg(F.max("title").alias("title"))


def parse_feature_lines(lines: DataFrame, header: bool = True, first_col: int = 2) -> DataFrame:
    """Whitespace tables ``row_id label f1 ... fn`` as labelled examples.

    With ``header``, line 1 of every file is skipped.  Fields are split on
    runs of spaces or tabs, surrounding white space ignored.  Field 0 is the
    row id, field 1 the 0/1 label, and fields from ``first_col`` (0-based)
    on are the features; ``y = 2·label − 1``.  Both options are honoured
    whatever the file looks like.
    """
    body = lines.where(F.col("line_no") > 1) if header else lines
    tokens = _tokens(F.col("line"), r"[^ \t\r\n]+")
    parsed = body.withColumn("_tokens", tokens).where(F.size("_tokens") > 0)
    n_features = F.greatest(F.size("_tokens") - F.lit(first_col), F.lit(0))
    features = F.transform(F.slice("_tokens", first_col + 1, n_features),
                           lambda t: t.try_cast("double"))
    label = F.try_element_at("_tokens", F.lit(2)).try_cast("double")
    return parsed.select(
        "file",
        F.element_at("_tokens", 1).alias("row_id"),
        label.alias("label"),
        (F.lit(2.0) * label - F.lit(1.0)).alias("y"),
        features.alias("features"))
