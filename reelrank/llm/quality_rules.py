"""Quality rules: repetition within a document, and line frequency across documents.

Menus, cookie notices and footers are lines that many documents of one host
share.  Lines are normalised and hashed, the documents of a host that hold a
line are counted, lines above both limits are removed, and a document that
loses most of its text with them, or keeps too few words, is rejected.

Copies of one article share all their lines without any of them being
boilerplate, so documents with the same words count once.  Documents that
differ in a word count each: by their lines, edited copies of an article
cannot be told from pages that fill in one template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import carried, with_text, words, written

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line may stand in so many documents of one host, and in this share of them.
#: The number spares chance matches on small hosts; the share lets the limit grow with the host.
MAX_DOCUMENTS = 10
MAX_DOCUMENT_SHARE = 0.05
#: A document goes if more than this share of its text is removed.
MAX_REMOVED_SHARE = 0.8
SYMBOLS = r"[#*$%&|<>]"


def line_hash(line: Column) -> Column:
    """Hash of a line without regard to case, spacing and numbers."""
    return F.xxhash64(F.regexp_replace(F.regexp_replace(F.lower(F.trim(line)), r"\s+", " "), "[0-9]+", "0"))


def _repeated_words(triples: str) -> Column:
    """Words covered by three-word windows that occur more than once.

    ``triples`` is a column of ``(hash, at)`` sorted by hash, so equal windows
    are neighbours; covered words are counted from the sorted positions.
    """
    def repeated(x, i):
        other = lambda j: F.coalesce(F.get(triples, j)["hash"] == x["hash"], F.lit(False))
        return other(i - 1) | other(i + 1)
    return F.sort_array(F.transform(F.filter(triples, repeated), lambda x: x["at"]))


def profile(docs: DataFrame, host: str = "source", carry: list[str] | None = None) -> DataFrame:
    """Per document the base measures, and the hash, length and words of its lines with a word."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = (docs.select(carried(docs, carry), F.coalesce(F.col(host), F.lit("")).alias("host"), text.alias("text"), words(text).alias("words"))
             .withColumn("joined", F.array_join("words", ""))
             .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
             .withColumn("n_words", F.size("words").cast("long")))
    triple = lambda i: F.struct(
        F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at"))
    starts = F.when(F.col("n_words") > 2, F.sequence(F.lit(0), F.col("n_words").cast("int") - 3))
    measured = (split.withColumn("triples", F.sort_array(F.transform(starts, triple)))
                .withColumn("repeated", _repeated_words("triples")))
    step = lambda at, i: F.least(F.coalesce(F.get("repeated", i + 1) - at, F.lit(3)), F.lit(3))
    covered = F.aggregate(F.transform("repeated", step), F.lit(0), lambda total, x: total + x)
    return measured.select(
        "doc", "host", "n_words", F.xxhash64("words").alias("content"),
        F.length("joined").cast("long").alias("word_chars"),
        (F.length("joined") - F.length(F.regexp_replace("joined", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.transform("lines", lambda x: F.struct(
            line_hash(x).alias("hash"), F.length(x).alias("chars"), F.size(words(x)).alias("words"))).alias("lines"))


def frequent_lines(rows: DataFrame, max_documents: int = MAX_DOCUMENTS,
                   max_document_share: float = MAX_DOCUMENT_SHARE) -> DataFrame:
    """``host, hash`` of the lines that stand in too many distinct documents of a host."""
    hashes = F.array_distinct(F.transform("lines", lambda x: x["hash"]))
    hosts = rows.select("host", "content").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("of_host"))
    return (rows.select("host", "content", F.explode(hashes).alias("hash")).distinct()
            .groupBy("host", "hash").agg(F.count(F.lit(1)).alias("documents"))
            .where(F.col("documents") > max_documents)
            .join(hosts, "host").where(F.col("documents") > max_document_share * F.col("of_host"))
            .select("host", "hash"))


def judge(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS,
          max_document_share: float = MAX_DOCUMENT_SHARE, max_removed_share: float = MAX_REMOVED_SHARE,
          carry: list[str] | None = None) -> DataFrame:
    """``doc``, the base measures, ``removed_lines``, ``base_failed`` and ``kept`` of every document.

    ``docs`` has ``text`` and the column ``host``; ``doc`` holds its columns,
    or those named by ``carry``.  ``removed_lines`` are hashes, null if there
    are none.  A null or empty text has no words and fails the base rules; a
    null host counts as the host without a name.  Repeated rows are judged each,
    but count once for the frequency of their lines.
    """
    rows = written(profile(docs, host, carry).withColumn("row", F.monotonically_increasing_id()), "quality-profile")
    removed = (rows.select("row", "host", F.explode("lines").alias("line"))
               .select("row", "host", "line.*")
               .join(frequent_lines(rows, max_documents, max_document_share), ["host", "hash"])
               .groupBy("row").agg(F.sum("chars").alias("removed_chars"), F.sum("words").alias("removed_words"),
                                   F.collect_set("hash").alias("removed_lines")))
    chars = F.aggregate("lines", F.lit(0), lambda total, x: total + x["chars"])
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    depleted = F.coalesce((F.col("removed_chars") > max_removed_share * chars)
                          | (F.col("n_words") - F.col("removed_words") < MIN_WORDS), F.lit(False))
    return (rows.join(removed, "row", "left")
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & ~depleted)
            .drop("row", "host", "content", "lines", "removed_chars", "removed_words"))


def cleaned_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that pass, without the lines above the limits."""
    lines = F.filter(F.split("doc.text", "\n"), lambda x: ~F.array_contains("removed_lines", line_hash(x)))
    text = F.when(F.col("removed_lines").isNull(), F.col("doc.text")).otherwise(F.array_join(lines, "\n"))
    return judge(docs, **options).where("kept").select(*with_text(docs, text))
