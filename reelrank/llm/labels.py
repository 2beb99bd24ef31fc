"""Which labelled documents a classifier may learn from, and in what amount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents with this remainder of the id's checksum are held out from learning.
HELD_OUT, FOLDS = 2, 4


def fold(doc_id: Column) -> Column:
    """The fold of a document, 0 to 3; a null id is in none."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def held_out(doc_id: Column) -> Column:
    """Whether the document takes no part in learning."""
    return F.coalesce(fold(doc_id) == HELD_OUT, F.lit(False))


def training_documents(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``doc_id, text, fold, label`` of at most ``limit`` labelled documents outside the held-out fold.

    They are the first in the order of a hash, so each labelled document is
    equally likely to be among them.  Ids with contradicting labels are left out.
    """
    known = (labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id")
             .agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other")
             .select("doc_id", "label", F.xxhash64("doc_id").alias("turn"))
             .orderBy("turn", "doc_id").limit(limit))
    return (docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(known), "doc_id")
            .select("doc_id", "text", fold(F.col("doc_id")).alias("fold"), "label"))
