"""Rating validation and the canonical views derived from raw rating rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The half-star rating scale: 0.5, 1.0, ..., 5.0.
HALF_STAR_SCALE = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "ingested_at"]


def is_valid_rating(rating: Column | str = "rating") -> Column:
    """True when the rating is present and on the half-star scale."""
    rating = F.col(rating) if isinstance(rating, str) else rating
    return rating.isNotNull() & rating.isin(HALF_STAR_SCALE)


def invalid_reason(rating: Column | str = "rating") -> Column:
    """``'null_rating'``, ``'out_of_scale'`` or null for a valid rating."""
    rating = F.col(rating) if isinstance(rating, str) else rating
    return (F.when(rating.isNull(), F.lit("null_rating"))
            .when(~rating.isin(HALF_STAR_SCALE), F.lit("out_of_scale")))


def interactions(ratings: DataFrame) -> DataFrame:
    """Distinct ``(user_id, movie_id)`` pairs of all rows, rating ignored."""
    return ratings.select("user_id", "movie_id").distinct()


def rating_matrix(ratings: DataFrame) -> DataFrame:
    """The sparse rating matrix: one cell per pair with a non-null rating.

    Repeated ratings of a pair (exact re-deliveries included) are averaged;
    pairs whose ratings are all null are absent.  Off-scale values are used
    as they are.
    """
    return (ratings.where(F.col("rating").isNotNull())
            .groupBy("user_id", "movie_id")
            .agg(F.avg("rating").alias("rating")))


def validate_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid distinct rows, quarantined rows with ``reason``).

    Valid rows are deduplicated on all five columns, which collapses exact
    re-deliveries.  Movies missing from the catalog are kept.
    """
    rows = ratings.select(*RATING_COLUMNS)
    clean = rows.where(is_valid_rating()).distinct()
    quarantine = rows.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())
    return clean, quarantine


def ingest_report(ratings: DataFrame, clean: DataFrame) -> DataFrame:
    """One row of counts: read, kept, quarantined and collapsed (re-delivered) rows."""
    read = ratings.agg(
        F.count(F.lit(1)).alias("n_read"),
        F.count_if(is_valid_rating()).alias("n_valid"),
        F.count_if(~is_valid_rating()).alias("n_quarantined"))
    kept = clean.agg(F.count(F.lit(1)).alias("n_kept"))
    return (read.crossJoin(kept)
            .select("n_read", "n_kept", "n_quarantined",
                    (F.col("n_valid") - F.col("n_kept")).alias("n_collapsed")))
