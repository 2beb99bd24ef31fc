"""Labelled examples from rating rows, each using only what was known when it was given."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.storage import written_once

# Ratings from this value on are positive examples.
POSITIVE_RATING = 4.0


# Ratings from which on a key's running sums are taken day by day, so that one task need not hold them all.
LARGE_HISTORY = 100_000


def _with_known_history(rows: DataFrame, clean: DataFrame, key: str, count: str, mean: str, large: int) -> DataFrame:
    """Add the number and the mean of the key's ratings in ``clean`` known before each row's ``rated_at``.

    A rating is known from the later of ``rated_at`` and ``ingested_at`` on.
    Running sums are taken over a key's whole history at once.  That of a key
    with more than ``large`` ratings is spread over tasks by day, and each day
    starts with a row that holds the totals of the earlier ones.
    """
    spread = F.broadcast(clean.groupBy(F.col(key).alias("_key")).count().where(F.col("count") > large).select("_key"))
    known = clean.select(key, F.greatest("rated_at", "ingested_at").alias("_at"), F.lit(1).cast("long").alias("_n"),
                         F.col("rating").alias("_sum"))
    asked = rows.withColumns({"_at": F.col("rated_at"), "_n": F.lit(0).cast("long"), "_sum": F.lit(0.0)})
    # A large key has rows without known ratings on some days, so the days come from both.
    days = (known.unionByName(clean.select(key, F.col("rated_at").alias("_at"), F.lit(0).cast("long").alias("_n"), F.lit(0.0).alias("_sum")))
            .join(spread, F.col(key) == F.col("_key"), "left_semi")
            .groupBy(key, F.date_trunc("day", "_at").alias("_day")).agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum")))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    starts = (days.withColumns({"_n": F.sum("_n").over(earlier), "_sum": F.sum("_sum").over(earlier)})
              .where(F.col("_n") > 0))
    events = (asked.unionByName(known, allowMissingColumns=True)
              .join(spread, F.col(key) == F.col("_key"), "left")
              .withColumn("_day", F.when(F.col("_key").isNotNull(), F.date_trunc("day", "_at"))).drop("_key")
              .unionByName(starts, allowMissingColumns=True))
    # Totals have no time and come first.  At equal times the rows that ask come first, so they see strictly earlier ratings only.
    so_far = Window.partitionBy(key, "_day").orderBy("_at", "_n").rowsBetween(Window.unboundedPreceding, 0)
    running = events.withColumns({"_known": F.sum("_n").over(so_far), "_total": F.sum("_sum").over(so_far)}).where("_n = 0")
    return running.select(*rows.columns, F.col("_known").cast("double").alias(count),
                          F.when(F.col("_known") > 0, F.col("_total") / F.col("_known")).otherwise(0.0).alias(mean))


def rating_training_examples(clean: DataFrame, large_history: int = LARGE_HISTORY) -> DataFrame:
    """One labelled example per row of validated ratings.

    ``features``: how many ratings of the user were known and their mean, then
    the same for the movie; a mean over none is 0.  Later ratings never change
    earlier examples.  Histories of more than ``large_history`` ratings are
    spread over tasks.
    """
    clean = written_once(clean.select("user_id", "movie_id", "rating", "rated_at", "ingested_at"), "clean-ratings")
    asked = clean.select("user_id", "movie_id", "rating", "rated_at")
    by_user = _with_known_history(asked, clean, "user_id", "user_count", "user_mean", large_history)
    both = _with_known_history(by_user, clean, "movie_id", "movie_count", "movie_mean", large_history)
    return both.select("user_id", "movie_id", "rated_at",
                       (F.col("rating") >= POSITIVE_RATING).cast("double").alias("label"),
                       F.array("user_count", "user_mean", "movie_count", "movie_mean").alias("features"))
