"""Distinct users per movie over any range of days, from stored daily sketches.

Daily counts can't be added, since a user may return.  A HyperLogLog sketch
per movie and day can: united over a range, it estimates the distinct users of the range.
New ratings add sketches, also for days that have some, and never touch earlier ones.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.storage import AppendLog

#: Buckets of a sketch as a power of two: an error of about 1%; small counts are nearly exact.
LOG2_BUCKETS = 13
SKETCHES = "daily_movie_users"
_SCHEMA = "day date, movie_id long, users binary"


def add_daily_sketches(log: AppendLog, batch_id: int, ratings: DataFrame) -> bool:
    """Add the sketches of newly arrived ratings; False if that batch is already in.

    A row counts on the UTC day of ``rated_at``, however late it arrives.
    Days are kept together in the files, so a range reads only its own part.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("rated_at") / F.lit(86_400_000_000)).cast("int"))
    sketches = (ratings.groupBy(day.alias("day"), "movie_id").agg(F.hll_sketch_agg("user_id", LOG2_BUCKETS).alias("users"))
                .repartitionByRange("day", "movie_id").sortWithinPartitions("day"))
    return log.append(SKETCHES, batch_id, sketches)


def popularity_between(spark: SparkSession, log: AppendLog, first: datetime.date, last: datetime.date) -> DataFrame:
    """``from_day, to_day, movie_id, n_users_est`` of the movies rated from ``first`` to ``last``, both included."""
    sketches = log.read(SKETCHES, _SCHEMA).where(F.col("day").between(F.lit(first), F.lit(last)))
    users = F.hll_sketch_estimate(F.hll_union_agg("users"))
    return (sketches.groupBy("movie_id").agg(users.alias("n_users_est"))
            .select(F.lit(first).alias("from_day"), F.lit(last).alias("to_day"), "movie_id", "n_users_est"))
