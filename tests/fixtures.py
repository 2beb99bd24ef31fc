"""Small hand-made inputs shared by the tests."""

from pyspark.sql import SparkSession

# Worked example: train ratings of five users (user, movie, rating).
TRAIN = [
    (1, 10, 5.0), (1, 20, 3.0), (1, 30, 4.0),
    (2, 10, 4.0), (2, 20, 2.0),
    (3, 20, 5.0), (3, 30, 1.0), (3, 40, 4.0),
    (4, 30, 2.0), (4, 40, 5.0), (4, 50, 3.0),
    (5, 10, 3.0),
]
# Held-out movies of the same users.
TEST = [(1, 40), (1, 50), (2, 30), (3, 10), (4, 10), (4, 20), (4, 60), (5, 50)]


def ratings_df(spark: SparkSession, rows=TRAIN):
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double")


def pairs_df(spark: SparkSession, rows):
    return spark.createDataFrame(rows, "user_id long, movie_id long")
