"""Item-based recommendations straight from text files, training and scoring as separate runs.

    python -m reelrank.plans.from_files train "exports/*.data" models/movies --neighbors 10
    python -m reelrank.plans.from_files score "arrived/*.csv" models/movies lists/today --length 10

Training reads tab-separated interaction files and saves every movie's neighbours in the
model folder.  Scoring reads rating CSV files, each with a header, and the saved neighbours
only: the users need not have been there at training.  Both write to the folder that the caller
names and refuse one that exists.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.recommend import exclude_seen, item_neighbors_iuf, top_n_items
from reelrank.operators.scoring import score_item_implicit
from reelrank.session import build_session
from reelrank.sources.csv_exports import parse_rating_exports
from reelrank.sources.lines import parse_interaction_lines, read_text_lines

NEIGHBORS_SCHEMA = "src_id long, dst_id long, sim double, rank long"


def train_from_files(spark: SparkSession, interaction_files: str, model_dir: str, neighbors: int = 10) -> None:
    """Save the nearest ``neighbors`` of every movie in tab-separated files; lines that don't parse are skipped."""
    lines = spark.read.text(interaction_files).select(F.lit("").alias("file"), F.col("value").alias("line"))
    pairs = parse_interaction_lines(lines, every_file=True)
    item_neighbors_iuf(pairs, neighbors).write.parquet(f"{model_dir}/neighbors")


def score_from_files(spark: SparkSession, rating_files: str, model_dir: str, output_dir: str, length: int = 10) -> None:
    """Write the ``length`` best unseen movies of every user in rating CSV files, by saved neighbours.

    A list depends on its user's own history and the model alone, and may be
    shorter or absent where the model knows too few of the movies.
    """
    lines = read_text_lines(spark, rating_files).withColumn("landed_at", F.lit(None).cast("timestamp"))
    history = parse_rating_exports(lines, every_file=True)[0].select("user_id", "movie_id").distinct()
    scores = score_item_implicit(history, saved_neighbors(spark, model_dir))
    top_n_items(exclude_seen(scores, history), length).write.parquet(output_dir)


def saved_neighbors(spark: SparkSession, model_dir: str) -> DataFrame:
    """The neighbours that a training run saved."""
    return spark.read.schema(NEIGHBORS_SCHEMA).parquet(f"{model_dir}/neighbors")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    runs = parser.add_subparsers(dest="run", required=True)
    train = runs.add_parser("train", help="save each movie's neighbours")
    train.add_argument("files", help="tab-separated interaction files: a path, folder or pattern")
    train.add_argument("model_dir", help="folder for the neighbours")
    train.add_argument("--neighbors", type=int, default=10, help="neighbours for each movie")
    score = runs.add_parser("score", help="recommend movies to the users in rating files")
    score.add_argument("files", help="rating CSV files: a path, folder or pattern")
    score.add_argument("model_dir", help="folder of a training run")
    score.add_argument("output_dir", help="folder for the lists, as Parquet")
    score.add_argument("--length", type=int, default=10, help="movies for each user")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.run == "train":
        train_from_files(spark, args.files, args.model_dir, args.neighbors)
    else:
        score_from_files(spark, args.files, args.model_dir, args.output_dir, args.length)


if __name__ == "__main__":
    main()
