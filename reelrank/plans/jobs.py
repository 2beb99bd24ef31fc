"""One function per job: ``(spark, tables_dir) -> DataFrame``.

Each job reads the Parquet tables ``<tables_dir>/<name>.parquet`` it needs,
runs on Spark, writes the tables it is responsible for into a fresh folder
under the session's shared work folder (``spark.checkpoint.dir``), and
returns its result.  Parameters are the documented defaults of each job.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import fm as fm_ops
from reelrank.operators.approx_neighbors import (
    approx_item_neighbors_sampled,
    approx_movie_vector_neighbors,
    approx_user_neighbors,
)
from reelrank.operators import metrics
from reelrank.operators.cleaning import (
    ingest_report,
    interactions,
    rating_matrix,
    validate_ratings,
)
from reelrank.operators.filled_lists import fill_with_popular
from reelrank.operators.history_features import rating_training_examples
from reelrank.operators.interactions import (
    approx_item_popularity,
    candidate_items,
    capped_item_cooccurrence,
    filter_min_history,
    item_cooccurrence,
    item_pairs,
    item_popularity,
    rating_matrix_wide,
    user_histories,
    user_pairs,
)
from reelrank.operators.popularity_periods import add_daily_sketches, popularity_between
from reelrank.operators.recommend import (
    attach_titles,
    exclude_seen,
    item_neighbors_corated,
    item_neighbors_iuf,
    last_recommendations,
    recommend_item_implicit,
    recommend_item_weighted,
    recommend_user_based,
    recommendation_lists,
    recommendation_reasons,
    recommendation_title_lists,
    related_movies_with_titles,
    top_rated_per_user,
    user_neighbors_cosine,
)
from reelrank.operators.scoring import score_item_implicit, score_item_weighted, score_user_based
from reelrank.operators.similarity import (
    item_similarity_corated,
    item_similarity_cosine,
    item_similarity_iuf,
    user_similarity_cosine,
    vector_pair_cosine,
)
from reelrank.operators.splits import TEST, TRAIN, exact_holdout_split, fold_split, holdout_split, linear_split, split_profile
from reelrank.operators.upsert import merge_latest, replace_user_lists
from reelrank.operators.vector_neighbors import movie_vector_neighbors
from reelrank.plans import evaluation, maintenance
from reelrank.session import new_work_dir
from reelrank.sources.catalog import catalog_load
from reelrank.sources.csv_exports import latest_deliveries, parse_catalog_exports, parse_rating_exports
from reelrank.sources.lines import (
    interaction_line_rejects,
    parse_feature_lines,
    parse_interaction_lines,
    parse_rating_lines,
    parse_title_lines,
)
from reelrank.sources.tables import read_table
from reelrank.storage import AppendLog, TableStore

# Split point between the stored history and the update batch of the
# incremental and refresh jobs.
UPDATE_CUTOFF = datetime.datetime(2024, 7, 1, tzinfo=datetime.timezone.utc)
# Periods that the popularity report covers, first and last day included.
POPULARITY_PERIODS = [(datetime.date(2018, 1, 1), datetime.date(2024, 12, 31)), (datetime.date(2024, 1, 1), datetime.date(2024, 12, 31)),
                      (datetime.date(2023, 11, 20), datetime.date(2024, 2, 10))]
# Setting that caps the movies per user in the capped co-occurrence job; without it all count.
HISTORY_CAP_SETTING = "spark.reelrank.historyCap"
# Estimated cosine a sampled item neighbour must reach to be kept.
STRONG_SIMILARITY = 0.3
# Held-out examples of the FM jobs: row ids ending in this character.
HOLDOUT_SUFFIX = "0"
# Feature files meant as test data end in this suffix.
TEST_FILE_SUFFIX = "-2.txt"


def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, job))


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_load(read_table(spark, tables_dir, "movies"))


def _parity_pairs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Distinct interaction pairs split 50/50 by the parity rule."""
    return evaluation.parity_split(interactions(_ratings(spark, tables_dir)))


# ------------------------------------------------------------------ ingest and sources

def ratings_ingest_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ratings table; quarantine with reasons; counts report."""
    ratings = _ratings(spark, tables_dir)
    clean, quarantine = validate_ratings(ratings)
    store = _store(spark, "ratings_ingest")
    store.write("ratings_clean", clean)
    store.write("ratings_quarantine", quarantine)
    store.write("ingest_report", ingest_report(ratings, store.read("ratings_clean")))
    return store.read("ratings_clean")


def ratings_upsert_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rating per pair, merged batch by batch (a batch replayed changes nothing)."""
    ratings = _ratings(spark, tables_dir)
    store = _store(spark, "ratings_current")
    earlier = ratings.where(F.col("ingested_at") < F.lit(UPDATE_CUTOFF))
    later = ratings.where(F.col("ingested_at") >= F.lit(UPDATE_CUTOFF))
    store.write("current", merge_latest(None, earlier))
    store.write("current", merge_latest(store.read("current"), later))
    return store.read("current").select("user_id", "movie_id", "rating", "rated_at")


def catalog_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the clean catalog."""
    store = _store(spark, "catalog")
    store.write("catalog", _catalog(spark, tables_dir))
    return store.read("catalog")


def rating_lines_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interaction_line_rejects(read_table(spark, tables_dir, "rating_lines"))


def parse_interaction_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_interaction_lines(read_table(spark, tables_dir, "rating_lines"))


def parse_rating_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_rating_lines(read_table(spark, tables_dir, "rating_lines"))


def parse_title_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_title_lines(read_table(spark, tables_dir, "title_lines"))


def parse_feature_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_feature_lines(read_table(spark, tables_dir, "feature_lines"))


def read_catalog_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_catalog_exports(latest_deliveries(read_table(spark, tables_dir, "csv_lines")))


# ------------------------------------------------------------------ splits and profiles

def holdout_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdout_split(_ratings(spark, tables_dir), 0.2, 1)


def exact_holdout_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_holdout_split(rating_matrix(_ratings(spark, tables_dir)), 0.2, 1)


def fold_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fold_split(interactions(_ratings(spark, tables_dir)), folds=2, fold=1, seed=1)


def split_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rated = _ratings(spark, tables_dir).where(F.col("rating").isNotNull())
    return split_profile(linear_split(rated, 5, (0,), 1))


# ------------------------------------------------------------------ interaction views

def rating_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_matrix(_ratings(spark, tables_dir))


def rating_matrix_wide_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_matrix_wide(rating_matrix(_ratings(spark, tables_dir)), list(range(10)))


def user_histories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_histories(_ratings(spark, tables_dir))


def item_popularity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_popularity(_ratings(spark, tables_dir))


def approx_item_popularity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_item_popularity(_ratings(spark, tables_dir))


def item_popularity_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audiences of three periods from daily sketches, which two loads of ratings have added."""
    ratings = _ratings(spark, tables_dir)
    log = AppendLog(spark, new_work_dir(spark, "popularity_periods"))
    add_daily_sketches(log, 0, ratings.where(F.col("ingested_at") < F.lit(UPDATE_CUTOFF)))
    add_daily_sketches(log, 1, ratings.where(F.col("ingested_at") >= F.lit(UPDATE_CUTOFF)))
    return reduce(DataFrame.unionByName, (popularity_between(spark, log, *period) for period in POPULARITY_PERIODS))


def filter_min_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_min_history(rating_matrix(_ratings(spark, tables_dir)), 2)


def item_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_pairs(rating_matrix(_ratings(spark, tables_dir)))


def user_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_pairs(rating_matrix(_ratings(spark, tables_dir)))


def item_cooccurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_cooccurrence(_ratings(spark, tables_dir))


def capped_item_cooccurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cap = spark.conf.get(HISTORY_CAP_SETTING, None)
    return capped_item_cooccurrence(_ratings(spark, tables_dir), int(cap) if cap else None)


def candidate_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candidate_items(_ratings(spark, tables_dir))


def cooccurrence_incremental_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base graph from rows ingested before the cutoff, then the later rows merged in."""
    ratings = _ratings(spark, tables_dir)
    store = _store(spark, "cooccurrence")
    maintenance.store_cooccurrence_base(
        store, ratings.where(F.col("ingested_at") < F.lit(UPDATE_CUTOFF)))
    maintenance.update_cooccurrence(
        store, ratings.where(F.col("ingested_at") >= F.lit(UPDATE_CUTOFF)))
    return store.read("cooccurrence")


# ------------------------------------------------------------------ similarity and neighbours

def item_similarity_iuf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_similarity_iuf(_ratings(spark, tables_dir))


def item_similarity_corated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_similarity_corated(rating_matrix(_ratings(spark, tables_dir)))


def user_similarity_cosine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_similarity_cosine(rating_matrix(_ratings(spark, tables_dir)))


def item_similarity_cosine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_similarity_cosine(rating_matrix(_ratings(spark, tables_dir)))


def vector_pair_cosine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vector_pair_cosine(read_table(spark, tables_dir, "movie_vectors"),
                              read_table(spark, tables_dir, "vector_pairs"))


def item_neighbors_iuf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_neighbors_iuf(_ratings(spark, tables_dir), 10)


def item_neighbors_corated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_neighbors_corated(_ratings(spark, tables_dir), 3)


def user_neighbors_cosine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_neighbors_cosine(_ratings(spark, tables_dir), 10)


def movie_vector_neighbors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_vector_neighbors(read_table(spark, tables_dir, "movie_vectors"), 10)


def approx_movie_vector_neighbors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_movie_vector_neighbors(read_table(spark, tables_dir, "movie_vectors"), 10)


def approx_user_neighbors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_user_neighbors(rating_matrix(_ratings(spark, tables_dir)), 10)


def approx_item_neighbors_sampled_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_item_neighbors_sampled(rating_matrix(_ratings(spark, tables_dir)),
                                         STRONG_SIMILARITY)


def related_movies_with_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, "related_movies")
    related = related_movies_with_titles(item_neighbors_iuf(_ratings(spark, tables_dir), 10),
                                         _catalog(spark, tables_dir))
    store.write("related_movies", related)
    return store.read("related_movies")


# ------------------------------------------------------------------ scores and recommendations

def score_item_implicit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = _ratings(spark, tables_dir)
    return score_item_implicit(ratings, item_neighbors_iuf(ratings, 10))


def score_item_weighted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = _ratings(spark, tables_dir)
    return score_item_weighted(rating_matrix(ratings), item_neighbors_corated(ratings, 3))


def score_user_based_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = _ratings(spark, tables_dir)
    return score_user_based(rating_matrix(ratings), user_neighbors_cosine(ratings, 10))


def recommend_item_implicit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: write and return the top-10 implicit item-based lists."""
    store = _store(spark, "recommendations")
    store.write("recommendations", recommend_item_implicit(_ratings(spark, tables_dir), 10, 10))
    return store.read("recommendations")


def recommend_item_weighted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend_item_weighted(_ratings(spark, tables_dir), 3, 3, exclude_rated=False)


def recommend_item_weighted_unseen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend_item_weighted(_ratings(spark, tables_dir), 3, 3, exclude_rated=True)


def recommend_user_based_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend_user_based(_ratings(spark, tables_dir), 10, 10)


def top_rated_per_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_rated_per_user(_ratings(spark, tables_dir), 10)


def last_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return last_recommendations(recommend_user_based(_ratings(spark, tables_dir), 10, 10), 10)


def recommendation_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh a served table (built from the earlier rows) with lists from all rows."""
    ratings = _ratings(spark, tables_dir)
    store = _store(spark, "recommendation_refresh")
    store.write("served", recommend_item_implicit(
        ratings.where(F.col("ingested_at") < F.lit(UPDATE_CUTOFF)), 10, 10))
    store.write("fresh", recommend_item_implicit(ratings, 10, 10))
    fresh = store.read("fresh")
    store.write("served", replace_user_lists(store.read("served"), fresh))
    refreshed_users = fresh.select("user_id").distinct()
    return store.read("served").join(refreshed_users, "user_id", "left_semi")


def recommendation_reasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the top-10 implicit lists with the movie that explains each entry."""
    store = _store(spark, "recommendation_reasons")
    store.write("recommendation_reasons",
                recommendation_reasons(_ratings(spark, tables_dir), _catalog(spark, tables_dir), 10, 10))
    return store.read("recommendation_reasons")


def recommendation_lists_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unseen movies for everyone who rated or was served: item-based first, then popular ones."""
    ratings = _ratings(spark, tables_dir)
    store = _store(spark, "filled_lists")
    store.write("item_based", recommend_item_implicit(ratings, 10, 10))
    users = ratings.select("user_id").union(read_table(spark, tables_dir, "rec_lists").select("user_id"))
    store.write("filled", fill_with_popular(store.read("item_based"), ratings, users, 10))
    return store.read("filled")


def exclude_seen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exclude_seen(read_table(spark, tables_dir, "rec_lists"), _ratings(spark, tables_dir))


def attach_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attach_titles(read_table(spark, tables_dir, "rec_lists"), _catalog(spark, tables_dir))


def recommendation_title_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, "title_lists")
    store.write("title_lists", recommendation_title_lists(
        read_table(spark, tables_dir, "rec_lists"), _catalog(spark, tables_dir)))
    return store.read("title_lists")


# ------------------------------------------------------------------ metrics and end-to-end runs

def recall_at_n_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _parity_pairs(spark, tables_dir)
    return metrics.recall_at_n(recommend_item_implicit(train, 10, 10), train, test)


def precision_at_n_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _parity_pairs(spark, tables_dir)
    return metrics.precision_at_n(recommend_item_implicit(train, 10, 10), train, test, 10)


def catalog_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = _parity_pairs(spark, tables_dir)
    return metrics.catalog_coverage(recommend_item_implicit(train, 10, 10), train)


def mean_log_popularity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = _parity_pairs(spark, tables_dir)
    return metrics.mean_log_popularity(recommend_item_implicit(train, 10, 10), train)


def evaluate_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _parity_pairs(spark, tables_dir)
    return evaluation.evaluate_item_implicit(train, test, 10, 10)


def item_cf_k_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _parity_pairs(spark, tables_dir)
    return evaluation.k_sweep(train, test, [5, 10, 20, 40], 10, _store(spark, "k_sweep"))


def precision_recall_by_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _parity_pairs(spark, tables_dir)
    return evaluation.list_length_sweep(train, test, [1, 5, 10, 20], 10,
                                        _store(spark, "length_sweep"))


def compare_recommenders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rated = rating_matrix(_ratings(spark, tables_dir))
    train, test = evaluation.parity_split(rated)
    return evaluation.compare_recommenders(train, test, 10, 10)


def item_cf_implicit_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ``.data`` lines → pairs → parity folds → top-10 lists → four metrics."""
    store = _store(spark, "item_cf_evaluation")
    parsed = parse_interaction_lines(read_table(spark, tables_dir, "rating_lines"))
    pairs = linear_split(parsed.distinct(), 2, (1,), 1)
    store.write("split_pairs", pairs)
    pairs = store.read("split_pairs")
    train = pairs.where(F.col("split") == TRAIN).select("user_id", "movie_id")
    test = pairs.where(F.col("split") == TEST).select("user_id", "movie_id")
    store.write("recommendations", recommend_item_implicit(train, 10, 10))
    report = metrics.evaluate_recommendations(store.read("recommendations"), train, test, 10)
    store.write("metrics", report)
    return store.read("metrics")


def item_cf_weighted_title_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly parsed ``.base`` ratings → weighted item CF (K=3, N=3) → title lists."""
    store = _store(spark, "weighted_title_lists")
    ratings = parse_rating_lines(read_table(spark, tables_dir, "rating_lines"))
    titles = parse_title_lines(read_table(spark, tables_dir, "title_lines"))
    recs = recommend_item_weighted(ratings, 3, 3, exclude_rated=False)
    store.write("title_lists", recommendation_lists(recs, titles, ratings))
    return store.read("title_lists")


def user_cf_titled_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout (mod-5 rule) → split profile → user CF on train → titles → last 10 rows."""
    store = _store(spark, "user_cf")
    rated = _ratings(spark, tables_dir).where(F.col("rating").isNotNull())
    split = linear_split(rated, 5, (0,), 1)
    store.write("split_profile", split_profile(split))
    train = split.where(F.col("split") == TRAIN).drop("split")
    titled_recs = attach_titles(recommend_user_based(train, 10, 10), _catalog(spark, tables_dir))
    store.write("titled_recommendations", titled_recs)
    tail = last_recommendations(store.read("titled_recommendations"), 10)
    return tail.select("user_id", "movie_id", "rank", "title")


def user_cf_csv_title_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV exports → ratings and catalog → user-based lists (K=10, N=10) → title lists."""
    store = _store(spark, "csv_title_lists")
    lines = latest_deliveries(read_table(spark, tables_dir, "csv_lines"))
    store.write("ratings", parse_rating_exports(lines)[0])
    ratings = store.read("ratings")
    titles = parse_catalog_exports(lines).groupBy("movie_id").agg(F.max("title").alias("title"))
    store.write("title_lists", recommendation_lists(recommend_user_based(ratings, 10, 10), titles, ratings))
    return store.read("title_lists")


def served_lists_evaluation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.served_lists_evaluation(read_table(spark, tables_dir, "rec_lists"),
                                           _ratings(spark, tables_dir))


# ------------------------------------------------------------------ factorization machines

def _examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "examples")


def _models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fm_models")


def _holdout(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    held = F.col("row_id").endswith(HOLDOUT_SUFFIX)
    return examples.where(~held), examples.where(held)


def min_max_scale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm_ops.min_max_scale(_examples(spark, tables_dir))


def fm_predict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm_ops.fm_predict(_examples(spark, tables_dir), _models(spark, tables_dir)).select(
        "model_id", "row_id", "raw", "probability", "prediction")


def fm_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm_ops.fm_accuracy(_examples(spark, tables_dir), _models(spark, tables_dir))


def fm_log_loss_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm_ops.fm_log_loss(_examples(spark, tables_dir), _models(spark, tables_dir))


def fm_gradient_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm_ops.fm_gradient(_examples(spark, tables_dir), _models(spark, tables_dir))


def fm_gradient_descent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    examples = fm_ops.min_max_scale(_examples(spark, tables_dir))
    start = _models(spark, tables_dir).where(F.col("model_id") == 1)
    return fm_ops.fm_gradient_descent(examples, start, 10, 0.1).select("w0", "w", "v", "log_loss")


def fm_scaled_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _holdout(_examples(spark, tables_dir))
    scaled = fm_ops.min_max_scale(test, fit_on=train)
    model = _models(spark, tables_dir).where(F.col("model_id") == 1)
    return fm_ops.fm_predict(scaled, model).select("row_id", "label", "probability", "prediction")


# Training settings of the FM jobs (adamW, full batch).
FM_FACTORS = 8
FM_FACTOR_SWEEP = [1, 2, 4, 8, 16]
FM_STEP_SIZE = 0.05
FM_MAX_ITER = 100


def _train_fm(store: TableStore, train: DataFrame, test: DataFrame,
              factors: int = FM_FACTORS) -> tuple[DataFrame, DataFrame]:
    """Fit the scaler on train, train an FM, and return (model row, scaled test)."""
    store.write(f"scaler_{factors}", fm_ops.fit_min_max(train))
    bounds = store.read(f"scaler_{factors}")
    model = fm_ops.fm_fit(fm_ops.apply_min_max(train, bounds), factors=factors,
                          step_size=FM_STEP_SIZE, max_iter=FM_MAX_ITER)
    store.write(f"model_{factors}", model)
    return store.read(f"model_{factors}"), fm_ops.apply_min_max(test, bounds)


def fm_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _holdout(_examples(spark, tables_dir))
    model, scaled_test = _train_fm(_store(spark, "fm_fit"), train, test)
    return model.crossJoin(fm_ops.holdout_accuracy(scaled_test, model))


def fm_holdout_log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and calibration of a freshly trained model on the held-out examples."""
    train, test = _holdout(_examples(spark, tables_dir))
    model, scaled_test = _train_fm(_store(spark, "fm_holdout_log_loss"), train, test)
    return fm_ops.holdout_report(scaled_test, model)


def fm_factor_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, "fm_factor_sweep")
    train, test = _holdout(_examples(spark, tables_dir))
    store.write("scaler", fm_ops.fit_min_max(train))
    bounds = store.read("scaler")
    store.write("models", fm_ops.fm_fit_sizes(fm_ops.apply_min_max(train, bounds), FM_FACTOR_SWEEP,
                                              step_size=FM_STEP_SIZE, max_iter=FM_MAX_ITER))
    models = store.read("models").withColumn("model_id", F.col("factors").cast("long"))
    found = fm_ops.fm_accuracy(fm_ops.apply_min_max(test, bounds), models)
    return (models.join(found, "model_id", "left")
            .select("factors", F.col("accuracy").alias("holdout_accuracy")))


def fm_train_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature files → header skipped → scaler on train files → FM → accuracy on test files."""
    store = _store(spark, "fm_train_evaluate")
    parsed = parse_feature_lines(read_table(spark, tables_dir, "feature_lines"))
    is_test = F.col("file").endswith(TEST_FILE_SUFFIX)
    model, scaled_test = _train_fm(store, parsed.where(~is_test), parsed.where(is_test))
    scored = fm_ops.fm_predict(scaled_test, model.select(F.lit(0).cast("long").alias("model_id"),
                                                         "w0", "w", "v"))
    report = (scored.agg(F.count(F.lit(1)).alias("n_rows"),
                         F.count_if(F.col("prediction") != F.col("label")).alias("n_errors"))
              .withColumn("accuracy", F.lit(1.0) - F.col("n_errors") / F.col("n_rows")))
    store.write("accuracy_report", report)
    return store.read("accuracy_report")


def fm_score_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the test files with the model and the scaler bounds that training saved."""
    store = _store(spark, "fm_score_new_files")
    parsed = parse_feature_lines(read_table(spark, tables_dir, "feature_lines"))
    is_new = F.col("file").endswith(TEST_FILE_SUFFIX)
    model, scaled = _train_fm(store, parsed.where(~is_new), parsed.where(is_new))
    scored = fm_ops.fm_predict(scaled, model.withColumn("model_id", F.lit(0).cast("long")))
    store.write("scored", scored.select("row_id", "label", "probability", "prediction"))
    return store.read("scored")


def rating_training_examples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return labelled examples from what was known when each rating was given."""
    store = _store(spark, "rating_training_examples")
    store.write("examples", rating_training_examples(validate_ratings(_ratings(spark, tables_dir))[0]))
    return store.read("examples")
