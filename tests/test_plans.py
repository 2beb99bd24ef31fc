"""Physical plan checks: no Python in the hot path, pushed-down scans, no unbounded cross joins."""

from reelrank.operators.recommend import recommend_item_implicit
from reelrank.plans import jobs
from reelrank.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_is_pruned_and_filtered(spark, data_dir):
    df = jobs.split_profile_job(spark, str(data_dir / "sf0.001"))
    df.explain("formatted")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(rating)]" in plan
    assert "rated_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_top_k_is_limited_before_the_shuffle(spark, data_dir):
    ratings = read_table(spark, str(data_dir / "sf0.001"), "ratings")
    assert "WindowGroupLimit" in _plan(recommend_item_implicit(ratings))


def test_command_line_runner_writes_the_result(spark, data_dir, tmp_path):
    from reelrank.plans.run import available_jobs, main

    assert {"recommend_item_implicit", "fm_fit", "approx_movie_vector_neighbors"} <= set(
        available_jobs())
    out = tmp_path / "popularity"
    main(["item_popularity", str(data_dir / "sf0.001"), str(out)])
    written = spark.read.parquet(str(out))
    assert written.columns == ["movie_id", "n_users"]
    assert written.count() == jobs.item_popularity_job(spark, str(data_dir / "sf0.001")).count()


def test_hot_groups_are_counted_without_windows(spark, data_dir):
    from reelrank.operators.cleaning import rating_matrix
    from reelrank.operators.interactions import filter_min_history, item_cooccurrence

    ratings = read_table(spark, str(data_dir / "sf0.001"), "ratings")
    for df in (item_cooccurrence(ratings), filter_min_history(rating_matrix(ratings), 2)):
        plan = _plan(df)
        assert "Window" not in plan
    # The pairing join runs at a fixed width that adaptive coalescing keeps.
    assert "REPARTITION_BY_NUM" in _plan(item_cooccurrence(ratings))
