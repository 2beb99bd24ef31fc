"""Recommendations from text files, and popularity over periods."""

import datetime

import pytest

from reelrank.operators.popularity_periods import add_daily_sketches, popularity_between
from reelrank.operators.recommend import recommend_item_implicit
from reelrank.plans.from_files import main, saved_neighbors
from reelrank.storage import AppendLog
from tests.conftest import rows
from tests.fixtures import TRAIN, pairs_df


def test_train_and_score_as_separate_runs(spark, tmp_path):
    # Made-up files with lines that don't parse, two of each kind.
    lines = [f"{u}\t{m}\t{r}\t88{u}" for u, m, r in TRAIN]
    (tmp_path / "a.data").write_text("\n".join([*lines[:6], "broken line", ""]))
    (tmp_path / "b.data").write_text("\n".join([*lines[6:], lines[0]]) + "\r\n")
    header = "userId,movieId,rating,timestamp\n"
    (tmp_path / "x.csv").write_text(header + "\n".join(f"{u},{m},{r},88" for u, m, r in TRAIN if u < 3) + "\n77,20,4.0,88\n77,20")
    (tmp_path / "y.csv").write_text(header + "\n".join(f"{u}, {m},{r},88\r" for u, m, r in TRAIN if u >= 3) + "\n78,999,4.0,88")
    model, lists = str(tmp_path / "model"), str(tmp_path / "lists")
    main(["train", str(tmp_path / "*.data"), model, "--neighbors", "5"])
    main(["score", str(tmp_path / "*.csv"), model, lists, "--length", "3"])
    assert saved_neighbors(spark, model).where("rank > 5").count() == 0
    found = rows(spark.read.parquet(lists), "user_id", "rank", "movie_id", "score")
    pairs = pairs_df(spark, [(u, m) for u, m, _ in TRAIN])
    expected = rows(recommend_item_implicit(pairs, 5, 3), "user_id", "rank", "movie_id", "score")
    assert [r[:3] for r in found if r[0] < 77] == [r[:3] for r in expected]
    assert [r[3] for r in found if r[0] < 77] == pytest.approx([r[3] for r in expected])
    # A user who was not there at training gets a list; one with unknown movies only gets none.
    assert {r[0] for r in found if r[0] >= 77} == {77}
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(["score", str(tmp_path / "*.csv"), model, lists])


def test_popularity_of_periods(spark, tmp_path):
    day = lambda d: datetime.datetime(2024, 1, d, 23, 59, tzinfo=datetime.timezone.utc)
    table = lambda data: spark.createDataFrame(data, "user_id long, movie_id long, rated_at timestamp")
    log = AppendLog(spark, str(tmp_path))
    first = [(u, 1, day(d)) for u in range(40) for d in (1, 2, 3)] + [(5, 2, day(3))]
    assert add_daily_sketches(log, 0, table(first + first))
    assert not add_daily_sketches(log, 0, table(first))
    # Late ratings of a day that has a sketch.
    assert add_daily_sketches(log, 1, table([(u, 1, day(2)) for u in range(30, 50)] + [(5, 3, day(9))]))
    count = lambda a, b: rows(popularity_between(spark, log, datetime.date(2024, 1, a), datetime.date(2024, 1, b)), "movie_id", "n_users_est")
    assert count(1, 1) == [(1, 40)]
    assert count(1, 9) == [(1, 50), (2, 1), (3, 1)]
    assert count(4, 8) == []
