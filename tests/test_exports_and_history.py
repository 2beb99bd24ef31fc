"""CSV exports, examples from rating history and filled lists, on small made-up rows."""

import datetime
from collections import Counter
from reelrank.operators.history_features import rating_training_examples
from reelrank.sources.csv_exports import latest_deliveries, parse_catalog_exports
from reelrank.sources.tables import ddl, read_table
from reelrank.operators.cleaning import validate_ratings
from tests.conftest import rows

T0 = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)
T1 = T0 + datetime.timedelta(hours=6)


def _lines(spark, data):
    return spark.createDataFrame(data, ddl("csv_lines"))


def test_catalog_lines(spark):
    lines = ["movieId,title,genres", '1,"A, ""B""",Drama\r', "2,,", '3,"",""', '4,"open,Drama', '5,"a"b,Drama',
             "x,a,b", "6,a,b,c", '7,a "q" b,Drama|War', "99999999999999999999,a,b", "-8, é ,x", ""]
    got = parse_catalog_exports(latest_deliveries(_lines(
        spark, [("p-movies.csv", T0, 2, "9,old,x")] + [("p-movies.csv", T1, i + 1, x) for i, x in enumerate(lines)])))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == [
        (-8, " é ", "x"), (1, 'A, "B"', "Drama"), (2, None, None), (3, None, None), (7, 'a "q" b', "Drama|War")]


def test_examples_know_only_the_past(spark, data_dir):
    clean = validate_ratings(read_table(spark, str(data_dir / "sf0.001"), "ratings"))[0].limit(700)
    data = [r.asDict() for r in clean.collect()]
    expected = Counter()
    for r in data:
        features = []
        for key in ("user_id", "movie_id"):
            known = [o["rating"] for o in data if o[key] == r[key] and max(o["rated_at"], o["ingested_at"]) < r["rated_at"]]
            features += [float(len(known)), sum(known) / len(known) if known else 0.0]
        expected[(r["user_id"], r["movie_id"], r["rated_at"], float(r["rating"] >= 4), *features)] += 1
    got = rating_training_examples(spark.createDataFrame(data, ddl("ratings"))).collect()
    assert Counter((*r[:4], *r["features"]) for r in got) == expected
    # Spread by day, some histories or all of them give the same examples.
    for large in (0, 3):
        spread = rating_training_examples(spark.createDataFrame(data, ddl("ratings")), large_history=large).collect()
        assert Counter((*r[:4], *r["features"]) for r in spread) == expected


def test_examples_sort_each_history_once(spark):
    """Ratings go to their user and to their movie once, and no example is joined to its day."""
    clean = spark.createDataFrame([], ddl("ratings"))
    plan = rating_training_examples(clean)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 2 and "Join Inner" not in plan
