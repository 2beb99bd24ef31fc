import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: nulls in every column, empty, short and long texts, repeated rows, an extra column."""
    article = " ".join(f"word{i} of chapter{i}" for i in range(60))
    rows = [(1, article, "a", 5), (2, article + " and more", "a", 6), (2, article + " and more", "a", 6),
            (3, None, "b", None), (4, "", None, 0), (5, "two words", "b", 9), (6, "two words", None, 9),
            (7, " \n\t ", "b", 4), (None, "no id here", "a", 10), (8, "x " * 50_000, "c", 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    return docs.withColumns({"size": F.lit("mine"), "row": F.lit(1)})
