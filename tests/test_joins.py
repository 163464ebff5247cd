"""New links against a growing history, with keys that repeat or are missing."""

from newsloom.operators.extract import unseen_links


def test_unseen_links_by_exact_url(spark):
    # Made-up keys for the test.
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("a", 4)], "url string, n int")
    history = spark.createDataFrame([("a",), ("x",), ("a",), (None,)], "url string")
    assert sorted(tuple(r) for r in unseen_links(rows, history).collect()) == [("b", 2), ("c", 3)]
