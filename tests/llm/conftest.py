import pytest
from pyspark import cloudpickle

import retentio

# Workers may start in another folder: library functions travel by value.
cloudpickle.register_pickle_by_value(retentio)


@pytest.fixture()
def corpus(spark):
    """Made-up documents with copies, repeats, odd characters, nulls and an extra column."""
    base = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, base, "a"),
        (2, base, "a"),
        (3, base.replace("word5 ", "other "), "b"),
        (4, "intro " + " ".join(f"word{i}" for i in range(10, 45)) + " outro é ü", "b"),
        (5, "the the " * 40, None),
        (6, None, "c"),
        (7, "", "c"),
        (8, " \t\n", "c"),
        (9, "One", "c"),
        (9, "One", "c"),
        (10, "x" * 5000 + " " + base, "a"),
        (None, "nobody's text", "a"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'kept' AS size")
