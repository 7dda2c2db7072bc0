import pytest
from texts import prose


@pytest.fixture(scope="session")
def odd_rows():
    """Texts (doc_id, text): plain, near and exact copies, long, empty, NULL, repeated rows and ids."""
    plain = prose(1, 200)
    return [(1, plain), (2, plain), (3, plain.replace("ka", "ko", 2)), (4, prose(2, 200)), (5, prose(3, 20000)), (6, ""), (7, None),
            (8, " \n\t "), (9, "Two words"), (10, "two, WORDS!"), (11, "é"), (4, prose(2, 200)), (12, "x" * 50000), (13, "1 2 3"),
            (14, prose(4, 60)), (14, prose(5, 60)), (None, plain)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The rows with further columns whose names the operators use themselves."""
    rows = [(i, t, ["de", "fr", None][k % 3], "s", 0, "x", 1, 2, "y", 3) for k, (i, t) in enumerate(odd_rows)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, digest string, "
                                       "key int, root int, spans string, n int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
