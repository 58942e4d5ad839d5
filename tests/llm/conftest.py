import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
#: Made up for the tests: nulls in every column, an empty text, blanks only, a repeated row and an extra column's clash.
ODD = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t ", "en", None, 4), (None, "no id here", "en", "a", 10),
       (4, "one two three", None, "b", 13), (4, "one two three", None, "b", 13), (5, "é ß 漢字 🙂 " * 3, "de", "b", 24)]


@pytest.fixture
def documents(spark):
    """Makes a documents table from texts, or (doc_id, text) pairs."""
    def make(texts, lang="en"):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, lang, "made-up", len(t or "")) for i, t in rows], DOCUMENTS)
    return make


@pytest.fixture
def odd_documents(spark):
    return spark.createDataFrame(ODD, DOCUMENTS)


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
