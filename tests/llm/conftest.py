import pytest

from vesta.session import build_session

ODD = [None, "", "   \n\t", "!!! 123", "a", "one two three", "one two three"]


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", 4, extra={"spark.driver.memory": "4g"})


@pytest.fixture(scope="session")
def documents(spark, tmp_path_factory):
    """Makes a documents table with repeated ids and texts, nulls, odd texts, one very long text and extra columns."""
    def make(texts):
        rows = [(i, text, "en", "made up", i) for i, text in enumerate([*texts, *ODD, "long text. " * 30_000])]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, node long")
    return make
