import pytest


@pytest.fixture
def documents(spark):
    """Makes a small documents table from (doc_id, text, lang, source) rows."""
    def make(rows):
        padded = [(*row, *["en", "a"][len(row) - 2:]) for row in rows]
        return spark.createDataFrame(padded, "doc_id long, text string, lang string, source string")
    return make
