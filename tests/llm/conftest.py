import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a small documents table from rows that may leave out language, source and length."""

    def build(rows):
        full = [row + ("en", "a", 0)[len(row) - 2 :] for row in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")

    return build
