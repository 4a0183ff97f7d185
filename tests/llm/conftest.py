import pytest


@pytest.fixture()
def docs(spark):
    """Build a table of documents from texts, numbered from 1."""
    def build(*texts):
        rows = [(i + 1, text, "en", "web", 7) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return build
