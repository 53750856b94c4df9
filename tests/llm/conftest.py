import pytest

from landfall.llm.storage import share_package


@pytest.fixture
def corpus(spark):
    """Builds a documents table from texts or from (doc_id, text, lang, source) rows."""
    share_package(spark)

    def build(rows):
        rows = [(i, r, "en", "a") if r is None or isinstance(r, str) else r for i, r in enumerate(rows)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")

    return build
