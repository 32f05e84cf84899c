from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string, lang string, source string, _extra int"


@pytest.fixture(scope="session")
def docs_of(spark: SparkSession):
    """A documents table from texts (made up for the tests), with a column that no operator knows."""

    def make(texts: list[str | None] | dict[int, str | None], lang: str | None = "en") -> DataFrame:
        pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
        return spark.createDataFrame([(k, text, lang, "s", k) for k, text in pairs], DOCS)

    return make
