import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a table of documents with columns whose names the operators use themselves."""

    def build(rows):
        table = [(i, text, "web", 1, True) for i, text in rows]
        return spark.createDataFrame(table, "doc_id long, text string, source string, block int, kept boolean").repartition(3)

    return build
