import pytest


@pytest.fixture(scope="session")
def tiny(spark):
    """Makes a DataFrame of rows that a test invents."""

    def make(rows, schema):
        return spark.createDataFrame(rows, schema)

    return make
