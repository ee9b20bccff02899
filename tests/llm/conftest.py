import pytest


@pytest.fixture(scope="session")
def rows(spark):
    """Make a DataFrame from a schema and rows."""
    return lambda schema, *values: spark.createDataFrame(list(values), schema)
