import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import documents


@pytest.fixture
def no_documents(spark) -> DataFrame:
    return documents(spark, [])
