import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import COLLIDING_COLUMN_NAMES, make_df, make_edge_case_rows


@pytest.fixture
def odd_documents(spark):
    """Return the edge-case rows, plus a map column and columns whose names collide with the operators' own."""
    colliding_columns = {name: F.lit("mine") for name in COLLIDING_COLUMN_NAMES}
    return make_df(spark, make_edge_case_rows()).withColumns(
        {**colliding_columns, "tags": F.create_map(F.lit("k"), F.lit(1))}
    )


@pytest.fixture
def no_documents(spark):
    return make_df(spark, [])
