"""Check that Spark can plan operators that compare rows on all columns when the input is a wide materialized table."""

import pytest

from codestrata.llm.exact_dedup import drop_exact_duplicates
from codestrata.llm.sharding import shard_documents
from codestrata.runtime import materialize
from tests.building import rows


@pytest.mark.parametrize(
    ("operator", "n_rows"), [(drop_exact_duplicates, 5), (shard_documents, 10)]
)
def test_preserves_100_extra_columns(spark, operator, n_rows):
    extra_columns = (f"id + {number} AS field_{number}" for number in range(100))
    docs_df = materialize(
        spark.range(10).selectExpr(
            "id AS doc_id", "string(id % 5) AS text", *extra_columns
        )
    )
    assert rows(operator(docs_df), *docs_df.columns) == rows(docs_df)[:n_rows]
