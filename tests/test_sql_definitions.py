"""Check that every named query handles empty input, avoids slow operators and is documented."""

from pathlib import Path

import pytest

from quotemill.plans.catalog import named_queries
from tests.support import get_plan_operators

QUERIES = named_queries()
SLOW_OPERATORS = {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"}


def assert_no_slow_operators(*dfs):
    assert (
        SLOW_OPERATORS.intersection(
            operator for df in dfs for operator in get_plan_operators(df)
        )
        == set()
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows_and_uses_no_slow_operators(
    spark, empty_dir, written, name
):
    result = QUERIES[name](spark, empty_dir)
    assert_no_slow_operators(*written, result)
    assert result.collect() == []


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
