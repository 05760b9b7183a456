"""Test running a corpus query from the command line."""

from quotemill.llm.__main__ import main
from tests.llm.support import collect_sorted, make_documents


def test_cli_writes_query_result(spark, tmp_path):
    make_documents(spark, [(1, "same"), (2, "Same")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        ["exact-copies", "--data-dir", str(tmp_path), "--output", str(tmp_path / "out")]
    )
    assert [
        row.kept for row in collect_sorted(spark.read.parquet(str(tmp_path / "out")))
    ] == [False, True]
