"""Test the command-line interface."""

import json

import pytest

from quotemill.cli import main
from quotemill.sources.datasets import PRICE_TICKS
from tests.support import timestamp_at, append_parquet_file


def test_history_json_returns_backfilled_bars(spark, tmp_path, capsys):
    ticks_dir = append_parquet_file(
        tmp_path / "ticks",
        PRICE_TICKS,
        [(1, "A", timestamp_at(0), 1.0), (2, "a", timestamp_at(60), 2.0)],
    )
    store_dir = str(tmp_path / "store")
    main(["backfill", "--prices", ticks_dir, "--store", store_dir])
    capsys.readouterr()
    main(
        [
            "history-json",
            "--bars",
            store_dir,
            "--prices",
            ticks_dir,
            "--symbol",
            "A",
            "--now",
            "2024-03-15T01:00+01:00",
        ]
    )
    assert json.loads(capsys.readouterr().out) == [
        {"date": "2024-03-14 00:00:00", "price": 1.5}
    ]


def test_named_query_accepts_parameters_and_writes_output(spark, odd_dir, tmp_path):
    main(
        [
            "query",
            "market_beta",
            "--data-dir",
            odd_dir,
            "--leader",
            "Élan",
            "--output",
            str(tmp_path / "betas"),
        ]
    )
    symbols = {
        row.symbol for row in spark.read.parquet(str(tmp_path / "betas")).collect()
    }
    assert "zorvanite" in symbols and "élan" not in symbols


def test_missing_path_arguments_exit_with_error(capsys):
    with pytest.raises(SystemExit):
        main(["consume", "--topic", "somewhere"])
    assert "--store, --checkpoint" in capsys.readouterr().err
