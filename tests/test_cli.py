from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import pytest

from recgraph import cli
from tests.support import jan, collect_rows, stored

EXAMPLE_ARGS = [
    "--start",
    "2020-01-03",
    "--end",
    "2020-01-04",
    "--window-days",
    "3",
    "--anchor",
    "A",
]


def test_writes_report_to_table_of_same_name(spark, example, folder):
    command = [
        "audience_window_sweep",
        example,
        *EXAMPLE_ARGS,
        "--other-windows",
        "1",
        "2",
    ]
    cli.run(spark, cli.parse([*command, "--output", folder.path]))
    result_df = stored(folder / "audience_window_sweep").filter("channel_id = 'A'")
    assert result_df.columns[2:] == ["users_1", "users_2", "users_3"]
    assert collect_rows(result_df) == Counter(
        [(jan(3), "A", 2, 2, 3), (jan(4), "A", 0, 2, 2)]
    )


def test_job_writes_result_alongside_its_intermediate_tables(spark, example, folder):
    command = [
        "approx_rolling_audience",
        example,
        *EXAMPLE_ARGS,
        "--output",
        folder.path,
    ]
    cli.run(spark, cli.parse(command))
    assert stored(folder / "audience_sketches").count() == 6
    assert stored(folder / "estimated_audiences").count() == 5


def test_prints_result_when_output_is_omitted(spark, example, capsys):
    cli.run(spark, cli.parse(["channel_leaning", example, *EXAMPLE_ARGS]))
    assert "LEFT" in capsys.readouterr().out


@pytest.mark.parametrize("command", [[], ["view_spikes"]])
def test_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.parse([*command, "--help"])
    assert "far more views" in capsys.readouterr().out
