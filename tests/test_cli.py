"""Tests for parsing command-line arguments into job calls."""

import inspect
from datetime import UTC, datetime

import pytest

from reelkin.cli import COMMANDS, parse_args, run_query
from reelkin.jobs.two_stage import Stage
from reelkin.operators.presets import SIGNED


def parse_command_line(command_line: str) -> dict:
    job, arguments = parse_args(command_line.split())
    inspect.signature(job).bind("session", **arguments)
    return arguments


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        parse_args([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_resolves_preset_by_name_and_uses_default_stage():
    arguments = parse_command_line(
        "cf-two-stage --ratings r --holdout h --output o --preset signed"
    )
    assert arguments == {
        "ratings_path": "r",
        "holdout_path": "h",
        "output_path": "o",
        "stage": Stage.BOTH,
        "preset": SIGNED,
    }


def test_parses_lists_flags_and_timestamps():
    inputs = "--ratings r --holdout h --output o"
    assert parse_command_line(f"als-grid {inputs} --factor-counts 2 3")[
        "factor_counts"
    ] == [2, 3]
    cutoff = parse_command_line(f"als-blend {inputs} --cutoff 2022-06-01")["cutoff"]
    assert cutoff == datetime(2022, 6, 1, tzinfo=UTC)
    assert parse_command_line("import-ratings --input i --output o --positional")[
        "positional"
    ]


def test_runs_query_by_name(spark, data_dir, tmp_path):
    result_df = run_query(
        spark, "training_matrix_summary", data_dir, str(tmp_path / "summary")
    )
    assert result_df.first().n_users > 0
    with pytest.raises(ValueError, match="Unknown query"):
        run_query(spark, "no_such_query", data_dir, str(tmp_path / "nothing"))
