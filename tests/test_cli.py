"""Test the command-line interface."""

from holdfast.cli import main
from tests.comparison import rows


def test_query_accepts_parameters_as_options_and_publishes_result(sample_dir, out):
    assert (
        main(
            [
                "retain_last_n",
                "--input",
                sample_dir(0.001),
                "--output",
                out.location,
                "--limit",
                "2",
            ]
        )
        == 0
    )
    assert rows(out.table("result").read().select("recency").distinct()) == [(1,), (2,)]


def test_failed_strict_check_writes_report_and_exits_nonzero(sample_dir, out, capsys):
    assert (
        main(
            [
                "cluster_startup_check",
                "--input",
                sample_dir(0.01),
                "--output",
                out.location,
                "--strict",
            ]
        )
        == 1
    )
    assert "invalid settings" in capsys.readouterr().err
    assert out.table("refused").exists() and not out.table("result").exists()
