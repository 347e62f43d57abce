"""Test CLI argument validation and the commands not covered by the stage tests."""

import pytest

from quartermill import cli

PATH_ARGS = ["--landing", "in", "--store", "out"]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ([], "required"),
        (["gather", *PATH_ARGS], "invalid choice"),
        (["history", *PATH_ARGS, "--date", "2024-02-30"], "not a date"),
        (["history", *PATH_ARGS, "--today", "May 7"], "not a date"),
        (["history", *PATH_ARGS, "--window", "2.5"], "not a whole number"),
        (["run", "plans.history.nothing", *PATH_ARGS], "not a job"),
        (["run", "plans.history.merge_loads", *PATH_ARGS], "not a job"),
        (["history", *PATH_ARGS, "--window", "-1"], "not a whole number"),
    ],
)
def test_invalid_arguments_exit_with_usage_error(capsys, arguments, complaint):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    stderr = capsys.readouterr().err
    assert exc_info.value.code == 2 and "usage:" in stderr and complaint in stderr


def test_reporting_and_export_commands(spark, awkward_tables, tmp_path, capsys):
    def run_cli(*arguments):
        common_args = [
            "--landing",
            awkward_tables,
            "--store",
            str(tmp_path),
            "--date",
            "2024-05-07",
        ]
        cli.run_command(
            spark, cli.parse_arguments([arguments[0], *common_args, *arguments[1:]])
        )
        return capsys.readouterr().out

    run_cli("tickers")
    run_cli("merge-loads")
    assert (
        "source\tmetric\tn_values" in (stdout := run_cli("stats"))
        and "\nActual\teps\t" in stdout
    )
    assert len(run_cli("words", "--top", "2").splitlines()) == 1 + 3 * 2

    store_input_args = ("--landing", str(tmp_path))
    expected_outputs = {
        (
            "run",
            "plans.load_log.load_report",
            *store_input_args,
        ): "load_report.parquet/*.parquet",
        (
            "run",
            "plans.wide_history.wide_history_export",
            *store_input_args,
        ): "exports/2024-05-07_*/*/part-*",
        (
            "run",
            "plans.load_log.load_log_csv_export",
            *store_input_args,
        ): "exports/report/log_date=2024-05-07/*.csv",
        (
            "run",
            "plans.analytics.beat_streaks",
            *store_input_args,
        ): "results/beat_streaks.parquet/*.parquet",
        (
            "run",
            "streaming.jobs.stream_ticker_status",
            *store_input_args,
        ): "streams/ticker_status/status/*/base/*.parquet",
        (
            "run",
            "streaming.jobs.stream_ticker_master",
            *store_input_args,
        ): "streams/ticker_master/tickers/*/base/*.parquet",
        (
            "run",
            "streaming.jobs.stream_release_alerts",
            *store_input_args,
        ): "streams/release_alerts/figures/*.parquet",
        (
            "run",
            "plans.snapshots.ticker_test_sample",
            *store_input_args,
        ): "dated/tickers_test/*/*=2024-05-07/*.csv",
        (
            "backfill",
            "--suffix",
            "tickers_test",
        ): "backfills/*/snapshot_date=2024-05-07/*.parquet",
        ("run", "plans.records.records_to_table"): "exports/records/*.csv",
        (
            "run",
            "plans.history_stage.manifest_fetch_status",
        ): "results/manifest_fetch_status.parquet/*.parquet",
        ("compact",): "estimate_history/*/base/*.parquet",
        ("import",): "imports/history.parquet/*.parquet",
    }
    for arguments, pattern in expected_outputs.items():
        run_cli(*arguments)
        assert any(tmp_path.glob(pattern)), arguments
