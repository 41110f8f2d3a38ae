"""End-to-end CLI tests, from input files to exit codes."""

import json
import re
from pathlib import Path

import pytest

from shoplake.cli.commands import COMMANDS
from shoplake.cli.main import build_parser, main
from shoplake.schemas import CUSTOMER_FIELDS
from shoplake.sources.tables import read_record, read_table
from tests.support import assert_rows_equal, customer, settings

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(tmp_path):
    """Return a CLI runner that expands `@` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def write_lines(path, lines):
    path.parent.mkdir(parents=True)
    path.write_text("\n".join(lines))


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for name in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"usage: shoplake {name}" in capsys.readouterr().out


def test_pipeline_runs_from_csv_export_to_gold(spark, run, tmp_path):
    rows = [
        ",".join(str(customer(n)[name]) for name in CUSTOMER_FIELDS) for n in range(12)
    ]
    write_lines(
        tmp_path / "csv" / "customers.csv", [",".join(CUSTOMER_FIELDS), *rows, "99,old"]
    )
    for command in (
        "csv-load --exports @csv --folder @tables",
        "source-publish --source @tables/customers --topic @topic --rejects-path @rejects",
        "topic-health --messages customers=@topic --output @health",
        "stream-land --messages @topic --bronze-path @raw --unreadable-path @bad --trigger drain",
        "bronze-lateness --bronze @raw --output @lateness",
        "stream-silver --bronze @raw --silver-path @silver --trigger drain",
        "quality-validate --silver @silver --report-path @report",
        "stream-gold --silver @silver --gold-path @gold --state-path @state --trigger drain",
    ):
        assert run(command) == 0, command
    assert read_table(spark, str(tmp_path / "rejects")).first().customer_id == "99"
    assert read_table(spark, str(tmp_path / "health")).first().messages == 12
    assert read_table(spark, str(tmp_path / "lateness")).first().total_lines == 12
    assert read_record(spark, str(tmp_path / "gold")).first().customers_distinct == 12


def test_failed_quality_gate_returns_exit_code_1(run, tmp_path):
    for ts_ms, root in enumerate(["old", "new"]):
        line = json.dumps({"ts_ms": ts_ms, "data": customer(1)})
        write_lines(tmp_path / root / "customers/2026/01/05/13/a.jsonl", [line])
    assert run("run-gated --bronze @old @new --lake @lake --retry-delay-seconds 0") == 1
    assert (
        run("quality-validate --silver @lake/silver/customers --report-path @report")
        == 1
    )
    assert not (tmp_path / "lake" / "gold").exists()


def test_registration_and_scoring_use_same_configured_names(
    spark, run, tmp_path, caplog
):
    lines = [json.dumps({"data": customer(n)}) for n in range(20)]
    write_lines(tmp_path / "raw" / "customers/2026/01/05/13/a.jsonl", lines)
    score_cmd = 'model-ask --registry @lake/registry --payload {"dataframe_records":[{"age":30}]}'
    model_conf = {
        "spark.shoplake.model.name": "Mine",
        "spark.shoplake.model.experiment": "trial",
    }
    with settings(spark, model_conf):
        assert (run("run-gated --bronze @raw --lake @lake"), run(score_cmd)) == (0, 0)
        assert run("model-runs --registry @lake/registry --output @log") == 0
    assert read_table(spark, str(tmp_path / "log")).first()[2:4] == ("Mine", "trial")
    assert run(score_cmd) == 3
    # The input has no event time, so both `ts_ms` quality rules are skipped.
    assert len(re.findall(r"Quality rule \w+ skipped: .*ts_ms", caplog.text)) == 2


def test_csv_files_with_different_headers_load_into_one_table(spark, run, tmp_path):
    write_lines(tmp_path / "old" / "returns.csv", ["ID,reason", "1,broken"])
    write_lines(
        tmp_path / "new" / "returns" / "a.csv", ["refunded,id", "yes,2", "no,3,surplus"]
    )
    for _ in range(2):
        assert run("csv-load-by-header --files @old @new --folder @tables") == 0
    returns_df = read_table(spark, str(tmp_path / "tables" / "returns")).drop("_line")
    assert returns_df.columns == ["id", "refunded", "reason"]
    assert_rows_equal(returns_df, [("1", None, "broken"), ("2", "yes", None)])
    rejects_df = read_table(spark, str(tmp_path / "tables" / "set-aside")).select(
        "line_text", "fault"
    )
    assert_rows_equal(rejects_df, [("no,3,surplus", "surplus_fields")])


def test_job_error_exit_code_differs_from_quality_gate_failure(run, caplog):
    assert run("quality-validate --silver @nowhere --report-path @report") == 3
    assert "nowhere" in caplog.text


def test_command_cleans_up_temporary_tables(spark, sample, run, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("shoplake/*"))
    silver_path = f"{sample.path}/customer_profiles.parquet"
    assert run(f"gold-income-deciles --silver {silver_path} --output @deciles") == 0
    assert set(checkpoint_dir.glob("shoplake/*")) == paths_before
    assert read_table(spark, str(tmp_path / "deciles")).count() == 11
