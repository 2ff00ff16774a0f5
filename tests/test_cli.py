"""End-to-end tests of each CLI command's arguments, output and exit code."""

import pyarrow.parquet as pq
import pytest

from proofbox.cli import main
from proofbox.failures.diagnosis import classify_failures
from proofbox.operators.frames import from_records
from proofbox.plans.ltv_merge import CustomerValueTable
from proofbox.reports import REPORTS
from tests.examples import BLOCKED_TABLES, CLEAN_TABLES, SALES, envelope
from tests.support import (
    arrow_table,
    data_folder,
    get_file_mtimes,
    collect_sorted,
    write_tables,
)

TASK_ATTEMPT = {"dag_id": "d", "task_id": "t", "run_id": "r", "try_number": 1}
FAILURE_TABLES = {
    "task_attempts": [TASK_ATTEMPT | {"attempt_id": 1, "state": "failed"}],
    "envelopes": [envelope(1, "2024-01-01"), envelope(2, "2024-01-01 01:00")],
    "primary_logs": [TASK_ATTEMPT | {"content": "Compilation Error"}],
    "incidents": [TASK_ATTEMPT | {"incident_id": 1}],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_command(tables, command, *options):
        location = write_tables(tmp_path / "raw", tables)
        return main([command, location, str(tmp_path / "out"), *options], spark)

    return run_command


@pytest.fixture
def bystander(tmp_path):
    """Create an unrelated file in the output directory that commands must not delete."""
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "notes.txt").touch()
    return tmp_path / "out" / "notes.txt"


def test_blocked_build_exits_with_1_until_rows_are_quarantined(run, tmp_path, capsys):
    assert run(BLOCKED_TABLES, "build") == 1
    assert "skipped" in capsys.readouterr().out
    assert not get_file_mtimes(tmp_path / "out")
    assert run(BLOCKED_TABLES, "quarantine", "--as-of", "2024-06-30") == 0
    assert len(list((tmp_path / "out" / "gold").iterdir())) == 8


def test_missing_columns_exit_with_2_before_any_write(spark, tmp_path, caplog):
    location = write_tables(tmp_path / "raw", CLEAN_TABLES)
    drifted_table = arrow_table("sales_transactions", SALES).drop_columns("totalprice")
    pq.write_table(drifted_table, f"{location}/sales_transactions.parquet")
    assert (
        main(["build", location, str(tmp_path / "out"), "--layers", "gold"], spark) == 2
    )
    assert not (tmp_path / "out").exists()

    diagnosis_df = classify_failures(
        from_records(spark, [(caplog.text,)], "log_text string")
    )
    assert collect_sorted(diagnosis_df.drop("log_text")) == [
        ("missing_column", "silver_transactions", "totalprice", True)
    ]


def test_only_failed_checks_exit_with_1(spark, tmp_path):
    command = ["audit", str(tmp_path / "raw"), str(tmp_path / "out")]
    assert main(command, spark) == 2
    write_tables(tmp_path / "raw", FAILURE_TABLES)
    (tmp_path / "raw" / "incidents.parquet").write_text(
        "A file corrupted for this test."
    )
    assert main(command, spark) == 3


@pytest.mark.parametrize(
    ("arguments", "written", "row_count"),
    [
        (
            ["validate", "--model", "silver_suppliers"],
            "agent_ci_gold/gold_dim_franchises/v*",
            5,
        ),
        (["backfill"], "gold/gold_fact_sales/v*", 7),
        (["publish-events"], "outbox", 1),
        (["dispatch", "--start", "2024-01-01T00:30"], "launches", 1),
        (["triage"], "repair_queue", 1),
        (["triage", "--start", "2024-01-01", "--end", "2024-01-02"], "repair_queue", 1),
        (["triage", "--start", "2024-01-02"], "repair_queue", 0),
        (["diagnose", "--completer", "builtins:list"], "diagnoses", 1),
    ],
)
def test_command_writes_its_table(
    spark, run, tmp_path, bystander, arguments, written, row_count
):
    assert run(CLEAN_TABLES | FAILURE_TABLES, *arguments) == 0
    assert spark.read.parquet(f"{tmp_path}/out/{written}").count() == row_count
    assert bystander.exists()


def test_sql_resolves_tables_missing_from_catalog(spark, run, capsys):
    assert run(CLEAN_TABLES, "backfill") == 0
    spark.sql("DROP TABLE gold.gold_fact_sales")
    spark.sql("DROP VIEW IF EXISTS silver.silver_customers")
    query = """
        SELECT concat('spent ', sum(total_price)) FROM gold.gold_fact_sales
        JOIN silver.silver_customers USING (customer_id)
        WHERE sales_month = '2024-05-01' AND gender = 'Female'
    """
    assert run(CLEAN_TABLES, "sql", query) == 0
    assert "spent 200" in capsys.readouterr().out


def test_sql_writes_all_rows(spark, run, tmp_path):
    assert (
        run(CLEAN_TABLES, "sql", "SELECT * FROM range(500)", "--output", str(tmp_path))
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/query").count() == 500


def test_backfill_updates_previously_built_fact_table(spark, run, tmp_path):
    options = ["--catalog", "backfilled"]
    assert run(CLEAN_TABLES, "backfill", "--month", "2024-03", *options) == 2
    without_march = [row for row in SALES if row["datetime"].month != 3]
    assert (
        run(CLEAN_TABLES | {"sales_transactions": without_march}, "heal", *options) == 0
    )
    assert run(CLEAN_TABLES, "backfill", "--month", "2024-03", *options) == 0

    options += ["--output", str(tmp_path)]
    assert run(CLEAN_TABLES, "reconcile", *options) == 0
    mismatched_df = spark.read.parquet(f"{tmp_path}/reconciliation").filter(
        "silver_rows != fact_rows"
    )
    assert mismatched_df.isEmpty()
    assert run(CLEAN_TABLES, "profile", "gold", *options) == 0
    fact_profile_df = spark.read.parquet(f"{tmp_path}/profile").filter(
        "table_name = 'gold_fact_sales'"
    )
    assert collect_sorted(fact_profile_df, "row_count") == [(7,)] * 16
    assert spark.read.parquet(f"{tmp_path}/previews/gold/gold_fact_sales").count() == 5


def test_claim_can_be_reset_manually(spark, run, tmp_path):
    assert run(FAILURE_TABLES, "dispatch") == 0
    reset_options = ["--at", "2024-01-01T06:00", "--reset", "d#t#2024-01-01"]
    assert main(["release-claims", f"{tmp_path}/out", *reset_options], spark) == 0
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/out/releases"), "claim_state"
    ) == [("reset",)]


def test_audit_writes_json(spark, run, tmp_path, bystander):
    assert run(FAILURE_TABLES, "audit") == 0
    audit_df = spark.read.json(f"{tmp_path}/out/audit_records")
    assert collect_sorted(audit_df, "final_status") == [("escalated_unfixable",)]
    assert bystander.exists()


def test_merge_ltv_is_idempotent_per_load_id(spark, run, tmp_path):
    for _ in range(2):
        assert run(CLEAN_TABLES, "merge-ltv", "--load-id", "may") == 0
    ltv_df = CustomerValueTable(spark, f"{tmp_path}/out").read()
    assert collect_sorted(ltv_df, "lifetime_value") == [(0,), (75,), (200,), (225,)]


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    landing_dir = tmp_path / "raw" / "sales_transactions.parquet"
    landing_dir.mkdir(parents=True)
    pq.write_table(
        arrow_table("sales_transactions", SALES), landing_dir / "first.parquet"
    )
    command = ["stream", "customer_ltv", f"{tmp_path}/raw", f"{tmp_path}/out"]
    assert main(command, spark) == 0
    assert spark.read.parquet(f"{tmp_path}/out/table").count() == 4


def test_report_prints_or_writes_output(spark, tmp_path, bystander, capsys):
    command = [
        "report",
        "payment_method_shares",
        write_tables(tmp_path / "raw", CLEAN_TABLES),
    ]
    assert main(command, spark) == 0
    assert "100.0" in capsys.readouterr().out
    assert (
        main([*command, "--output", f"{tmp_path}/out", "--format", "orc"], spark) == 0
    )
    report_df = spark.read.orc(f"{tmp_path}/out/payment_method_shares")
    assert collect_sorted(report_df) == [("card", 500, 100.0)]
    assert bystander.exists()


def test_report_accepts_date_overrides(spark, tmp_path, capsys):
    command = ["report", "claim_ledger", write_tables(tmp_path, FAILURE_TABLES)]
    assert main(command, spark) == 0
    assert "d#t#2024-01-01" not in capsys.readouterr().out
    assert main([*command, "--dates", "as_of=2024-01-02T12:00"], spark) == 0
    assert "d#t#2024-01-01" in capsys.readouterr().out
    for invalid_override in ("as_of=yesterday", "until=2024-01-02"):
        with pytest.raises(SystemExit, match="2"):
            main([*command, "--dates", invalid_override], spark)


def test_trained_classifier_diagnoses_failures_in_repair_queue(spark, tmp_path):
    location = data_folder("sf0.01")
    output_dir = str(tmp_path)
    assert (
        main(
            ["report", "learn_failure_classes", location, "--output", output_dir], spark
        )
        == 0
    )
    classifier_path = f"{output_dir}/learn_failure_classes_artifacts"
    assert (
        main(["diagnose", location, output_dir, "--classifier", classifier_path], spark)
        == 0
    )
    assert main(["triage", location, output_dir], spark) == 0
    fixable_df = spark.read.parquet(f"{output_dir}/repair_queue")
    joined_df = fixable_df.join(
        spark.read.parquet(f"{output_dir}/diagnoses"), list(TASK_ATTEMPT)
    )
    assert (
        joined_df.filter("error_type = predicted_type").count()
        > 0.9 * fixable_df.count()
    )


def test_help_describes_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}: {report.query.__doc__}" in help_text
        for name, report in REPORTS.items()
    )
    assert "[first_month=DATE] [last_month=DATE]" in help_text
