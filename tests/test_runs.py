from dataclasses import replace
from unittest.mock import Mock

import pytest

from tests.comparison import assert_same_rows, values_of
from tests.inspection import SIMULATED_OUTAGE_MESSAGE, files_by_partition
from tests.samples import build_csv_content, csv_line, day, write_landing_files, moment
from tillbook.plans import etl
from tillbook.plans.runs import DataRejectedError, run_stages
from tillbook.sources.tables import Table


def statuses(report):
    return [result.status for result in report.stages.values()]


@pytest.fixture
def job(warehouse, tmp_path):
    lines = [csv_line(transaction_id) for transaction_id in range(100)] + [
        csv_line(100, "2024-01-14")
    ]
    landing_dir = write_landing_files(tmp_path, {"a.csv": build_csv_content(*lines)})
    return etl.SalesEtl(
        warehouse, landing_dir, as_of=moment("2024-01-16"), summaries=["daily"]
    )


def daily_counts(job):
    return (
        job.warehouse.table("sales_gold_daily")
        .read()
        .select("sale_date", "transaction_count")
    )


def test_stage_retries_are_limited_and_every_attempt_is_logged(warehouse):
    log = warehouse.table("log")
    stages = {
        "flaky": Mock(side_effect=[OSError(SIMULATED_OUTAGE_MESSAGE), {"rows": 3}]),
        "broken": Mock(side_effect=OSError(SIMULATED_OUTAGE_MESSAGE)),
        "later": Mock(),
    }
    report = run_stages(stages, log, "run", attempts=2, retry_wait_seconds=0)

    assert (report.status, statuses(report)) == (
        "FAILED",
        ["SUCCESS", "FAILED", "NOT_RUN"],
    )
    assert [stage.call_count for stage in stages.values()] == [2, 2, 0]
    assert report.stages["flaky"].metrics == {"rows": 3}
    assert (
        values_of(log.read(), "error")
        == [None] + [f"OSError: {SIMULATED_OUTAGE_MESSAGE}"] * 3
    )
    with pytest.raises(RuntimeError, match="failed in broken"):
        report.raise_if_failed()


def test_data_rejected_error_is_not_retried(warehouse):
    stage = Mock(side_effect=DataRejectedError("too many nulls", {"rows": 3}))
    report = run_stages({"check": stage}, warehouse.table("log"), "run")
    assert (stage.call_count, report.stages["check"].metrics) == (1, {"rows": 3})


def test_completed_stages_are_skipped_only_for_same_run_id(warehouse):
    stage = Mock(return_value={"rows": 3})
    reports = [
        run_stages({"load": stage}, warehouse.table("log"), run_id)
        for run_id in ("a", "a", "b")
    ]
    assert stage.call_count == 2
    assert reports[1] == reports[0]


def test_run_resumes_from_failed_silver_stage(job, monkeypatch):
    original_save = Table._save

    def fail_on_silver_save(table, entry):
        if table.name.endswith(etl.SILVER_TABLE):
            raise OSError(SIMULATED_OUTAGE_MESSAGE)
        original_save(table, entry)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "_save", fail_on_silver_save)
        assert statuses(job.run(attempts=1)) == [
            "SUCCESS",
            "FAILED",
            "NOT_RUN",
            "NOT_RUN",
        ]
    assert not job.warehouse.table(etl.SILVER_TABLE).exists()
    bronze_files = files_by_partition(job.warehouse.table(etl.BRONZE_TABLE))

    assert job.run().status == "SUCCESS"
    assert files_by_partition(job.warehouse.table(etl.BRONZE_TABLE)) == bronze_files
    assert_same_rows(
        daily_counts(job), [(day("2024-01-14"), 1), (day("2024-01-15"), 100)]
    )


def test_incremental_run_applies_date_correction_without_double_counting(job, tmp_path):
    job.run().raise_if_failed()
    write_landing_files(
        tmp_path, {"b.csv": build_csv_content(csv_line(100, "2024-01-16"))}
    )
    incremental_job = replace(
        job, load_type="incremental", target_date="2024-01-16", run_id="next"
    )
    incremental_job.run().raise_if_failed()
    assert_same_rows(
        daily_counts(job), [(day("2024-01-15"), 100), (day("2024-01-16"), 1)]
    )


def test_sale_reverts_to_original_date_when_correction_is_removed(job, tmp_path):
    write_landing_files(
        tmp_path, {"b.csv": build_csv_content(csv_line(100, "2024-01-16"))}
    )
    job.run().raise_if_failed()
    write_landing_files(
        tmp_path, {"b.csv": build_csv_content(csv_line(200, "2024-01-16"))}
    )
    replace(
        job, load_type="incremental", target_date="2024-01-16", run_id="next"
    ).run().raise_if_failed()
    expected = [
        (day("2024-01-14"), 1),
        (day("2024-01-15"), 100),
        (day("2024-01-16"), 1),
    ]
    assert_same_rows(daily_counts(job), expected)


def test_new_files_run_loads_late_rows_and_processes_only_new_data(job, tmp_path):
    job.run().raise_if_failed()
    # Change the already ingested file so that rereading it would show up in the results.
    write_landing_files(
        tmp_path, {"a.csv": build_csv_content(csv_line(999))}, "2024-01-01"
    )
    write_landing_files(
        tmp_path,
        {"b.csv": build_csv_content(csv_line(200, "2023-06-01"))},
        "2100-01-01",
    )
    replace(job, load_type="new_files", run_id="abandoned").run(
        ["ingestion"]
    ).raise_if_failed()
    write_landing_files(
        tmp_path, {"c.csv": build_csv_content(csv_line(201, "n/a"))}, "2100-01-02"
    )
    report = replace(job, load_type="new_files", policy=None, run_id="next").run()

    assert report.stages["ingestion"].metrics["files_processed"] == 1
    assert report.stages["transformation"].metrics["partitions_rewritten"] == (
        "2023-06-01",
        "unknown",
    )
    assert report.stages["publication"].metrics == {"daily": 2}
    expected = [
        (None, 1),
        (day("2023-06-01"), 1),
        (day("2024-01-14"), 1),
        (day("2024-01-15"), 100),
    ]
    assert_same_rows(daily_counts(job), expected)


def test_gold_is_refreshed_after_unpublished_silver_rebuild(job, tmp_path):
    job.run().raise_if_failed()
    write_landing_files(
        tmp_path, {"a.csv": build_csv_content(*map(csv_line, range(150)))}
    )
    replace(job, run_id="unpublished").run(
        ["ingestion", "transformation"]
    ).raise_if_failed()
    replace(job, load_type="new_files", run_id="next").run().raise_if_failed()
    assert_same_rows(daily_counts(job), [(day("2024-01-15"), 150)])


def test_run_without_valid_sales_fails_validation(job, tmp_path):
    write_landing_files(
        tmp_path, {"a.csv": build_csv_content(csv_line(1, amount="-1.00"))}
    )
    report = job.run()
    assert statuses(report) == ["SUCCESS", "SUCCESS", "FAILED", "NOT_RUN"]
    assert "no rows to check" in report.stages["validation"].error
