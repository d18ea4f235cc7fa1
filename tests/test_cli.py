import json
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows, values_of
from tests.samples import build_csv_content, csv_line, create_df, write_landing_files
from tillbook.cli import main

AS_OF = "--as-of=2024-01-16"


@pytest.fixture
def tillbook(spark, warehouse, capsys):
    """Provide a function that runs a CLI command, checks its exit status and returns its JSON report."""

    def run(command, status=0):
        warehouse_args = [
            f"--warehouse={warehouse.root}",
            f"--database={warehouse.database}",
        ]
        assert main([*command.split(), *warehouse_args], spark) == status
        return json.loads(capsys.readouterr().out)

    return run


@pytest.fixture
def source(tmp_path):
    null_quantity_line = "100,2024-01-14,10,100,7,North,,10.00,0.00"
    files = {
        "raw/a.csv": build_csv_content(*map(csv_line, range(100)), null_quantity_line)
    }
    return write_landing_files(tmp_path / "landing", files, modified="2024-01-15")


def test_pipeline_run_reports_all_stages(tillbook, source):
    report = tillbook(
        f"run --source={source} --prefix=raw/ --summaries daily --run-id=night {AS_OF}"
    )
    assert (report["status"], report["run_id"]) == ("SUCCESS", "night")
    assert list(report["stages"]) == [
        "ingestion",
        "transformation",
        "validation",
        "publication",
    ]
    assert report["stages"]["transformation"]["metrics"]["deduped_records"] == 100


def test_jobs_read_tables_written_by_upstream_jobs(tillbook, source, tmp_path):
    assert tillbook(f"ingest --source={source}")["records_ingested"] == 101
    assert tillbook("transform --target-date=")["deduped_records"] == 100
    assert (
        len(tillbook("validate --target-date=2024-01-15 --fail-on-critical")["columns"])
        == 5
    )
    assert tillbook(f"publish --summaries daily {AS_OF}")["blocked_by"] == []

    assert tillbook("quarantine")["records_rejected"] == 1
    assert tillbook("replay --fill quantity=1")["rows_added"] == 1
    late_dir = write_landing_files(
        tmp_path / "late", {"b.csv": build_csv_content(csv_line(0, "2024-01-16"))}
    )
    assert (
        tillbook(f"ingest-new --source={late_dir} --bronze-table=late")[
            "files_processed"
        ]
        == 1
    )
    assert tillbook("merge --delivery-table=late")["rows_removed"] == 1
    assert tillbook("refresh")["groups_recomputed"] == {"daily": 3}

    assert (
        tillbook("backfill --first-date=2024-01-14 --last-date=2024-01-14")[
            "rows_removed"
        ]
        == 1
    )
    assert tillbook("compact --table=sales_bronze")["rows"] == 101
    assert len(tillbook("superseded --table=sales_bronze")["folders"]) == 1


def test_ingest_filters_files_by_modification_time(tillbook, source):
    assert (
        tillbook(f"ingest --source={source} --modified-from=2024-01-16")[
            "files_processed"
        ]
        == 0
    )


def test_failed_quality_check_exits_with_status_one(tillbook, source, tmp_path):
    tillbook(f"watch --source={source} --checkpoint={tmp_path}/progress")
    assert tillbook(f"check --table=sales_bronze {AS_OF}")["passed"] == 4

    policy_path = tmp_path / "policy.toml"
    policy_path.write_text("[record_count]\nminimum = 500\n")
    assert (
        tillbook(
            f"check --table=sales_bronze --policy={policy_path} {AS_OF}", status=1
        )["failed"]
        == 1
    )


def test_reports_missing_table(tillbook):
    assert "sales_silver does not exist" in tillbook("validate", status=1)["error"]


def test_streams_landing_files_to_gold_and_monitoring_tables(
    tillbook, warehouse, source, tmp_path
):
    command = f"stream --source={source} --checkpoint={tmp_path}/gold --summaries daily"
    tillbook(command)
    write_landing_files(
        tmp_path / "landing",
        {"raw/b.csv": build_csv_content(csv_line(0, "2024-01-16"))},
    )
    tillbook(command)
    assert values_of(
        warehouse.table("sales_gold_daily").read(), "transaction_count"
    ) == [1, 99]

    tillbook(f"monitor --source={source} --checkpoint={tmp_path}/monitor --table=hours")
    assert values_of(warehouse.table("hours").read(), "record_count") == [102]


def test_ingest_reports_inferred_column_types(tillbook, source):
    columns = tillbook(f"ingest-inferred --source={source}")["columns"]
    types = {column["column_name"]: column["inferred_type"] for column in columns}
    assert (types["quantity"], types["sale_amount"]) == ("bigint", "double")


def test_saves_predefined_query_result_to_table(tillbook, data_root):
    report = tillbook(
        f"query --name=check_rules --data-dir={data_root}/sf0.001 --table=violations"
    )
    assert report["rows"] == 3


def test_commands_support_custom_source_schema(tillbook, spark, warehouse, tmp_path):
    schema = (
        "l_orderkey int, l_linenumber int, l_shipdate string, l_extendedprice double, "
        "l_quantity double, l_partkey int, o_custkey int, l_returnflag string"
    )
    order_lines = [
        (n // 4, n % 2, "2024-01-15", 2.5, 1.0, 7, 8, "AR"[n % 2]) for n in range(400)
    ]
    warehouse.table("sales_bronze").replace(create_df(spark, schema, *order_lines))
    config_dir = Path(__file__).parents[1] / "config"
    roles_arg = f"--roles={config_dir}/order_line_roles.toml"
    assert tillbook(f"transform {roles_arg}")["deduped_records"] == 200
    (tmp_path / "policy.toml").write_text(
        "data_freshness = false\nnull_percentage = false\n"
    )
    grouping_args = "--summaries weekly product --split-products-by l_returnflag"
    tillbook(f"publish {roles_arg} {grouping_args} --policy={tmp_path}/policy.toml")
    products_df = warehouse.table("sales_gold_product").read()
    totals_df = products_df.select("l_partkey", "l_returnflag", "total_revenue")
    assert_same_rows(totals_df, [(7, "A", 250.0), (7, "R", 250.0)])


def test_versions_snapshot_cluster_and_replace_date_commands(
    tillbook, source, tmp_path
):
    tillbook(f"run --source={source} --summaries daily {AS_OF}")
    assert tillbook("versions")["rows"] == 100
    assert tillbook("snapshot --as-of=2024-01-15 --table=before")["rows"] == 0
    assert tillbook("cluster --table=lookups --files=2")["rows"] == 100
    reload_dir = write_landing_files(
        tmp_path / "again", {"b.csv": build_csv_content(csv_line(500))}
    )
    tillbook(f"ingest --source={reload_dir} --bronze-table=again")
    assert (
        tillbook("replace-date --delivery-table=again --target-date=2024-01-15")[
            "rows_removed"
        ]
        == 100
    )
