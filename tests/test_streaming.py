import time
from itertools import pairwise

import pytest

from tests import brute_force
from tests.comparison import assert_same_rows, values_of
from tests.inspection import stopped_at
from tests.samples import (
    create_bronze_df,
    build_csv_content,
    csv_line,
    create_df,
    write_landing_files,
    generate_dirty_sales,
    moment,
    sale,
)
from tillbook.operators.summaries import daily_summary
from tillbook.plans.compaction import compact_loads
from tillbook.plans.gold import get_gold_tables
from tillbook.plans.silver import build_silver_sales
from tillbook.schema import SALES_COLUMNS
from tillbook.sources.datasets import DATASET_SCHEMAS
from tillbook.sources.landing import LandingFiles
from tillbook.sources.partitioning import Grain, drop_partition_column
from tillbook.streaming import bronze, monitors, silver
from tillbook.streaming.control import StreamControl
from tillbook.streaming.replay import split_by_time


class SalesStreamSource:
    """A streaming sales source that tests append to, with one checkpoint for the consuming query."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.progress = base_dir / "progress"
        self.inbox.mkdir()
        self.control = StreamControl(str(self.progress))
        self.sales = spark.readStream.schema(DATASET_SCHEMAS["bronze_sales"]).parquet(
            str(self.inbox)
        )

    def add(self, *rows):
        create_bronze_df(self.spark, *rows).write.parquet(
            str(self.inbox), mode="append"
        )

    def forget_last_batch(self):
        """Delete the last checkpoint commit to simulate a failure between batch write and commit."""
        commits_dir = self.progress / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in [
            *commits_dir.glob(f"{last_batch_id}*"),
            *commits_dir.glob(f".{last_batch_id}.*"),
        ]:
            path.unlink()


@pytest.fixture
def feed(spark, tmp_path):
    return SalesStreamSource(spark, tmp_path)


def run_in_batches(feed, batches, start_query):
    """Restart the streaming query for each batch, and replay the second batch."""
    for batch_index, rows in enumerate(batches):
        feed.add(*rows)
        start_query().awaitTermination()
        if batch_index == 1:
            feed.forget_last_batch()
            replay_query = start_query()
            replay_query.awaitTermination()
            assert replay_query.recentProgress[0].numInputRows > 0


def test_files_are_ingested_exactly_once_regardless_of_age_or_failure(
    warehouse, feed, tmp_path
):
    bronze_table = warehouse.table("bronze")
    dead_letter_table = warehouse.table("dead_letters")
    # The second record is deliberately malformed.
    content = build_csv_content(csv_line(1), "broken")
    landing_dir = tmp_path / "landing"

    def run_stream():
        bronze.ingest_files(
            str(landing_dir), bronze_table, dead_letter_table, feed.control
        ).awaitTermination()

    write_landing_files(
        landing_dir,
        {"new/a.csv": content, "new/a.csv.tmp": content},
        modified="2024-01-15",
    )
    run_stream()
    write_landing_files(landing_dir, {"b.csv": content}, modified="1999-01-01")
    with stopped_at(dead_letter_table, "replace_partitions"):
        run_stream()
    run_stream()
    run_stream()
    assert values_of(bronze_table.read(), "file_key") == ["b.csv", "new/a.csv"]
    assert values_of(dead_letter_table.read(), "file_key") == ["b.csv", "new/a.csv"]
    assert None not in values_of(bronze_table.read(), "ingestion_timestamp")


def test_replay_preserves_rows_of_streams_sharing_a_table(warehouse, feed, tmp_path):
    tables = warehouse.table("bronze"), warehouse.table("dead_letters")
    controls = {"csv": feed.control, "json": StreamControl(str(tmp_path / "other"))}

    def run_stream(file_format):
        source = LandingFiles(str(tmp_path / "landing"), "raw/")
        bronze.ingest_files(
            source, *tables, controls[file_format], file_format
        ).awaitTermination()

    for n, name in enumerate(["raw/_late/a", "raw/b"]):
        files = {
            f"{name}.csv": f"\n{csv_line(n)}",
            f"{name}.json": f'{{"transaction_id": {n + 10}}}',
        }
        write_landing_files(tmp_path / "landing", files)
        run_stream("csv")
        run_stream("json")
    compact_loads(tables[0])
    feed.forget_last_batch()
    run_stream("csv")
    assert values_of(tables[0].read(), "transaction_id") == [0, 1, 10, 11]


def test_running_stream_ingests_hidden_files(warehouse, tmp_path):
    bronze_table = warehouse.table("bronze")
    landing_dir = tmp_path / "landing"
    control = StreamControl(
        str(tmp_path / "progress"), "200 milliseconds", supply_seconds=0.5
    )
    landing_dir.mkdir()
    query = bronze.ingest_files(
        LandingFiles(str(landing_dir), "raw/"),
        bronze_table,
        warehouse.table("rest"),
        control,
    )
    try:
        write_landing_files(
            tmp_path / "upload",
            {
                "a.csv": build_csv_content(csv_line(1)),
                ".b.csv": build_csv_content(csv_line(2)),
            },
        )
        (tmp_path / "upload").rename(landing_dir / "raw")
        deadline = time.monotonic() + 60
        while sum(batch.numInputRows for batch in query.recentProgress) < 4:
            assert not query.awaitTermination(1) and time.monotonic() < deadline
    finally:
        query.stop()
    assert values_of(bronze_table.read(), "file_key") == ["raw/.b.csv", "raw/a.csv"]


def test_json_lines_can_be_streamed_but_documents_cannot(warehouse, feed, tmp_path):
    tables = warehouse.table("bronze"), warehouse.table("dead_letters")
    landing_dir = write_landing_files(
        tmp_path / "landing", {"a.json": '{"transaction_id": 1}'}
    )
    bronze.ingest_files(landing_dir, *tables, feed.control, "json").awaitTermination()
    assert values_of(tables[0].read(), "transaction_id") == [1]
    with pytest.raises(ValueError, match="cannot be read as a stream"):
        bronze.ingest_files(landing_dir, *tables, feed.control, "json_document")


def test_deduplication_drops_late_duplicates_and_keeps_corrections(warehouse, feed):
    output_table = warehouse.table("first_sightings")
    first_batch = generate_dirty_sales(seed=15, count=100)
    second_batch = generate_dirty_sales(seed=16, count=100)
    late_duplicates = [
        row | {"ingestion_timestamp": moment("2030-01-01")}
        for row in first_batch + second_batch
    ]
    batches = [
        first_batch,
        second_batch + first_batch[:10],
        [*late_duplicates, first_batch[0] | {"quantity": 99}],
    ]
    run_in_batches(
        feed,
        batches,
        lambda: bronze.deduplicate_sales(feed.sales, output_table, feed.control),
    )

    expected = {tuple(row[name] for name in SALES_COLUMNS) for row in sum(batches, [])}
    assert_same_rows(drop_partition_column(output_table.read()), expected)


def test_deduplication_partially_aggregates_in_jvm_before_shuffle(
    warehouse, feed, capsys
):
    feed.add(sale(1), sale(1))
    query = bronze.deduplicate_sales(
        feed.sales, warehouse.table("first_sightings"), feed.control
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "partial_min" in plan and "Arrow" not in plan


def test_run_once_stream_snapshots_state_without_changelog(warehouse, feed):
    feed.add(sale(1), sale(2))
    bronze.deduplicate_sales(
        feed.sales, warehouse.table("first_sightings"), feed.control
    ).awaitTermination()
    state_suffixes = {path.suffix for path in (feed.progress / "state").rglob("*")}
    assert ".sst" in state_suffixes and ".changelog" not in state_suffixes


def test_dead_letter_routing_is_exactly_once_after_failure_between_writes(
    spark, warehouse, feed
):
    accepted_table = warehouse.table("accepted")
    rejected_table = warehouse.table("rejected")
    products_df = create_df(spark, "product_id bigint", (100,), (100,), (None,))

    def run_stream():
        query = bronze.route_dead_letters(
            feed.sales, products_df, accepted_table, rejected_table, feed.control
        )
        query.awaitTermination()

    feed.add(
        sale(1), sale(1), sale(2, product_id=None), sale(3, quantity=None, product_id=5)
    )
    with stopped_at(rejected_table, "replace_partitions"):
        run_stream()
    feed.add(sale(4, sale_amount="0.00"))
    run_stream()
    columns = "transaction_id", "no_product"
    assert_same_rows(
        accepted_table.read().select(*columns), [(1, False), (1, False), (2, True)]
    )
    assert_same_rows(rejected_table.read().select(*columns), [(3, True), (4, False)])


def test_streaming_silver_matches_full_batch_build(warehouse, feed):
    table = warehouse.table("silver")
    batches = [generate_dirty_sales(seed, count=60) for seed in range(3)]
    run_in_batches(
        feed, batches, lambda: silver.upsert_silver(feed.sales, table, feed.control)
    )
    assert_same_rows(
        drop_partition_column(table.read()), brute_force.build_silver(sum(batches, []))
    )


def test_gold_recovers_after_failure_between_silver_and_gold_writes(
    spark, warehouse, feed
):
    gold_tables = get_gold_tables(warehouse, ["daily"])
    tables = warehouse.table("silver"), gold_tables, warehouse.table("changes")
    first_batch = generate_dirty_sales(seed=17, count=60)
    second_batch = generate_dirty_sales(seed=18, count=60)

    def run_stream():
        silver.maintain_gold(
            feed.sales, *tables, feed.control, Grain.MONTH
        ).awaitTermination()

    def build_expected_summary(rows):
        return daily_summary(build_silver_sales(create_bronze_df(spark, *rows)))

    feed.add(*first_batch)
    run_stream()
    feed.add(*second_batch)
    with stopped_at(gold_tables["daily"], "replace"):
        run_stream()
    assert_same_rows(gold_tables["daily"].read(), build_expected_summary(first_batch))
    run_stream()
    assert_same_rows(
        gold_tables["daily"].read(), build_expected_summary(first_batch + second_batch)
    )


def test_hourly_metrics_include_late_rows(warehouse, feed):
    metrics_table = warehouse.table("metrics")

    def create_sale_at(time_of_day, **overrides):
        return sale(ingestion_timestamp=f"2024-01-15 {time_of_day}", **overrides)

    batches = [
        [create_sale_at("10:00:00"), create_sale_at("11:00:00")],
        [
            create_sale_at("23:00:00"),
            create_sale_at("11:30:00", region="", sale_amount="0.00"),
        ],
        [create_sale_at("10:59:59", customer_id=None)],
    ]
    run_in_batches(
        feed,
        batches,
        lambda: monitors.monitor_hourly_quality(
            feed.sales, metrics_table, feed.control
        ),
    )
    assert_same_rows(
        metrics_table.read(),
        [
            (moment("2024-01-15 10:00"), 2, 0.5, 0, "FAIL", "2024-01"),
            (moment("2024-01-15 11:00"), 2, 0.0, 2, "WARNING", "2024-01"),
            (moment("2024-01-15 23:00"), 1, 0.0, 0, "PASS", "2024-01"),
        ],
    )


def test_sessions_merge_on_late_rows_and_split_when_gap_exceeds_limit(warehouse, feed):
    activity_table = warehouse.table("activity")
    batch_timestamps = [
        ["01 12:00:00"],
        ["03 12:00:00", "04 12:00:00.000001"],
        ["02 12:00:00"] * 2,
    ]
    batches = [
        [sale(ingestion_timestamp=f"2024-01-{ts}") for ts in batch]
        for batch in batch_timestamps
    ]
    batches[0].append(sale(store_id=None))
    run_in_batches(
        feed,
        batches,
        lambda: monitors.track_feed_activity(feed.sales, activity_table, feed.control),
    )
    second_session_start = moment("2024-01-04 12:00:00.000001")
    assert_same_rows(
        monitors.sessionize_feed_activity(activity_table.read()),
        [
            (7, moment("2024-01-01 12:00"), moment("2024-01-03 12:00"), 4),
            (7, second_session_start, second_session_start, 1),
        ],
    )


def test_split_by_time_includes_each_row_once_in_chronological_batches(spark):
    rows = generate_dirty_sales(seed=19, count=100)
    batches = split_by_time(
        create_bronze_df(spark, *rows), "ingestion_timestamp", waves=4
    )
    assert_same_rows([row for batch_df in batches for row in batch_df.collect()], rows)
    batch_timestamps = [
        values_of(batch_df, "ingestion_timestamp") for batch_df in batches
    ]
    assert all(earlier[-1] < later[0] for earlier, later in pairwise(batch_timestamps))
