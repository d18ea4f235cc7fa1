import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook.session import temporary_settings
from tillbook.sources.staging import write_parquet
from tillbook.sources.storage import StoragePath


def test_partitioned_write_does_not_buffer_all_rows(spark, tmp_path):
    output_dir = tmp_path / "table"

    def add_file_count(batches):
        for batch in batches:
            yield batch.assign(files_begun=len(list(output_dir.rglob("*.parquet"))))

    df = spark.range(3_000_000, numPartitions=1).mapInPandas(
        add_file_count, "id long, files_begun long"
    )
    keyed_df = df.withColumn("half", (col("id") % 2).cast("string"))
    metrics = write_parquet(
        keyed_df,
        StoragePath(spark, str(output_dir)),
        ["half"],
        begun=F.max("files_begun"),
    )
    assert metrics == {"rows": 3_000_000, "begun": 2}


def test_timestamps_are_written_as_int64_when_output_type_is_unset(spark, tmp_path):
    config_key = "spark.sql.parquet.outputTimestampType"
    with temporary_settings(spark, {config_key: "INT96"}):
        spark.conf.unset(config_key)
        write_parquet(
            spark.sql("SELECT TIMESTAMP '2024-01-15' AS at"),
            StoragePath(spark, str(tmp_path)),
        )
    (path,) = tmp_path.glob("*.parquet")
    assert pq.read_metadata(path).schema.column(0).physical_type == "INT64"
