"""Test that Python worker memory usage does not grow with row length."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData
from pyspark.sql.functions import col, lit, repeat, rpad

from tillbook.llm import queries
from tillbook.llm.arrays import rebatch_by_bytes
from tillbook.llm.corpus import map_texts
from tillbook.llm.packing import tokenize_and_split, pack_pieces
from tillbook.session import temporary_settings

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BLOCK_BYTES = 4 << 20


@pytest.fixture
def long_texts(spark):
    """Yield 12 MB of text in a single partition, using Spark's default Arrow batch size."""
    text = repeat(lit("the "), 10_000).alias("text")
    with temporary_settings(spark, {MAX_BATCH_BYTES_CONF: "64m"}):
        yield spark.range(300, numPartitions=1).select(col("id").alias("doc_id"), text)


def max_batch_size(texts_df) -> int:
    def measure_buffer_size(batch: pa.Array) -> pa.Array:
        return pa.array(np.full(len(batch), batch.get_total_buffer_size()))

    sizes = texts_df.select(
        map_texts(measure_buffer_size, col("text"), "long")
    ).collect()
    assert len(sizes) == 300
    return max(sizes)[0]


def test_batch_size_is_bounded_for_long_texts(long_texts):
    assert max_batch_size(long_texts) <= BLOCK_BYTES


def test_respects_smaller_configured_batch_size(spark, long_texts):
    spark.conf.set(MAX_BATCH_BYTES_CONF, "512k")
    assert max_batch_size(long_texts) < 600_000


def test_tokenizer_batch_size_is_bounded(long_texts, monkeypatch):
    map_in_arrow = type(long_texts).mapInArrow
    oversized_count = long_texts.sparkSession.sparkContext.accumulator(0)

    def count_if_oversized(batch: pa.RecordBatch) -> pa.RecordBatch:
        oversized_count.add(int(batch.nbytes > BLOCK_BYTES))
        return batch

    def map_in_arrow_spy(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(count_if_oversized, batches)), schema
        )

    monkeypatch.setattr(type(long_texts), "mapInArrow", map_in_arrow_spy)
    pieces_df = tokenize_and_split(
        long_texts, queries.tokenizer_file(queries.PACKING_TOKENIZER), 2048, 1
    )
    assert pieces_df.filter("start + length = doc_tokens").count() == 300
    assert oversized_count.value == 0


def test_packing_udf_does_not_receive_token_ids(spark, monkeypatch):
    apply_in_arrow = GroupedData.applyInArrow
    received_bytes = spark.sparkContext.accumulator(0)

    def apply_in_arrow_spy(grouped_data, func, schema):
        def record_group_size(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            received_bytes.add(group.nbytes)
            return func(key, group)

        return apply_in_arrow(grouped_data, record_group_size, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_in_arrow_spy)
    ids = rpad(col("id").cast("string"), 4096, "x").cast("binary")
    packed = pack_pieces(
        spark.range(500).withColumns({"length": lit(1024), "ids": ids}), 2048
    ).collect()
    expected = [(i, str(i).encode().ljust(4096, b"x")) for i in range(500)]
    assert sorted((piece.id, bytes(piece.ids)) for piece in packed) == expected
    assert len({(piece.sequence_id, piece.offset) for piece in packed}) == 500
    assert 0 < received_bytes.value < 500 * 64


@pytest.mark.parametrize("rows_per_batch", [1, 7, 1000])
def test_rebatching_fills_batches_regardless_of_input_batch_size(rows_per_batch):
    texts = [str(i).ljust(1000) for i in range(1000)]
    input_batches = pa.table({"text": texts}).to_batches(rows_per_batch)
    output_batches = [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes(input_batches, "text", 100_000)
    ]
    assert sum(output_batches, []) == texts
    assert max(map(len, output_batches)) <= 100 and len(output_batches) <= 11
