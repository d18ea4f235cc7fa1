"""Shared helpers for corpus operators: document keys, materialization and text UDFs."""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit, xxhash64

from tillbook.functions.columns import column
from tillbook.llm.arrays import rebatch_by_bytes
from tillbook.session import tune_arrow_batch_size, scratch_path, temporary_settings
from tillbook.shipping import ship_package
from tillbook.sources.staging import StagedResult, stage
from tillbook.sources.storage import StoragePath

DOCUMENT_KEY = ("id", "tag")

# A step's shuffle files are no longer needed once its result is written to shared storage.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class DocumentFields:
    """Column names for a document's integer id and text."""

    id: str = "doc_id"
    text: str = "text"

    def content(self) -> Column:
        """Return the text column with nulls replaced by empty strings."""
        return coalesce(column(self.text), lit(""))

    def key(self) -> list[Column]:
        """Return the `DOCUMENT_KEY` columns that identify and order documents.

        Null and duplicate ids are supported: null ids sort last, and ties are broken by a hash of
        the text. Rows with the same id and text are treated as the same document.
        """
        doc_id = coalesce(column(self.id).cast("long"), lit(_MAX_ID))
        return [doc_id.alias("id"), xxhash64(self.content()).alias("tag")]


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Append underscores to `candidate` until it matches no lowercased column name in `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def materialize(
    rows: DataFrame, name: str, output_dir: StoragePath | None = None, **metrics: Column
) -> StagedResult:
    """Write `rows` once to `output_dir` (default: shared scratch space) and read them back."""
    spark = rows.sparkSession
    location = (
        output_dir / name
        if output_dir
        else StoragePath(spark, scratch_path(spark, name))
    )
    with temporary_settings(spark, SHUFFLE_CLEANUP_CONF):
        return stage(rows, location, **metrics)


def join_findings(
    documents_df: DataFrame, findings_df: DataFrame, name: str, fields: DocumentFields
) -> DataFrame:
    """Left join the array column `name` from `findings_df`, which must be unique on `DOCUMENT_KEY`.

    Documents without findings get an empty array.
    """
    aliases = [
        unique_column_name(documents_df, f"found_{col_name}")
        for col_name in (*DOCUMENT_KEY, name)
    ]
    findings_df = findings_df.select(*DOCUMENT_KEY, name).toDF(*aliases)
    join_conditions = [
        key_col == col(alias) for key_col, alias in zip(fields.key(), aliases)
    ]
    joined_df = documents_df.join(findings_df, join_conditions, "left")
    return joined_df.withColumn(name, coalesce(aliases[-1], array())).drop(*aliases)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    block_bytes: int = 4 << 20,
) -> Column:
    """Apply `func` as an Arrow UDF to size-bounded blocks of texts, never splitting a text.

    `func` receives UTF-8 bytes, with nulls as empty strings, and must return one value per text.
    """
    spark = SparkSession.active()
    ship_package(spark)
    tune_arrow_batch_size(spark, block_bytes)

    @arrow_udf(return_type)
    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        blocks = rebatch_by_bytes(
            [pa.record_batch({"text": texts})], "text", block_bytes
        )
        return pa.concat_arrays([func(block["text"]) for block in blocks])

    return apply_in_blocks(coalesce(text, lit("")).cast("binary"))
