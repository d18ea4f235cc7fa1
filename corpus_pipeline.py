"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Its
result is materialized as Parquet in the shared folder, so losing an executor recomputes at most the
current stage. `sf_dir` is the data directory described in `tillbook.llm.queries`.

Every stage except the last preserves its input schema. Only `text` is modified, and `n_chars` is
updated to match; all other columns pass through, regardless of name. Empty input produces empty
output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tillbook.llm import packing, queries
from tillbook.llm.corpus import materialize
from tillbook.llm.line_dedup import remove_repeated_lines
from tillbook.llm.secret_scan import redact_secrets
from tillbook.llm.simhash_dedup import drop_near_duplicates
from tillbook.llm.toxicity import drop_toxic
from tillbook.session import build_session, scratch_path
from tillbook.sources.storage import ManagedFolder, StoragePath


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Keep null and empty texts."""
    return drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines within one edit of an earlier line. Keep every row, even if all its lines are removed."""
    return _apply_text_transform(docs, remove_repeated_lines)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder. Every row is kept, and null text stays null."""
    return _apply_text_transform(docs, redact_secrets)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a packed sequence.

    Null or empty text is encoded as just the end-of-document id.
    """
    tokenizer_path = queries.tokenizer_file(queries.PACKING_TOKENIZER)
    pieces_df = packing.tokenize_and_split(
        docs, tokenizer_path, queries.SEQUENCE_LENGTH, queries.END_OF_DOCUMENT
    )
    return packing.pack_pieces(pieces_df, queries.SEQUENCE_LENGTH).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("secret_scan", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed pieces.

    Each stage's materialized output is removed once the next stage completes.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = ManagedFolder(StoragePath(spark, scratch_path(spark, "corpus")))
        docs = materialize(stage(spark, docs, sf_dir), name, folder.location).rows
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform to `text`, temporarily renaming pass-through columns to avoid name conflicts."""
    temp_names = [
        name if name in ("doc_id", "text") else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    transformed_df = (
        transform(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)
    )
    if "n_chars" not in docs.columns:
        return transformed_df
    return transformed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    """Run the pipeline and write the packed sequences as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    pieces_df = run(build_session(), args.data_dir)
    packing.assemble_sequences(pieces_df, queries.SEQUENCE_LENGTH).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
