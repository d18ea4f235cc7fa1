"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic)
and `embeddings` (vec_id, embedding). Where a query has a DuckDB SQL equivalent, it follows the query
as a constant of the same name with a `_SQL` suffix, and the tests compare their results.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tillbook.llm import packing, sentence_pieces
from tillbook.llm.corpus import DocumentFields, materialize
from tillbook.llm.exact_dedup import find_exact_duplicates
from tillbook.llm.line_dedup import remove_repeated_lines
from tillbook.llm.nearest_neighbours import nearest_neighbours
from tillbook.llm.piece_model import PieceModel
from tillbook.llm.sharding import assign_shards
from tillbook.llm.simhash_dedup import find_near_duplicates
from tillbook.llm.substring_dedup import remove_repeats
from tillbook.llm.toxicity import ToxicityModel, train_toxicity

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `data_dir/name.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Return a predicate that selects the 20% of documents held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels_df = read_table(spark, data_dir, "labels").filter(~held_out())
    return train_toxicity(_texts(spark, data_dir), labels_df)


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they decode to the original text."""
    model = PieceModel.load(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    encoded = sentence_pieces.encode_verified(col("text"), model).alias("encoded")
    encoded_df = _texts(spark, data_dir).select("doc_id", encoded)
    return encoded_df.select(
        "doc_id", size("encoded.ids").cast("long").alias("n_tokens"), "encoded.*"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    score = train_toxicity_model(spark, data_dir).score(col("text")).alias("score")
    scored_df = _texts(spark, data_dir).select(
        "doc_id", held_out().alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df, embeddings_df.filter(col("vec_id") % 100 == 0), k=10
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings, returning the removed spans and a hash of the rest."""
    docs_df = _texts(spark, data_dir).withColumn(
        "n_bytes", octet_length(DocumentFields().content()).cast("long")
    )
    return remove_repeats(docs_df, window=100).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed_spans",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    deduplicated_df = remove_repeated_lines(_texts(spark, data_dir), max_edits=1)
    return deduplicated_df.withColumn("n_removed", size("removed_lines").cast("long"))


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of equal row count, clustered by source, language and size."""
    text = DocumentFields().content()
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        (octet_length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    # Materialize these few columns so that later passes do not rescan the text.
    metadata_df = materialize(metadata_df, "described").rows
    sharded_df = assign_shards(
        metadata_df,
        ["source", "lang", "size"],
        SHARDS,
        then_by=["text_crc32", "doc_id"],
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    chunks_df = packing.tokenize_and_split(
        _texts(spark, data_dir), tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    checksums_df = chunks_df.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(checksums_df, SEQUENCE_LENGTH)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and flag the document to keep in each group."""
    return find_exact_duplicates(_texts(spark, data_dir))


EXACT_COPIES_SQL = """
WITH normalised AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY text) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM normalised
"""


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component's minimum id (Hamming distance <= 4)."""
    clusters_df = find_near_duplicates(
        _texts(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
