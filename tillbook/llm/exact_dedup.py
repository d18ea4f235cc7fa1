"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame functions.

A text's key is its 64-bit hash. The *directory* maps a key's leading bits to a *bucket*, which is a
range of keys. While any bucket exceeds its capacity, the directory doubles and the oversized buckets
split in two; the others just get twice as many slots. Each bucket is then processed by one task,
which resolves hash collisions by chaining, comparing texts byte by byte, and writes the chains.

Splitting a bucket cannot separate duplicates of the same text. Hot keys are therefore salted across
overflow pages, each assigned to a task, and only each page's distinct texts are merged afterwards.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    row_number,
    sha2,
    shiftrightunsigned,
    spark_partition_id,
    translate,
    when,
    xxhash64,
)

from tillbook.functions.columns import column
from tillbook.llm.corpus import (
    SHUFFLE_CLEANUP_CONF,
    DocumentFields,
    unique_column_name,
    materialize,
)
from tillbook.session import scratch_path, shuffle_partitions, temporary_settings
from tillbook.sources.storage import StoragePath, work_folder

# The directory is broadcast, so it is capped at 2 ** MAX_DEPTH slots.
MAX_DEPTH = 21

_MIN_BUCKET_BYTES = 64 << 10
_ENTRY_OVERHEAD_BYTES = 32
_DIRECTORY_SCHEMA = "slot long, bucket long, local_depth int"
_ENTRY_SCHEMA = "bucket long, page int, key long, link int, id long, text string, sha256 string, overflow boolean"


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


@dataclass(frozen=True)
class TextIndex:
    """A hash index of document texts, persisted at `location`.

    Later sessions can reopen it with the same `normalise` and `hasher` functions. Texts are
    duplicates when they are byte-identical after `normalise`; `hasher` only affects partitioning.
    """

    location: StoragePath
    normalise: Callable[[Column], Column] = lower_ascii
    hasher: Callable[[Column], Column] = xxhash64

    def build(
        self,
        documents: DataFrame,
        fields: DocumentFields = DocumentFields(),
        bucket_bytes: int = 128 << 20,
    ) -> "TextIndex":
        """Index every row, in buckets of up to `bucket_bytes` of text. `location` must be unused."""
        spark = documents.sparkSession
        texts = documents.select(
            column(fields.id).cast("long").alias("id"),
            self.normalise(fields.content()).alias("text"),
        ).withColumn("key", self.hasher(col("text")))

        with work_folder(spark, "text_index") as folder:
            key_bytes = F.sum(
                octet_length("text").cast("long") + _ENTRY_OVERHEAD_BYTES
            ).alias("bytes")
            key_sizes = materialize(
                texts.groupBy("key").agg(key_bytes),
                "keys",
                folder,
                total=F.sum("bytes"),
            )
            total_bytes = key_sizes.measures["total"] or 1
            target_bytes = max(
                total_bytes / (4 * shuffle_partitions(spark)), _MIN_BUCKET_BYTES
            )
            capacity = max(
                min(bucket_bytes, target_bytes), total_bytes / 2 ** (MAX_DEPTH - 1)
            )

            # Each hot key fills over half a bucket, so there are fewer than 2 ** MAX_DEPTH of them.
            num_pages = ceil(col("bytes") / (capacity / 2))
            hot_keys = key_sizes.rows.filter(num_pages > 1).select(
                "key", num_pages.alias("pages")
            )
            depth = max(1, math.floor(math.log2(total_bytes / capacity)))
            directory = _grow_directory(
                key_sizes.rows.filter(num_pages == 1), depth, capacity, folder
            )
            directory.write.parquet(str(self.location / "directory"))

            page = pmod(xxhash64("id", spark_partition_id()), coalesce("pages", lit(1)))
            bucketed_df = self._with_bucket(texts).join(
                broadcast(hot_keys), "key", "left"
            )
            bucketed_df = bucketed_df.withColumns(
                {"page": page.cast("int"), "overflow": col("pages").isNotNull()}
            )
            with temporary_settings(spark, SHUFFLE_CLEANUP_CONF):
                _build_hash_chains(bucketed_df).write.parquet(
                    str(self.location / "buckets"), partitionBy="overflow"
                )
        return self

    def directory(self) -> DataFrame:
        """Read the mapping from each `slot` to its `bucket` and `local_depth` (key prefix length in bits)."""
        return self.location.spark.read.schema(_DIRECTORY_SCHEMA).parquet(
            str(self.location / "directory")
        )

    def entries(self) -> DataFrame:
        """Read the index entries, one row per document.

        `link` is the position in the key's hash chain. Only the first row of each link stores the text.
        """
        return self.location.spark.read.schema(_ENTRY_SCHEMA).parquet(
            str(self.location / "buckets")
        )

    def groups(self) -> DataFrame:
        """Return each indexed row's `id`, `keep_id`, `group_size`, `kept` and `text_sha256`."""
        entries = self.entries()
        link_cols = ["key", "page", "link"]
        # Only texts on overflow pages still need comparing, so avoid reading the others again.
        non_overflow_df = entries.filter(~col("overflow")).withColumn(
            "text", col("link").cast("string")
        )
        links = (
            non_overflow_df.union(entries.filter("overflow"))
            .groupBy(*link_cols)
            .agg(
                *(F.max(name).alias(name) for name in ("id", "text", "sha256")),
                count("*").alias("rows"),
            )
        )
        text_window = Window.partitionBy("key", "text")
        groups = links.select(
            *link_cols,
            F.max("id").over(text_window).alias("keep_id"),
            F.sum("rows").over(text_window).alias("group_size"),
            (row_number().over(text_window.orderBy(desc("id"), "page")) == 1).alias(
                "leads"
            ),
            col("sha256").alias("text_sha256"),
        )
        is_kept = (col("leads") & col("sha256").isNotNull()).alias("kept")
        return entries.join(groups, link_cols).select(
            "id", "keep_id", "group_size", is_kept, "text_sha256"
        )

    def unseen(
        self, documents: DataFrame, fields: DocumentFields = DocumentFields()
    ) -> DataFrame:
        """Return the rows of `documents` whose text is not in the index."""
        key_col, text_col = (
            unique_column_name(documents, name) for name in ("known_key", "known_text")
        )
        indexed_df = (
            self.entries()
            .filter(col("text").isNotNull())
            .select("key", "text")
            .toDF(key_col, text_col)
        )
        text = self.normalise(fields.content())
        return documents.join(
            indexed_df,
            [self.hasher(text) == col(key_col), text == col(text_col)],
            "left_anti",
        )

    def _with_bucket(self, keyed_df: DataFrame) -> DataFrame:
        directory = self.directory()
        return _lookup_buckets(
            keyed_df, directory, directory.agg(F.max("local_depth")).first()[0]
        )


def find_exact_duplicates(
    documents: DataFrame,
    index_path: str | None = None,
    fields: DocumentFields = DocumentFields(),
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, and mark each group's largest id as kept.

    Returns one row per input row: its id, `keep_id`, `group_size`, `kept` and `text_sha256` of the
    normalised text. Other columns are ignored. Null text is treated as empty. Exactly one row per
    group is kept, even with fully duplicated rows, and null ids rank last. Texts are compared in
    full regardless of length, and empty input returns no rows. The index is persisted at
    `index_path`, which defaults to shared scratch space.
    """
    spark = documents.sparkSession
    index = TextIndex(
        StoragePath(spark, index_path or scratch_path(spark, "text_index"))
    )
    return index.build(documents, fields).groups().withColumnRenamed("id", fields.id)


def _grow_directory(
    key_sizes: DataFrame, depth: int, capacity: float, folder: StoragePath
) -> DataFrame:
    """Double the directory until no bucket exceeds `capacity` or `MAX_DEPTH` is reached.

    A bucket id is a 1 bit followed by the bucket's key prefix, so bucket n splits into 2n and 2n + 1.
    """
    slot, bucket = col("slot"), col("bucket")
    directory = key_sizes.sparkSession.range(2**depth).toDF("slot")
    directory = directory.withColumns(
        {"bucket": slot + 2**depth, "local_depth": lit(depth)}
    )
    while depth < MAX_DEPTH:
        bucket_sizes = (
            _lookup_buckets(key_sizes, directory, depth)
            .groupBy("bucket")
            .agg(F.sum("bytes").alias("bytes"))
        )
        oversized_buckets = materialize(
            bucket_sizes.filter(col("bytes") > capacity), f"overfull_{depth}", folder
        )
        if not oversized_buckets.row_count:
            break
        should_split = col("bytes").isNotNull()
        bit = col("bit")
        doubled_directory = (
            directory.join(broadcast(oversized_buckets.rows), "bucket", "left")
            .withColumn("bit", explode(lit([0, 1])))
            .select(
                (slot * 2 + bit).alias("slot"),
                when(should_split, bucket * 2 + bit).otherwise(bucket).alias("bucket"),
                (col("local_depth") + should_split.cast("int")).alias("local_depth"),
            )
        )
        depth += 1
        directory = materialize(doubled_directory, f"directory_{depth}", folder).rows
    return directory


def _lookup_buckets(keyed_df: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    with_slot_df = keyed_df.withColumn("slot", shiftrightunsigned("key", 64 - depth))
    return with_slot_df.join(broadcast(directory), "slot", "left").drop("slot")


def _build_hash_chains(bucketed_df: DataFrame) -> DataFrame:
    """Repartition rows by bucket and number the distinct texts of each key.

    The key space is split into equal ranges, one per partition, and each bucket goes to the partition
    whose range contains its start. Overflow pages go to the subsequent partitions.
    """
    num_partitions = shuffle_partitions(bucketed_df.sparkSession)
    bucket_start = col("bucket") / F.pow(lit(2), "local_depth") - 1
    partition_id = (
        (floor(bucket_start * num_partitions) + col("page")) % num_partitions
    ).cast("int")
    partitioned_df = bucketed_df.withColumn("owner", partition_id).repartitionById(
        num_partitions, col("owner")
    )

    chain_cols = ["overflow", "owner", "bucket", "page", "key"]
    chain_window = Window.partitionBy(*chain_cols).orderBy("text")
    link_window = Window.partitionBy(*chain_cols, "text").orderBy(desc("id"))
    partitioned_df = partitioned_df.withColumn("place", row_number().over(link_window))
    head_text = when(col("place") == 1, col("text"))
    return partitioned_df.withColumn("link", dense_rank().over(chain_window)).select(
        "bucket",
        "page",
        "key",
        "link",
        "id",
        head_text.alias("text"),
        sha2(head_text, 256).alias("sha256"),
        "overflow",
    )
