"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from quotemill.llm.bloom import bloom_filter_join
from quotemill.session import temporary_settings
from quotemill.sources.scratch import materialize, scratch_folder, scratch_scope

# Composite key that identifies a document even when ids are null or shared by several texts.
DOCUMENT_KEY = ["doc_id", "text_hash"]
# A step's shuffle files are never read again once its result is written, so they can be cleaned up immediately.
_CHECKPOINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB for the rest of the session, unless a size is already configured.

    By default a task holds two copies of up to 64 MB off-heap, even though it processes only one chunk at a time.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, "4m")


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def save_checkpoint(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared scratch directory so that it survives executor loss."""
    with temporary_settings(df.sparkSession, _CHECKPOINT_SETTINGS):
        return materialize(df)


def checkpoint_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of `build_df` and delete any intermediate checkpoints it created."""
    checkpoint_dir = scratch_folder(spark, "rows")
    with scratch_scope(spark), temporary_settings(spark, _CHECKPOINT_SETTINGS):
        df = build_df()
        df.write.parquet(checkpoint_dir)
    return spark.read.schema(df.schema).parquet(checkpoint_dir)


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only `doc_id`, the full text and `extra_columns`, to avoid name collisions with intermediate columns."""
    return docs.select(col("doc_id").cast("long"), sanitized_text(), *extra_columns)


def text_hash() -> Column:
    """Hash the sanitized text to produce the second column of `DOCUMENT_KEY`."""
    return xxhash64(sanitized_text()).alias("text_hash")


def _pack_with_key(docs: DataFrame) -> DataFrame:
    """Nest each row in a `document` struct to avoid column name collisions, and add its key columns."""
    return docs.select(struct("*").alias("document"), "doc_id", text_hash())


def exclude_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Anti-join `docs` with the checkpointed `doc_keys` on `DOCUMENT_KEY`, leaving the remaining rows unchanged."""
    flagged_keys = doc_keys.select(*DOCUMENT_KEY, lit(True).alias("listed"))
    return (
        bloom_filter_join(_pack_with_key(docs), flagged_keys, DOCUMENT_KEY, "left")
        .filter("listed is null")
        .select("document.*")
    )


def select_unique_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return one unchanged row of `docs` for each `DOCUMENT_KEY` in the checkpointed `doc_keys`."""
    matched = bloom_filter_join(
        _pack_with_key(docs), doc_keys.select(*DOCUMENT_KEY), DOCUMENT_KEY
    )
    return matched.dropDuplicates(DOCUMENT_KEY).select("document.*")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
