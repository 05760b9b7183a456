"""Per-document token counts for flat token files, which have separators but no index.

Each file is a raw sequence of little-endian token ids, with an end-of-document id after each document. Files
are split into blocks that tasks scan independently, so one huge file parallelizes as well as many small ones. A
prefix scan over one summary row per block then gives each block the number of preceding documents and the start
offset of the document that continues into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    substring_index,
)

from quotemill.llm.bpe import make_batch_encoder
from quotemill.llm.buffers import list_array
from quotemill.llm.corpus import select_id_and_text, save_checkpoint
from quotemill.llm.shards import list_shards, new_shard, open_shard, prepare_folder
from quotemill.llm.vocabulary import Vocabulary
from quotemill.session import SHUFFLE_PARTITIONS_KEY, ship_module_to_executors

ship_module_to_executors(__name__)

SUFFIX = ".bin"
END_OF_TEXT = b"<|endoftext|>"


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    separator_id: int,
    token_bytes: int = 2,
) -> DataFrame:
    """Encode documents into one flat file per partition. Returns each row's `doc_id`, `file` and `ordinal`.

    Special token strings in the input are encoded as ordinary text, so they cannot be mistaken for separators.
    For null or empty text, only the separator is written.
    """
    if max(len(vocabulary.tokens) - 1, separator_id) >= 256**token_bytes:
        raise ValueError(f"The token ids do not fit in {token_bytes} bytes")
    prepare_folder(docs.sparkSession, folder)
    encode_batches = make_batch_encoder(vocabulary, match_special=False)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs_written = 0
        with new_shard(folder, SUFFIX) as (file_name, stream):
            for batch in encode_batches(batches):
                ids, ordinals = batch["ids"], docs_written + np.arange(len(batch))
                tokens = np.insert(
                    ids.values.to_numpy(), ids.offsets.to_numpy()[1:], separator_id
                )
                stream.write(tokens.astype(f"<u{token_bytes}").tobytes())
                docs_written += len(batch)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "file": [file_name] * len(batch),
                        "ordinal": ordinals,
                    }
                )

    # Sort so that every task attempt writes the same file, regardless of which attempt's ordinals are kept.
    sorted_docs = select_id_and_text(docs).sortWithinPartitions("doc_id", "text")
    return save_checkpoint(
        sorted_docs.mapInArrow(
            write_partition, "doc_id long, file string, ordinal long"
        )
    )


def _find_document_ends(
    files: DataFrame, separator_id: int, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Return the document end offsets in each block, in tokens from the start of the file."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block in enumerate(batch.to_pylist()):
                start = block["first"]
                size = min(block_tokens, block["file_tokens"] - block["first"])
                with open_shard(block["path"]) as file:
                    tokens = np.frombuffer(
                        file.read_at(size * token_bytes, start * token_bytes),
                        f"<u{token_bytes}",
                    )
                ends = start + np.flatnonzero(tokens == separator_id)
                if start + size == block["file_tokens"] and tokens[-1] != separator_id:
                    ends = np.append(ends, start + size)
                yield batch.slice(row_idx, 1).append_column(
                    "ends", list_array(ends, np.array([0, len(ends)]))
                )

    file_sizes = files.select(
        "path", expr(f"length div {token_bytes}").alias("file_tokens")
    ).filter("file_tokens > 0")
    blocks = file_sizes.withColumn(
        "first", explode(sequence(lit(0), col("file_tokens") - 1, lit(block_tokens)))
    )
    repartitioned = blocks.repartition(
        int(files.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)), "path", "first"
    )
    return repartitioned.mapInArrow(
        scan_blocks, "path string, file_tokens long, first long, ends array<long>"
    )


def count_tokens(
    spark: SparkSession,
    folder: str,
    separator_id: int,
    token_bytes: int = 2,
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Count tokens per document in a folder's `.bin` files.

    Returns `file`, `ordinal`, `start`, `n_tokens` and `terminated`. `ordinal` is the document index and `start`
    the token offset, both zero-based within the file. Separators are not counted, so two consecutive separators
    delimit a document of 0 tokens. Tokens after a file's last separator form a document with `terminated` set to
    false; a trailing partial token is ignored. An empty file or folder produces no rows.
    """
    blocks = save_checkpoint(
        _find_document_ends(
            list_shards(spark, folder, SUFFIX), separator_id, token_bytes, block_tokens
        )
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = blocks.select(
        "path",
        "first",
        F.size("ends").alias("documents"),
        array_max("ends").alias("last"),
    )
    block_offsets = summaries.select(
        "path",
        "first",
        coalesce(F.sum("documents").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last").over(preceding_window), lit(-1)).alias("end_before"),
    )
    documents = blocks.join(block_offsets, ["path", "first"]).select(
        "*", posexplode("ends").alias("place", "end")
    )
    start = coalesce(get("ends", col("place") - 1), "end_before") + 1
    return documents.select(
        substring_index("path", "/", -1).alias("file"),
        (col("documents_before") + col("place")).alias("ordinal"),
        start.alias("start"),
        (col("end") - start).alias("n_tokens"),
        (col("end") < col("file_tokens")).alias("terminated"),
    )
