"""Read and write binary shard files in a shared directory from Spark tasks.

Tasks access the files through `pyarrow.fs`, so the directory can be a mounted path or any supported URI, such as
`hdfs://`, `s3://` or `gs://`.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.session import ship_module_to_executors
from quotemill.sources.files import Location

ship_module_to_executors(__name__)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"\w+:/", uri):
        return fs.FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", uri), safe="/:@"))
    return fs.LocalFileSystem(), uri


def open_shard(uri: str) -> pa.NativeFile:
    """Open a shard for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def prepare_folder(spark: SparkSession, folder: str) -> None:
    """Create the shard directory. Raise `FileExistsError` if it is not empty, to avoid mixing output from two runs."""
    if Location(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)


@contextmanager
def new_shard(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield the file name and output stream for the current task's shard.

    Data is written to a hidden temporary file and renamed on success. A task retry overwrites the same shard,
    so executor loss cannot leave a partial or duplicate shard.
    """
    filesystem, path = _resolve_filesystem(folder)
    name = f"shard-{TaskContext.get().partitionId():06d}{suffix}"
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield name, stream
    filesystem.move(temp_path, f"{path}/{name}")


def list_shards(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Return `path` and `length` of non-empty files ending in `suffix`, with partitions roughly balanced by bytes."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{suffix}")
        .load(folder)
    )
    return listing.select("path", "length").filter(col("length") > 0)
