"""Lineage of input files: SHA-256 and size of every data file a run reads."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Longest file that is hashed as one value; Spark holds no value over 2 GiB.
WHOLE_BYTES = 1 << 30
CHUNK_BYTES = 8 << 20


def arrow_uri(path: str) -> str:
    """A path as Spark lists it, in the form that pyarrow opens."""
    return re.sub("^s3[an]:", "s3:", quote(path, safe=":/@"))


def _hash_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyarrow.fs import FileSystem

    for batch in batches:
        digests = []
        for path in batch.column(0).to_pylist():
            # Spark gives paths unescaped, and names its own connector to S3 in them.
            system, name = FileSystem.from_uri(arrow_uri(path))
            digest = hashlib.sha256()
            with system.open_input_stream(name) as stream:
                while chunk := stream.read(CHUNK_BYTES):
                    digest.update(chunk)
            digests.append(digest.hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(digests, pa.string())],
                                         names=["file_path", "size_bytes", "sha256"])


def file_lineage(spark: SparkSession, paths: list[str], whole_bytes: int = WHOLE_BYTES) -> DataFrame:
    """One row per data file under ``paths`` (a file or a folder of part files).

    Digests cover each file's exact bytes, however it would be split for a
    columnar scan.  Hashing runs on the executors; files over ``whole_bytes``
    are read there in chunks, through pyarrow's file systems.  Files of no bytes
    hold no data and are not listed.
    """
    files = spark.read.format("binaryFile").load(paths)
    about = [F.col("path").alias("file_path"), F.col("length").alias("size_bytes")]
    whole = files.filter(F.col("length") <= whole_bytes).select(*about, F.sha2("content", 256).alias("sha256"))
    longer = files.filter(F.col("length") > whole_bytes).select(*about)
    return whole.unionByName(longer.mapInArrow(_hash_in_chunks, "file_path string, size_bytes bigint, sha256 string"))


def fingerprint(lineage: DataFrame) -> DataFrame:
    """One row for all files: their number, bytes and a hash of the whole set."""
    return lineage.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("bytes"),
                       F.hex(F.bit_xor(F.xxhash64("file_path", "sha256"))).alias("fingerprint"))
