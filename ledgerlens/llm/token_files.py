"""Writes documents as coded token ids and reads them back.

A folder of token files is a Parquet table, so that Spark commits it as a whole
and any store can hold it; its ``data`` cells are files of ``id_coder``.  Each
covers whole documents in ascending order of their key, ``FILE_IDS`` ids or one
longer document.  ``shard`` and ``part`` order the files.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.id_coder import decode, encode

END_ID = 2
FILE_IDS = 4_000_000
#: Distinct words whose ids a task remembers.
KNOWN_WORDS = 400_000


class TextEncoder:
    """Ids of texts, as the tokenizer gives them for the whole text.

    For a tokenizer that splits at white space and drops it, the ids of a text
    are those of its words one after the other; then each distinct word is
    encoded once.  ``by_word`` says so; others encode whole texts."""

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.by_word = drops_spaces(tokenizer)
        self.known: dict[str, np.ndarray] = {}

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(x.ids, np.int64) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        split = [text.replace("\n", " ").split(" ") for text in texts]
        known = self.known
        new = list({word for words in split for word in words if word not in known})
        for at in range(0, len(new), 10_000):
            batch = new[at:at + 10_000]
            known.update(zip(batch, (np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)), strict=True))
        return [np.concatenate([known[word] for word in words]) for words in split]


def drops_spaces(tokenizer: str) -> bool:
    """Whether every token comes from a piece without white space: the
    normalizer turns it into plain spaces and the first splitter keeps only
    matches of a pattern, none of whose alternatives can match a space."""
    spec = json.loads(tokenizer)
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    first = steps[0]
    pattern = first.get("pattern", {}).get("Regex", " ")
    removes = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") is True
    spaced = any(x.get("lstrip") or x.get("rstrip") or " " in x["content"] for x in spec.get("added_tokens", []))
    return removes and not spaced and " " not in pattern and r"\s" not in pattern.replace(r"[^\s", "") and "." not in pattern


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, key: str = "doc_id", text: str = "text", shards: int = 0) -> None:
    """Encodes every text (null: empty), appends ``end_id`` and writes token
    files to the new folder ``path``.  ``tokenizer`` is the text of a
    tokenizers JSON file; keys are integers, and rows with equal keys stay
    apart.  ``shards`` ranges of keys are written side by side (0: as many as
    Spark shuffles into)."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    vocabulary = 1 + max([end_id, *json.loads(tokenizer)["model"]["vocab"].values(), *(x["id"] for x in json.loads(tokenizer).get("added_tokens", []))])
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def per_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        shard, part, encoder = TaskContext.get().partitionId(), 0, TextEncoder(shared.value)
        keys, ids, size, end = [], [], 0, np.array([end_id], np.int32)

        def file() -> pa.RecordBatch:
            lengths = np.array([len(x) + 1 for x in ids], np.int64)
            data = encode(np.concatenate([y for x in ids for y in (x, end)]), vocabulary)
            return pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "part": pa.array([part], pa.int32()), "n_tokens": [int(lengths.sum())], "keys": [keys],
                                               "lengths": [lengths], "data": pa.array([data], pa.binary())})

        for batch in batches:
            column = batch.column(1)
            for at in range(0, len(column), 256):
                found = encoder.ids([t or "" for t in column.slice(at, 256).to_pylist()])
                for k, x in zip(batch.column(0).slice(at, 256).to_pylist(), found, strict=True):
                    keys.append(k)
                    ids.append(x)
                    size += len(x) + 1
                    if size >= FILE_IDS:
                        yield file()
                        keys, ids, size, part = [], [], 0, part + 1
        if keys:
            yield file()

    ordered = docs.select(F.col(key).cast("long"), text).repartitionByRange(shards, key).sortWithinPartitions(key)
    ordered.mapInArrow(per_shard, "shard int, part int, n_tokens bigint, keys array<bigint>, lengths array<bigint>, data binary").write.parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document in the files: ``key``, ``start`` (ids of all
    documents before it), ``n_tokens``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers) and, if asked for, ``ids``.  A damaged file
    raises an error."""
    files = spark.read.parquet(path)
    sizes = files.select("shard", "part", "n_tokens")
    # Running totals in two steps: shards are few, and the files of one shard follow each other.
    before = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("total")).withColumn("before", F.sum("total").over(Window.orderBy("shard")) - F.col("total"))
    within = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("part")) - F.col("n_tokens")
    starts = sizes.withColumn("within", within).join(before, "shard").select("shard", "part", (F.col("before") + F.col("within")).alias("first"))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, lengths = (np.array(batch.column(k)[row].values) for k in (2, 3))
                ids = decode(batch.column(4)[row].as_py()).astype("<u4")
                ends = np.cumsum(lengths)
                each = [ids[a:b] for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
                columns = [np.full(len(keys), batch.column(0)[row].as_py(), np.int32), np.full(len(keys), batch.column(1)[row].as_py(), np.int32), keys, ends - lengths, lengths, np.array([zlib.crc32(x) for x in each], np.int64)]
                arrays = [pa.array(c) for c in columns]
                if with_ids:
                    arrays.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(arrays, names=["shard", "part", "key", "offset", "n_tokens", "ids_crc32", "ids"][:len(arrays)])

    schema = "shard int, part int, key bigint, offset bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids
    docs = files.select("shard", "part", "keys", "lengths", "data").mapInArrow(per_batch, schema)
    return docs.join(starts, ["shard", "part"]).select("key", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
