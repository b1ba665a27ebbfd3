"""Write token sequences in the order in which training reads them.

Documents become one stream of token ids per input partition, cut into
sequences of equal length.  A keyed Feistel network permutes the numbers of
all sequences; values outside the range go through it again (cycle-walking),
so the result is a permutation of exactly that range.  Ranges of permuted
numbers are shards: each is written by one task, in order and with a fixed
stride.  Counting the sequences of each shard then gives every sequence its
global slot, and a reader finds slot ``n`` with one seek.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.bpe import batch_steps, encoder
from tidewell.llm.ragged import mix
from tidewell.llm.storage import new_file, read_file
from tidewell.session import run_folder

#: Numbers set apart for the sequences of one input partition.
PER_PARTITION = 1 << 24
ROUNDS = 4


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Permutation of ``range(size)`` that ``key`` selects, for many numbers at once."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ np.uint64(key & (1 << 64) - 1))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> np.uint64(half), out[walking] & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        out[walking] = value = left << np.uint64(half) | right
        walking = walking[value >= size]
    return out.astype(np.int64)


def token_sequences(documents: DataFrame, tokenizer_file: str, length: int, end_id: int) -> DataFrame:
    """Sequences of ``length`` ids: (number, n_tokens, tokens), numbered within each partition.

    ``end_id`` follows each document and fills up the last sequence of a
    partition.  Ids take two bytes each where the vocabulary allows it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer_file)
        kind = np.dtype("<u2" if len(coder.vocabulary.bytes) <= 1 << 16 else "<u4")
        number = TaskContext.get().partitionId() * PER_PARTITION
        last = number + PER_PARTITION
        rest = np.zeros(0, kind)

        def rows(ids: np.ndarray, counts: list[int]) -> pa.RecordBatch:
            nonlocal number
            if number + len(counts) > last:
                raise ValueError("a partition has too many sequences; read the documents in smaller partitions")
            numbers = np.arange(number, number + len(counts))
            number += len(counts)
            tokens = pa.FixedSizeBinaryArray.from_buffers(pa.binary(length * kind.itemsize), len(counts), [None, pa.py_buffer(ids.tobytes())])
            return pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(counts, pa.int32()), tokens.cast(pa.binary())], names=["number", "n_tokens", "tokens"])

        for batch in batches:
            texts = batch.column(0)
            for a, b in batch_steps(texts):
                flat, counts = coder.encode(texts.slice(a, b - a).to_pylist())
                stream = np.concatenate((rest, np.insert(flat, np.cumsum(counts), end_id).astype(kind)))
                full = len(stream) // length
                if full:
                    yield rows(stream[: full * length], [length] * full)
                rest = stream[full * length :]
        if len(rest):
            yield rows(np.pad(rest, (0, length - len(rest)), constant_values=end_id), [len(rest)])

    return documents.select("text").mapInArrow(run, "number long, n_tokens int, tokens binary")


def write_training_order(
    documents: DataFrame, tokenizer_file: str, folder: str, key: int = 1, length: int = 2048, end_id: int = 0, shards: int | None = None
) -> DataFrame:
    """Write all documents as shards of shuffled sequences; returns one row per sequence.

    Columns: slot, shard, path, position (in bytes), n_tokens (without
    filling) and ids_crc32 of the stored bytes.  ``documents`` must give the
    same rows in the same order when it is read again, as a stored table does.
    A null text counts as an empty document; no documents give no shards.
    ``shards`` defaults to the session's number of shuffle partitions.
    """
    spark = documents.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = max(1, documents.select("text").rdd.getNumPartitions()) * PER_PARTITION

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = permute(batch.column(0).to_numpy(), size, key)
            shard = (order * shards // size).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(order), *batch.columns[1:]], names=["shard", "order", "n_tokens", "tokens"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        shard = first.column(0)[0].as_py()
        name, position = f"shard-{shard:06d}.bin", 0
        with new_file(folder, name) as out:
            while first is not None:
                sums, places = [], []
                for tokens in first.column(3):
                    data = tokens.as_buffer()
                    out.write(data)
                    sums.append(zlib.crc32(data))
                    places.append(position)
                    position += len(data)
                n = len(first)
                yield pa.RecordBatch.from_arrays(
                    [first.column(0), pa.array([f"{folder}/{name}"] * n), pa.array(places, pa.int64()), first.column(2), pa.array(sums, pa.int64()), pa.array([len(tokens.as_buffer())] * n, pa.int32())],
                    names=["shard", "path", "position", "n_tokens", "ids_crc32", "stride"],
                )
                first = next((b for b in batches if len(b)), None)

    placed = token_sequences(documents, tokenizer_file, length, end_id).mapInArrow(place, "shard int, order long, n_tokens int, tokens binary")
    ordered = placed.repartitionById(shards, "shard").sortWithinPartitions("order")
    ordered.mapInArrow(write, "shard int, path string, position long, n_tokens int, ids_crc32 long, stride int").write.parquet(f"{folder}/sequences")
    stored = spark.read.parquet(f"{folder}/sequences")
    # One row per shard: as many as there are files.
    counts = sorted(stored.groupBy("shard", "path", "stride").count().collect())
    firsts = accumulate((c[3] for c in counts), initial=0)
    table = spark.createDataFrame(
        [(c[0], c[1], c[2], c[3], first, c[2] // length) for c, first in zip(counts, firsts)],
        "shard int, path string, stride int, n_sequences long, first_slot long, id_bytes int",
    )
    table.coalesce(1).write.parquet(f"{folder}/shards")
    slot = F.col("first_slot") + F.expr("position div stride")
    return stored.join(table.select("shard", "first_slot"), "shard").select(slot.alias("slot"), "shard", "path", "position", "n_tokens", "ids_crc32")


def read_training_order(spark: SparkSession, folder: str, first: int = 0, count: int | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Slots and token ids in training order, from any slot on.

    Runs in the process that trains: it reads each shard from the first
    wanted slot to its end, one sequence at a time.
    """
    last = None if count is None else first + count
    for shard in spark.read.parquet(f"{folder}/shards").orderBy("first_slot").toLocalIterator():
        skip = max(0, first - shard.first_slot)
        if skip >= shard.n_sequences or last is not None and shard.first_slot >= last:
            continue
        with read_file(shard.path) as file:
            file.seek(skip * shard.stride)
            for slot in range(shard.first_slot + skip, shard.first_slot + shard.n_sequences):
                if last is not None and slot >= last:
                    return
                data = file.read(shard.stride)
                yield slot, np.frombuffer(data, f"<u{shard.id_bytes}")


def training_order(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the documents in a new folder of the shared folder and list their sequences."""
    return write_training_order(documents, tokenizer_file, run_folder(documents.sparkSession, "training_order"))
