"""Pack pieces of documents into sequences of a fixed number of tokens.

Pieces are dealt into groups of bounded size, and each group is packed by one
task: best fit in order of falling length, then a local search.  The search
takes the least filled sequence and moves, exchanges one-for-one or exchanges
two-for-one between it and fuller ones.  Each step raises the sum of squared
fills, so tokens gather in full sequences and the source runs empty.  As every
group has thousands of pieces, a group's last open sequence is all that
packing in groups can cost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewell.llm.bpe import batch_steps, encoder
from tidewell.llm.ragged import offsets_of
from tidewell.session import run_folder

#: Pieces that one task packs together.
GROUP = 8192


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of each document and ``end_id``, cut into pieces of ``capacity`` ids at most.

    Only longer documents are cut; their first piece may be shorter than the
    others.  Returns doc_id, piece, start, length and the CRC-32 of the
    piece's little-endian 32-bit ids.  A null text is an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            ids, texts = batch.columns
            for a, b in batch_steps(texts):
                flat, counts = encode(texts.slice(a, b - a).to_pylist())
                flat = np.insert(flat, np.cumsum(counts), end_id).astype("<u4")
                counts = counts + 1
                n_pieces = -(-counts // capacity)
                row = np.repeat(np.arange(len(counts)), n_pieces)
                piece = np.arange(len(row)) - np.repeat(offsets_of(n_pieces)[:-1], n_pieces)
                short = (counts - (n_pieces - 1) * capacity)[row]
                start = np.where(piece == 0, 0, short + (piece - 1) * capacity)
                length = np.where(piece == 0, short, capacity)
                at = offsets_of(counts)[row] + start
                sums = [zlib.crc32(flat[x : x + n].data) for x, n in zip(at.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(a, b - a).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(sums, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Put each item, longest first, where the least room stays; returns the items of each bin."""
    bins: list[list[int]] = []
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps = 0  # bit g is set while a bin with gap g is open
    sizes = lengths.tolist()
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = min(sizes[item], capacity)
        fitting = gaps >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            at = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
            bins[at].append(item)
        else:
            gap, at = capacity, len(bins)
            bins.append([item])
        gap -= size
        if gap:
            by_gap[gap].append(at)
            gaps |= 1 << gap
    return bins


def _bits(numbers: Iterable[int]) -> int:
    """A number in which bit n is set for each of ``numbers``."""
    bits = 0
    for n in numbers:
        bits |= 1 << n
    return bits


class _Bin:
    """Items of one sequence by length; all searches look at different lengths, not at items."""

    def __init__(self, items: list[int], size: list[int]):
        self.by_size: dict[int, list[int]] = {}
        for item in items:
            self.by_size.setdefault(size[item], []).append(item)
        self.fill = sum(size[item] for item in items)
        self.changed()

    def changed(self) -> None:
        self.key = tuple(sorted((n, len(items)) for n, items in self.by_size.items()))
        self.single = _bits(self.by_size)
        twice = _bits(2 * n for n, items in self.by_size.items() if len(items) > 1)
        self.double = twice
        for n in self.by_size:
            self.double |= (self.single & ~(1 << n)) << n

    def give(self, length: int, other: _Bin) -> None:
        items = self.by_size[length]
        other.by_size.setdefault(length, []).append(items.pop())
        if not items:
            del self.by_size[length]
        self.fill -= length
        other.fill += length


def _exchange(source: _Bin, target: _Bin, gap: int) -> bool:
    """Move the most tokens that fit ``gap`` from source to target: one item, or one or two for another one."""
    fits = (1 << gap + 1) - 2
    moved, back = (source.single & fits).bit_length() - 1, 0
    given = source.single | source.double
    for n in target.by_size:
        if moved == gap:
            break
        amount = ((given >> n) & fits).bit_length() - 1
        if amount > moved:
            moved, back = amount, n
    if moved < 1:
        return False
    total = moved + back
    if source.single >> total & 1:
        parts = [total]
    else:
        one = next(n for n in source.by_size if total - n in source.by_size and (total != 2 * n or len(source.by_size[n]) > 1))
        parts = [one, total - one]
    if back:
        target.give(back, source)
    for n in parts:
        source.give(n, target)
    source.changed()
    target.changed()
    return True


def empty_bins(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Move and exchange items between underfull bins while that can empty one.

    Bins that hold the same lengths are tried once until something moves, so
    groups of equally long items are done at once.
    """
    size = np.minimum(lengths, capacity).tolist()
    # Items without a length go anywhere.
    weightless = [i for b in bins for i in b if not size[i]]
    bins = [held for b in bins if (held := [i for i in b if size[i]])]
    full = [b for b in bins if sum(size[i] for i in b) == capacity]
    tried = [_Bin(b, size) for b in bins if sum(size[i] for i in b) < capacity]
    least = -(-sum(b.fill for b in tried) // capacity)
    stuck: set[tuple] = set()
    while sum(b.fill > 0 for b in tried) > least:
        tried = sorted((b for b in tried if b.fill), key=lambda b: b.fill)
        source = next((b for b in tried if b.fill < capacity and b.key not in stuck), None)
        if source is None:
            break
        moved, failed = False, set()
        for target in reversed(tried):
            gap = capacity - target.fill
            if target is source or not gap or target.fill < source.fill or target.key in failed:
                continue
            if _exchange(source, target, gap):
                moved, failed = True, set()
                if not source.fill:
                    break
            else:
                failed.add(target.key)
        if moved:
            stuck.clear()
        else:
            stuck.add(source.key)
    packed = full + [[i for items in b.by_size.values() for i in items] for b in tried if b.fill]
    if weightless:
        packed[:1] = [[*(packed[0] if packed else []), *weightless]]
    return packed


def pack(pieces: DataFrame, length: str = "length", capacity: int = 2048, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece lies in which sequence.

    Sequences have no gaps and start at offset 0.  A null length counts as 0;
    a piece longer than ``capacity`` gets a sequence of its own.  ``pieces``
    is written to the shared folder first, so that its groups stay the same
    when a task runs again.  Columns with the names of the results are
    replaced.
    """
    spark = pieces.sparkSession
    folder = run_folder(spark, "packing")
    pieces.drop("sequence_id", "offset").write.parquet(folder)
    stored = spark.read.parquet(folder)
    groups = max(1, -(-stored.count() // group))
    schema = T.StructType([*stored.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("_row")
        sizes = np.nan_to_num(table[length].to_numpy().astype(float)).astype(np.int64)
        number, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        for k, items in enumerate(empty_bins(best_fit(sizes, capacity), sizes, capacity)):
            number[items] = k
            offset[items] = offsets_of(sizes[items])[:-1]
        number += table["_group"][0].as_py() << 32
        return table.drop_columns(["_row", "_group"]).append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    numbered = stored.withColumn("_row", F.monotonically_increasing_id())
    return numbered.withColumn("_group", F.pmod("_row", F.lit(groups))).groupBy("_group").applyInArrow(run, schema)


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Pack whole documents, with token id 0 after each, into sequences of ``capacity`` tokens."""
    return pack(token_pieces(documents, tokenizer_file, capacity), capacity=capacity)
