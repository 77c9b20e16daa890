"""Find benchmark items inside documents, also with a few characters changed.

A passage within k edits of an item of n characters shares at least
``n + 1 - q - k * q`` of its character q-grams, since an edit destroys q of them at
most, and these lie on neighbouring diagonals (position in the document minus position
in the item). Shared q-grams are counted in bands of diagonals that overlap by half,
so one band always holds them all. Bands that reach the bound are verified by a banded
alignment of the item with the passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.words import mix

Q = 12
EDIT_PERCENT = 5
# Items are searched for in blocks of about this many characters; each block is one pass over the documents.
BLOCK_CHARS = 8_000_000
_TABLE_BITS = 22
_U = np.uint64


def normal_form(text: str | None) -> np.ndarray:
    """Code points in lower case with runs of white space as one space."""
    return np.frombuffer(" ".join((text or "").lower().split()).encode("utf-32-le", "surrogatepass"), np.uint32)


def q_grams(codes: np.ndarray) -> np.ndarray:
    if len(codes) < Q:
        return np.zeros(0, _U)
    n, out = len(codes) - Q + 1, np.zeros(len(codes) - Q + 1, _U)
    for i in range(Q):
        out = out * _U(0x9E3779B97F4A7C15) + codes[i : i + n]
    return mix(out)


def edit_budget(length: int) -> int:
    """Edits allowed in an item: EDIT_PERCENT of its length, but one q-gram must always survive."""
    return max(0, min(length * EDIT_PERCENT // 100, (length - Q) // Q))


def align(item: np.ndarray, region: np.ndarray, budget: int) -> int | None:
    """Fewest edits that turn ``item`` into some part of ``region``; None if over ``budget``."""
    steps = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for i, code in enumerate(item, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (region != code))
        row = np.concatenate(([i], best))
        row = np.minimum.accumulate(row - steps) + steps
        if row.min() > budget:
            return None
    return int(row.min())


class Index:
    """The q-grams of a block of items: where each occurs."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.codes = [normal_form(text) for _, text in items]
        grams = [q_grams(codes) for codes in self.codes]
        every = np.concatenate([*grams, np.zeros(0, _U)])
        owner = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, int)])
        order = np.argsort(every, kind="stable")
        self.grams, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.owner, self.place = owner[order], place[order]
        self.budget = np.array([edit_budget(len(codes)) for codes in self.codes], int)
        self.least = np.array([max(1, len(c) + 1 - Q - k * Q) for c, k in zip(self.codes, self.budget)], int)
        self.seen = np.zeros(1 << _TABLE_BITS, bool)
        self.seen[self.grams >> _U(64 - _TABLE_BITS)] = True

    def search(self, text: str | None) -> Iterator[tuple[int, int, int]]:
        """``(item, start, edits)`` of each item found; ``start`` counts characters of the text's normal form."""
        codes = normal_form(text)
        grams = q_grams(codes)
        at = np.flatnonzero(self.seen[grams >> _U(64 - _TABLE_BITS)])
        if not len(at) or not len(self.grams):
            return
        slot = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[slot] == grams[at]
        at, slot = at[same], slot[same]
        count = self.count[slot]
        posting = np.repeat(self.first[slot] - (count.cumsum() - count), count) + np.arange(count.sum())
        item = self.owner[posting]
        diagonal = np.repeat(at, count) - self.place[posting]
        width = self.budget[item] + 1
        half_bands, shared = np.unique(np.stack([item, diagonal // width]), axis=1, return_counts=True)
        by_band = dict(zip(map(tuple, half_bands.T.tolist()), shared.tolist()))
        found: dict[int, tuple[int, int]] = {}
        for (i, band), n in by_band.items():
            for low in (band - 1, band):
                both = by_band.get((i, low), 0) + by_band.get((i, low + 1), 0)
                if both < self.least[i] or found.get(i, (0, 1))[1] == 0:
                    continue
                k = int(self.budget[i])
                start = max(0, low * (k + 1) - k)
                edits = align(self.codes[i], codes[start : (low + 2) * (k + 1) + len(self.codes[i]) + k], k)
                if edits is not None and (i not in found or edits < found[i][1]):
                    found[i] = (start, edits)
        for i, (start, edits) in found.items():
            yield self.ids[i], start, edits


def _search_batches(index: Index) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc, *hit)
                for doc, text in zip(batch.column("id").to_pylist(), batch.column("text"))
                for hit in index.search(text.as_py())
            ]
            columns = list(zip(*rows)) or [[], [], [], []]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["id", "item_id", "start", "edits"]
            )

    return run


def _blocks(items: Iterator) -> Iterator[list[tuple[int, str]]]:
    filled = 0

    def block_of(row) -> int:
        nonlocal filled
        filled += len(row["text"])
        return filled // BLOCK_CHARS

    for _, rows in groupby(items, block_of):
        yield [(row["item_id"], row["text"]) for row in rows]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, item_id, start, edits``: every item of ``benchmark(item_id, text)`` that a document contains.

    An item counts if all of it is there with at most 5 % of its characters edited.
    Case and the amount of white space don't matter. Null texts contain nothing.
    Items shorter than 12 characters, empty or null are in no document. Repeated rows
    of documents or items are reported one by one. ``start`` is near the place where the
    passage begins. The items are read in blocks of bounded size, so a large benchmark
    takes more passes, not more memory.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, item_id long, start long, edits int"
    leaks = spark.createDataFrame([], schema)
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    for block in _blocks(items.toLocalIterator()):
        leaks = leaks.union(texts.mapInArrow(_search_batches(Index(block)), schema))
    return leaks


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that contain a benchmark item; rows with a null id stay."""
    leaks = find_leaks(docs, benchmark, id_col, text_col)
    return docs.join(leaks.select(F.col("id").alias(id_col)).distinct(), id_col, "left_anti")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item, the place and the number of edits."""
    leaks = find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return leaks.withColumnRenamed("id", "doc_id")
