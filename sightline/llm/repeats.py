"""Passages that an earlier document already has, found with a compacted de Bruijn graph.

Every window of WINDOW consecutive words is an edge of the graph. Consecutive windows
that agree on their *anchor*, the ANCHOR-word run with the smallest hash, form a path
without a branch, which is stored as one row: its anchor, a hash of its words and its
source coordinates. Equal windows have equal anchors, so all copies of a window meet under
one anchor, with about one row for fifteen windows.

Joins on the anchor keep what occurs in several documents. Copies of a whole path
lead to its first document. Where different paths share an anchor,
the graph branches: the windows of each path are then read again from the text of its
first document, at the source coordinates, and compared one by one. The windows whose first
document is an earlier one cover the words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import workspace
from sightline.llm import words

WINDOW = 50
ANCHOR = 20
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Runs:
    """Hashes of any run of words of one text, from sums of word hashes times powers of a base."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        up = np.full(n + 1, _BASE, _U)
        down = np.full(n + 1, _INVERSE, _U)
        up[0] = down[0] = 1
        self.down = np.multiply.accumulate(down)
        self.sums = np.concatenate((np.zeros(1, _U), np.add.accumulate(hashes * np.multiply.accumulate(up)[:n])))

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return words.mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(_U))


def paths(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, word hash, first window and number of windows of each path of a text."""
    n = len(hashes) - WINDOW + 1
    if n < 1:
        none = np.zeros(0, _U)
        return none, none, none.astype(np.int64), none.astype(np.int64)
    runs, start = Runs(hashes), np.arange(len(hashes) - ANCHOR + 1)
    short = runs.hash(start, start + ANCHOR)
    at = np.empty(n, np.int64)
    for low in range(0, n, 1 << 16):
        rows = np.lib.stride_tricks.sliding_window_view(short[low : low + (1 << 16) + WINDOW - ANCHOR], WINDOW - ANCHOR + 1)
        rows = rows[: n - low]
        at[low : low + len(rows)] = rows.argmin(axis=1) + np.arange(low, low + len(rows))
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    count = np.diff(np.append(first, n))
    return short[at[first]], runs.hash(first, first + count + WINDOW - 1), first, count


def _digest(kept: list[bytes]) -> str:
    return sha256(b" ".join(kept)).hexdigest()


def _path_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            own = (text.as_py() or b"").split()
            anchor, path, first, count = paths(words.hashes(own))
            rows.append((len(own), _digest(own), anchor.view(np.int64), path.view(np.int64), first, count))
        columns = list(zip(*rows)) or [[]] * 6
        lists = [pa.array(c, pa.list_(k)) for c, k in zip(columns[2:], (pa.int64(), pa.int64(), pa.int32(), pa.int32()))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), *lists],
            names=["id", "n_words", "sha256", "anchor", "path", "first", "count"],
        )


def _window_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, text, spans in zip(batch.column("id"), batch.column("text"), batch.column("spans").to_pylist()):
            runs = Runs(words.hashes(text.as_py().split()))
            count = np.array([s["count"] for s in spans])
            place = np.repeat(np.array([s["first"] for s in spans]) - (count.cumsum() - count), count) + np.arange(count.sum())
            anchor = np.repeat(np.array([s["anchor"] for s in spans], np.int64), count)
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc.as_py()] * len(place), pa.int64()), pa.array(anchor), pa.array(runs.hash(place, place + WINDOW).view(np.int64)), pa.array(place, pa.int32())],
                names=["id", "anchor", "window", "first"],
            )


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, digests = [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            own = text.as_py().split()
            edge = np.zeros(len(own) + 1, np.int64)
            np.add.at(edge, [s["first"] for s in spans], 1)
            np.add.at(edge, [s["first"] + s["count"] + WINDOW - 1 for s in spans], -1)
            keep = edge.cumsum()[:-1] == 0
            removed.append(len(own) - int(keep.sum()))
            digests.append((b" ".join(w for w, k in zip(own, keep.tolist()) if k)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(removed, pa.int64()), pa.array(digests, pa.binary())], names=["id", "n_removed", "kept"]
        )


def remove_repeats(docs: DataFrame, work_dir: str, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Every document's ``id, n_words, sha256``, and ``id, n_removed, kept`` of those that lose words.

    A word goes if a window of 50 words around it also starts in a document with a smaller
    id. Windows are judged on the input texts. ``kept`` holds the other words, joined by one
    space, and ``sha256`` is the digest of all words joined so. Ids must be integers, not null
    and unique; texts are compared as they are, by words. Null, empty and short texts lose
    nothing. An empty table gives empty results. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    lists = "anchor array<long>, path array<long>, first array<int>, count array<int>"
    graph = workspace.materialize(texts.mapInArrow(_path_batches, f"id long, n_words long, sha256 string, {lists}"), f"{work_dir}/paths")
    rows = graph.select("id", F.inline(F.arrays_zip("anchor", "path", "first", "count")))

    anchors = rows.groupBy("anchor").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), (F.min("path") != F.max("path")).alias("branches")
    )
    repeated = workspace.materialize(
        rows.join(anchors.where("low < high").select("anchor", "branches"), "anchor"), f"{work_dir}/repeated"
    )
    first = repeated.groupBy("anchor", "path").agg(F.min("id").alias("source_id"))
    sourced = workspace.materialize(repeated.join(first, ["anchor", "path"]), f"{work_dir}/sourced")
    whole = sourced.where("id > source_id").select("id", "first", "count")

    # Only documents with repeated paths are needed as text from here on.
    involved = workspace.materialize(texts.join(repeated.select("id").distinct(), "id", "left_semi"), f"{work_dir}/texts")
    at_branches = sourced.where("branches AND id = source_id").groupBy("id").agg(
        F.collect_list(F.struct("first", "count", "anchor")).alias("spans")
    )
    windows = workspace.materialize(
        involved.join(at_branches, "id").mapInArrow(_window_batches, "id long, anchor long, window long, first int"), f"{work_dir}/windows"
    )
    owners = windows.groupBy("anchor", "window").agg(F.min("id").alias("source_id"), F.max("id").alias("last")).where("source_id < last")
    single = windows.join(owners, ["anchor", "window"]).where("id > source_id").select("id", "first", F.lit(1).alias("count"))

    spans = whole.union(single).groupBy("id").agg(F.collect_list(F.struct("first", "count")).alias("spans"))
    cut = involved.join(spans, "id").mapInArrow(_cut_batches, "id long, n_removed long, kept binary")
    return graph.select("id", "n_words", "sha256"), cut


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat an earlier document, and a digest of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every, cut = remove_repeats(docs, workspace.new_run_dir(spark, "repeats"))
    digests = cut.select("id", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
    return every.join(digests, "id", "left").select(
        F.col("id").alias("doc_id"), "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("kept_sha256", "sha256").alias("kept_sha256")
    )
