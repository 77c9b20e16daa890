"""Groups of documents that share most of their word shingles.

A document's set is its distinct 5-word shingles. Documents are linked when the
intersection of their sets is at least 75 % of the union.

Candidates come from a *fast similarity sketch* of ``BANDS * ROWS`` coordinates.
In each round every shingle is hashed to one coordinate, and a coordinate keeps
the smallest value of the first round that reached it. After as many rounds as
there are coordinates, the second half of the rounds offers all shingles to one
coordinate each, so that none stays empty. A coordinate of two sketches agrees with
the probability of the sets' Jaccard similarity, as in MinHash, but the work is
near the number of shingles rather than shingles times coordinates. Documents that
agree on all ROWS coordinates of a band become candidates; of pairs at exactly 75 %
two in 100,000 share no band.

Equal sets are one class from the start. Inside a band, documents are compared with
a central one first, then, across what is still apart, with each other. Links are
confirmed on the full sets. No group is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from sightline import workspace
from sightline.llm import words
from sightline.operators import graph

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 40
ROWS = 5
BLOCK = 512
_U = np.uint64


def sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates of a set given as distinct 64-bit hashes; never empty for a non-empty set."""
    out = np.full(size, np.iinfo(_U).max, _U)
    n, start = len(shingles), 0
    while start < size and (out == np.iinfo(_U).max).any():
        rounds = np.arange(start, min(size, start + -(-2 * size // n)), dtype=_U)
        value = words.mix(shingles[None, :] + words.mix(rounds + _U(1))[:, None])
        place = (value % _U(size)).astype(np.int64).ravel()
        # Earlier rounds win, then smaller hashes.
        value = ((rounds[:, None] << _U(48)) | (value >> _U(16))).ravel()
        order = np.argsort(value)[::-1]
        found = np.full(size, np.iinfo(_U).max, _U)
        found[place[order]] = value[order]
        out = np.minimum(out, found)
        start = int(rounds[-1]) + 1
    for place in np.flatnonzero(out == np.iinfo(_U).max):
        value = words.mix(shingles + words.mix(np.array([size + place + 1], _U)))
        out[place] = (_U(size + place) << _U(48)) | (value.min() >> _U(16))
    return out


def bands(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band."""
    keys = np.arange(BANDS, dtype=_U)
    for column in coordinates.reshape(BANDS, ROWS).T:
        keys = words.mix(keys * _U(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _sets(text: bytes | None) -> np.ndarray:
    return words.shingles(words.hashes((text or b"").lower().split()), SHINGLE_WORDS)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, names, keys = [], [], []
        for text in batch.column("text"):
            own = _sets(text.as_py())
            sizes.append(len(own))
            names.append(xxh3_128_digest(own.tobytes()) if len(own) else None)
            keys.append(bands(sketch(own, BANDS * ROWS)) if len(own) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            names=["id", "n_shingles", "set_id", "bands"],
        )


def _shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [_sets(text.as_py()).view(np.int64) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])


def _similar(shared: Column, both: Column) -> Column:
    """Whether ``shared`` elements of two sets with ``both`` elements in all are enough for a link."""
    return 100 * shared >= SIMILARITY_PERCENT * (both - shared)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that are similar enough on their full sets."""
    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    return (
        pairs.hint("merge").join(first, "a").hint("merge").join(second, "b")
        .select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("both"))
        .where(_similar(F.col("shared"), F.col("both")))
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
    )


def _compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One link for each two groups of a small table that have one: ``src, dst``."""
    lengths = rows["shingles"].map(len).to_numpy()
    every, column = np.unique(np.concatenate(rows["shingles"].to_list()), return_inverse=True)
    owner = np.repeat(np.arange(len(rows)), lengths)
    # Shingles of one document alone can't be shared.
    often = np.bincount(column) > 1
    column, owner = (often.cumsum() - 1)[column[often[column]]], owner[often[column]]
    shared = np.zeros((len(rows), len(rows)), np.float32)
    for low in range(0, int(often.sum()), 4096):
        part = (column >= low) & (column < low + 4096)
        has = np.zeros((len(rows), 4096), np.float32)
        has[owner[part], column[part] - low] = 1
        shared += has @ has.T
    group, ids = rows["component"].to_numpy(), rows["id"].to_numpy()
    linked = 100 * shared >= SIMILARITY_PERCENT * (lengths[:, None] + lengths[None, :] - shared)
    one, two = np.nonzero(linked & (group[:, None] < group[None, :]))
    found = pd.DataFrame({"src": ids[one], "dst": ids[two], "one": group[one], "two": group[two]})
    return found.drop_duplicates(["one", "two"])[["src", "dst"]]


def _links_across(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between different groups of a cluster, from ``placed(cluster, id, component)``.

    The largest group of a cluster needs no comparison with itself. It and the other
    documents are dealt into blocks, and a task compares two blocks, of which one at least
    is not of the largest group. So the work is bounded by task and no pair becomes a row.
    """
    counted = placed.groupBy("cluster", "component").agg(F.count("*").alias("n"))
    open_ = counted.groupBy("cluster").agg(
        F.sum("n").alias("total"), F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("groups")
    ).where("groups > 1 AND total > 2").select(
        "cluster",
        F.col("top.component").alias("largest"),
        F.ceil(F.col("top.n") / BLOCK).cast("int").alias("large_blocks"),
        F.ceil((F.col("total") - F.col("top.n")) / BLOCK).cast("int").alias("blocks"),
    )
    # The others are blocks 0 to blocks - 1, the largest group is all blocks from there on.
    inside = F.col("component") == F.col("largest")
    own = F.when(inside, F.col("blocks") + F.pmod(F.xxhash64("id"), "large_blocks")).otherwise(F.pmod(F.xxhash64("id"), "blocks"))
    last = F.when(inside, F.col("blocks")).otherwise(F.col("blocks") + F.col("large_blocks")) - 1
    dealt = (
        placed.join(open_, "cluster")
        .withColumn("own", own.cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), last.cast("int"))))
        .select("cluster", "id", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    return (
        dealt.hint("merge").join(sets, "id")
        .groupBy("cluster", "low", "high")
        .applyInPandas(_compare, "src long, dst long")
    )


def near_duplicate_groups(docs: DataFrame, work_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id``: each document's group, named by its smallest id.

    ``id_col`` must be an integer column. Texts are compared by words, with A to Z in
    lower case. Null texts and texts without words have no shingles and are alone. A
    null id or a repeated one is kept: rows with one id are one document for the links
    and come back row by row; null ids have a null component. An empty table gives an
    empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    sketches = workspace.materialize(
        texts.mapInArrow(_sketch_batches, "id long, n_shingles long, set_id binary, bands array<long>"), f"{work_dir}/sketches"
    )
    known = sketches.where("id IS NOT NULL AND set_id IS NOT NULL")
    classes = known.groupBy("set_id").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    copies = known.join(classes.where("first < last"), "set_id").where("id > first").select(
        F.col("first").alias("src"), F.col("id").alias("dst")
    )
    copies = workspace.materialize(copies, f"{work_dir}/copies")
    singles = known.join(copies.select(F.col("dst").alias("id")), "id", "left_anti")
    keyed = singles.select("id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = workspace.materialize(keyed.join(shared, "band"), f"{work_dir}/members")

    # Texts are always dealt out by id here, so that the plan is the same at every size.
    wanted = members.select("id").distinct()
    sets = workspace.materialize(
        texts.hint("merge").join(wanted, "id", "left_semi").mapInArrow(_shingle_batches, "id long, shingles array<long>"), f"{work_dir}/sets"
    )

    # Every member with its band's centre, the one that shares bands with the most others:
    # of many copies of a text, the one nearest to the original.
    company = members.groupBy("id").agg(F.sum("size").alias("company"))
    ranked = members.join(company, "id")
    centres = ranked.groupBy("band").agg(F.max(F.struct("company", "id"))["id"].alias("centre"))
    stars = workspace.materialize(
        members.join(centres, "band").where("id <> centre").select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct(),
        f"{work_dir}/stars",
    )
    links = workspace.materialize(_confirmed(stars, sets), f"{work_dir}/links")
    groups = graph.component_links(spark, links, f"{work_dir}/groups")

    # Then, among documents that bands connect, across the groups that are still apart.
    around = graph.component_links(spark, stars.select(F.col("a").alias("src"), F.col("b").alias("dst")), f"{work_dir}/clusters")
    clusters = around.select("id", F.col("component").alias("cluster")).union(
        around.select(F.col("component").alias("id"), F.col("component").alias("cluster")).distinct()
    )
    placed = clusters.join(groups, "id", "left").select("cluster", "id", F.coalesce("component", "id").alias("component"))
    more = workspace.materialize(_links_across(placed, sets), f"{work_dir}/more")
    found = groups.select(F.col("component").alias("src"), F.col("id").alias("dst"))
    final = graph.component_links(spark, found.union(copies).union(more), f"{work_dir}/components")
    return sketches.join(final, "id", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, work_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose group has a smaller id; of a repeated id all rows stay."""
    groups = near_duplicate_groups(docs, work_dir, id_col, text_col)
    gone = groups.where("id > component_id").select(F.col("id").alias(id_col)).distinct()
    return docs.join(gone, id_col, "left_anti")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and whether the document is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    groups = near_duplicate_groups(docs, workspace.new_run_dir(spark, "near_duplicates"))
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
