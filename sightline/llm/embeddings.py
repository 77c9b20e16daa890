"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction on the sphere, and a vector is in the filter if its cosine with
the direction is large enough, or if the filter is among its best ones. Two vectors with a cosine of 0.9 share many filters, two
unrelated ones hardly any. The directions are a product code: each half of the dimensions
has CODES random directions, and any pair of them, one from each half, is a filter. So a
vector needs its product with 2 * CODES directions only, and the filters above the bound
are read off the two sorted lists.

Vectors are joined on their filters and compared in double precision. A large filter
is dealt out in blocks, and every pair of blocks is a task of bounded size. Equal vectors
are compared once, as one vector with a weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import workspace
from sightline.operators import graph

COSINE = 0.9
CODES = 192
# Filters that hold a random vector, on average; sets how close to a direction they reach.
HITS = 32
# Filters that hold any vector, at least. Vectors far from most directions would else miss their neighbours.
LEAST_HITS = 32
BLOCK = 1024


def directions(dims: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray, float]:
    """The random directions of either half, each of length 1 / sqrt(2), and the least cosine of a filter."""
    rng = np.random.default_rng([seed, dims])
    halves = (dims - dims // 2, dims // 2)
    codes = [rng.standard_normal((CODES, n)) for n in halves]
    codes = [c / np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-300) / np.sqrt(2) for c in codes]
    trial = rng.standard_normal((200, dims))
    trial /= np.linalg.norm(trial, axis=1, keepdims=True)
    cosines = (trial[:, : halves[0]] @ codes[0].T)[:, :, None] + (trial[:, halves[0] :] @ codes[1].T)[:, None, :]
    return codes[0], codes[1], float(np.quantile(cosines, 1 - HITS / CODES**2))


def filters(unit: np.ndarray, codes: tuple[np.ndarray, np.ndarray, float]) -> np.ndarray:
    """Sorted numbers of all filters that hold the vector; its LEAST_HITS best ones if fewer do."""
    left, right = codes[0] @ unit[: codes[0].shape[1]], codes[1] @ unit[codes[0].shape[1] :]
    order = np.argsort(-right)
    # The best sums are made of the best directions of either half. The margin is for rounding.
    best = np.add.outer(np.sort(left)[-LEAST_HITS:], right[order[:LEAST_HITS]]).ravel()
    bound = min(codes[2], np.partition(best, -LEAST_HITS)[-LEAST_HITS] - 1e-12)
    # For each left direction, the right ones that are good enough are a prefix.
    hits = np.searchsorted(-right[order], left - bound, side="right")
    rows = np.repeat(np.arange(CODES), hits)
    columns = np.arange(hits.sum()) - np.repeat(hits.cumsum() - hits, hits)
    return np.sort(rows * CODES + order[columns])


def _unit(vector) -> np.ndarray | None:
    """The vector with length 1 in double precision; None if it has no direction."""
    if vector is None or len(vector) == 0:
        return None
    x = np.asarray(vector, np.float64)
    top = np.abs(x).max()
    if not np.isfinite(top) or top == 0:
        return None
    x = x / top
    return x / np.linalg.norm(x)


def _filter_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    codes: dict[int, tuple] = {}
    for batch in batches:
        found = []
        for vector in batch["vector"]:
            unit = _unit(vector)
            if unit is None:
                found.append(None)
                continue
            if len(unit) not in codes:
                codes[len(unit)] = directions(len(unit))
            found.append(filters(unit, codes[len(unit)]))
        yield batch.assign(filters=found)


def _labels(linked: np.ndarray) -> np.ndarray:
    """The smallest row number that each row of a small symmetric link matrix reaches."""
    label = np.arange(len(linked))
    while True:
        best = np.where(linked, label[None, :], len(label)).min(axis=1)
        best = np.minimum(label, best)[np.minimum(label, best)]
        if (best == label).all():
            return label
        label = best


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length, all with a direction, as rows of length 1 in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = flat.reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _share_earlier(earlier: pa.Array) -> np.ndarray:
    """Which rows have a filter in common among the ones before the present filter."""
    owner = np.repeat(np.arange(len(earlier)), earlier.value_lengths().to_numpy(zero_copy_only=False))
    _, place, count = np.unique(earlier.flatten().to_numpy(), return_inverse=True, return_counts=True)
    # Filters of a single row are common to none.
    number = np.cumsum(count > 1) - 1
    common = count[place] > 1
    owner, place = owner[common], number[place[common]]
    shared = np.zeros((len(earlier), len(earlier)), bool)
    for start in range(0, int((count > 1).sum()), BLOCK):
        now = (place >= start) & (place < start + BLOCK)
        held = np.zeros((len(earlier), BLOCK), np.float32)
        held[owner[now], place[now] - start] = 1
        shared |= held @ held.T > 0
    return shared


def _compare(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Ids, links and groups within one pair of blocks of a filter.

    A link counts under the first filter that both vectors share.
    """
    units = _units(rows.column("vector"))
    linked = units @ units.T >= COSINE
    np.fill_diagonal(linked, False)
    block = rows.column("block").to_numpy()
    if rows.column("low")[0] != rows.column("high")[0]:
        linked &= block[:, None] != block[None, :]
    near = np.flatnonzero(linked.any(axis=1))
    if not len(near):
        return None
    linked, rows = linked[np.ix_(near, near)], rows.take(pa.array(near))
    ids, weight = rows.column("id").to_numpy(), rows.column("weight").to_numpy()
    links = (linked & ~_share_earlier(rows.column("earlier"))) @ weight
    return ids, links, ids[_labels(linked)]


def _compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each run of rows with equal keys; a run has two blocks at most and may go on in the next batch."""

    def results(rows: pa.RecordBatch, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start, end in zip(bounds[:-1], bounds[1:]):
            found = _compare(rows.slice(start, end - start)) if end - start > 1 else None
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["id", "links", "group"])

    rest = None
    for batch in batches:
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        if not rows.num_rows:
            continue
        keys = np.stack([rows.column(k).to_numpy() for k in ("filter", "dims", "low", "high")])
        bounds = np.concatenate(([0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1))
        yield from results(rows, bounds)
        rest = rows.slice(bounds[-1])
    if rest is not None:
        yield from results(rest, np.array([0, rest.num_rows]))


def link_vectors(vectors: DataFrame, work_dir: str, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, n_links, component_id`` for each row of ``vectors``.

    ``n_links`` counts the other vectors with a cosine of at least 0.9, ``component_id`` is the
    smallest id that links lead to. Ids must be integers, not null and unique. Null, empty and zero
    vectors and vectors with a null or non-finite component link with nothing, and neither do
    vectors of different lengths. Other columns are ignored. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    vector = F.col("vector")
    sound = vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    usable = rows.where(sound).withColumn("same", F.sha2(F.concat_ws(",", vector.cast("array<string>")), 256))
    classes = usable.groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("weight"))
    member = workspace.materialize(usable.join(classes, "same").select("id", "first", "weight"), f"{work_dir}/members")
    single = rows.join(member.where("id = first").select("id", "weight"), "id")
    kind = vectors.schema[vector_col].dataType.simpleString()
    filtered = workspace.materialize(
        single.mapInPandas(_filter_batches, f"id long, vector {kind}, weight long, filters array<int>"), f"{work_dir}/filters"
    )
    keyed = filtered.where("filters IS NOT NULL").withColumn("dims", F.size("vector")).select("*", F.posexplode("filters").alias("place", "filter"))
    sizes = keyed.groupBy("filter", "dims").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    # A vector in block i takes part in the comparisons (i, j) for all blocks j.
    dealt = (
        keyed.join(sizes, ["filter", "dims"])
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )
    # Rows of one comparison lie together in id order, so that the smallest id names a group.
    key = ["filter", "dims", "low", "high"]
    found = workspace.materialize(
        dealt.select(*key, "id", "vector", "weight", "block", F.slice("filters", F.lit(1), F.col("place")).alias("earlier"))
        .repartition(*key)
        .sortWithinPartitions(*key, "id")
        .mapInArrow(_compare_batches, "id long, links long, `group` long"),
        f"{work_dir}/links",
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    copies = member.where("id > first").select(F.col("first").alias("src"), F.col("id").alias("dst"))
    edges = found.where("id != `group`").select(F.col("group").alias("src"), F.col("id").alias("dst")).distinct().union(copies)
    groups = graph.component_links(spark, edges, f"{work_dir}/groups")
    # Copies share the links of the one that was compared, and link with one another unless they have no direction.
    directed = filtered.where("filters IS NOT NULL").select(F.col("id").alias("first"), F.lit(True).alias("directed"))
    counted = member.join(directed, "first").join(links.withColumnRenamed("id", "first"), "first", "left").select(
        "id", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return (
        rows.select("id")
        .join(counted, "id", "left")
        .join(groups, "id", "left")
        .select(
            "id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.when(F.col("n_links") > 0, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component_id"),
        )
    )


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    found = link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), workspace.new_run_dir(spark, "vector_near_duplicates"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
