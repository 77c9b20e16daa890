"""Resolve virtual ids that denote one person, and find people seen together.

Two vids listed on the same face are aliases. Connected groups of aliases
form an *identity*, named by its smallest vid (binary string order).
Pairs are only formed inside one face or one record, whose size is bounded
by what a camera frame can hold; pairs are never formed across a camera's
or a vid's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import messages as M
from sightline.operators import graph as G
from sightline.sources import tables as T
from sightline import workspace

POSITION = T.POSITION


def _ordered_pairs(ids: Column) -> Column:
    """All pairs (a, b) with a < b of a sorted, duplicate-free array."""
    return F.flatten(
        F.transform(
            ids,
            lambda a, i: F.transform(
                F.slice(ids, i + 2, F.greatest(F.size(ids) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("vid_a"), b.alias("vid_b")),
            ),
        )
    )


def _face_sets(face_vids: Column) -> Column:
    """Per face its sorted distinct vid texts; null faces and missing vids dropped."""
    return F.transform(
        F.filter(face_vids, lambda f: f.isNotNull() & (F.size(f) > 0)),
        lambda f: F.array_sort(F.array_distinct(f)),
    )


def alias_pairs(records: DataFrame) -> DataFrame:
    """Pairs of different vids on one face, with faces and distinct records listing them."""
    msgs = M.with_face_vids(M.ok_messages(records, POSITION))
    per_record = msgs.select(
        *POSITION,
        F.filter(
            F.transform(_face_sets(F.col("face_vids")), _ordered_pairs), lambda p: F.size(p) > 0
        ).alias("face_pairs"),
    ).where(F.size("face_pairs") > 0)
    compact = per_record.distinct()
    pairs = compact.select(*POSITION, F.explode("face_pairs").alias("_fp")).select(
        *POSITION, F.explode("_fp").alias("_p")
    )
    return pairs.groupBy(F.col("_p.vid_a").alias("vid_a"), F.col("_p.vid_b").alias("vid_b")).agg(
        F.count(F.lit(1)).alias("faces"),
        F.countDistinct(*POSITION).alias("records"),
    )


def vid_alias_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of vids listed on the same face: evidence that they denote one person."""
    return alias_pairs(T.capture_records(spark, folder))


def identity_components(spark: SparkSession, records: DataFrame, work_dir: str) -> DataFrame:
    """Per vid its identity (smallest vid of its alias component) and component size."""
    # The smallest vid of a face with each of the others connects the face; all pairs aren't needed.
    msgs = M.with_face_vids(M.ok_messages(records, POSITION))
    face = msgs.select(F.explode(_face_sets(F.col("face_vids"))).alias("vids")).where(F.size("vids") > 1)
    others = F.explode(F.slice("vids", 2, F.size("vids") - 1))
    edges = face.select(F.col("vids")[0].alias("src"), others.alias("dst")).distinct()
    edges = workspace.materialize(edges, f"{work_dir}/alias_edges")
    linked = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    # Only vids with an alias take part in the rounds; every other vid is
    # its own identity of size 1.
    labels = G.connected_components(spark, linked.distinct(), edges, work_dir)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    grouped = labels.join(sizes, "component").select(
        F.col("id").alias("vid"), F.col("component").alias("identity"), "size"
    )
    nodes = M.all_sightings(records, ["vid"]).select("vid").distinct()
    alone = nodes.join(grouped.select("vid"), "vid", "left_anti").select(
        "vid", F.col("vid").alias("identity"), F.lit(1).cast("bigint").alias("size")
    )
    return grouped.unionByName(alone)


def vid_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of vids linked by appearing on the same face."""
    work = workspace.new_run_dir(spark, "vid_identity_components")
    comps = identity_components(spark, T.capture_records(spark, folder), f"{work}/labels")
    return workspace.materialize(comps, f"{work}/components")


def identity_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Faces per identity, camera and UTC month-day; a face counts once per identity."""
    work = workspace.new_run_dir(spark, "identity_daily_counts")
    recs = T.capture_records(spark, folder)
    ident = workspace.materialize(
        identity_components(spark, recs, f"{work}/labels"), f"{work}/components"
    ).select("vid", "identity")
    msgs = M.with_face_vids(M.ok_messages(recs, POSITION)).where(F.col("capture_seconds").isNotNull())
    compact = M.distinct_positions(msgs, ["camera_id", "mmdd", "face_vids"])
    faces = compact.select(
        *POSITION, "camera_id", "mmdd", F.posexplode("face_vids").alias("face_index", "vids")
    ).where(F.size("vids") > 0)
    face_vids = faces.select(
        *POSITION, "face_index", "camera_id", "mmdd", F.explode(F.array_distinct("vids")).alias("vid")
    )
    tagged = face_vids.join(ident, "vid")
    per_face = tagged.select(*POSITION, "face_index", "camera_id", "mmdd", "identity").distinct()
    return per_face.groupBy("identity", "camera_id", "mmdd").agg(F.count(F.lit(1)).alias("faces"))


def _pin(df: DataFrame, keep: list[str], expr: Column, name: str) -> DataFrame:
    """Compute ``expr`` once per row as column ``name``.

    explode(array(x)) is a generator, so later lambdas that read ``name`` see
    a plain column instead of re-evaluating ``expr`` for every element.
    """
    return df.select(*keep, F.explode(F.array(expr)).alias(name))


def companion_pairs(spark: SparkSession, folder: str, min_records: int = 2) -> DataFrame:
    """Vids captured on different faces of the same frame in at least ``min_records`` records.

    Per record, a vid listed on exactly one face gets that face's index as
    its signature, a vid on several faces gets -1. Two vids are linked by the
    record unless both sit on the same single face, so the pairs come from one
    pass over the record's sorted vids, without comparing faces pairwise.

    Records with fewer than two faces that list vids link nothing and leave before the first
    exchange. The pairs, by far the most rows, cross one exchange only: a pair's cameras are kept as a set.
    """
    recs = T.capture_records(spark, folder)
    msgs = M.with_face_vids(M.ok_messages(recs, POSITION))
    listing = F.filter(F.col("face_vids"), lambda f: f.isNotNull() & (F.size(f) > 0))
    msgs = _pin(msgs, [*POSITION, "camera_id"], F.col("face_vids"), "face_vids").where(F.size(listing) > 1)
    compact = M.distinct_positions(msgs, ["camera_id", "face_vids"])
    keep = [*POSITION, "camera_id"]
    occ = F.array_distinct(
        F.flatten(
            F.transform(
                F.col("face_vids"),
                lambda f, i: F.transform(
                    F.coalesce(f, F.array().cast("array<string>")),
                    lambda v: F.struct(v.alias("vid"), i.alias("face")),
                ),
            )
        )
    )
    df = _pin(compact, keep, occ, "occ").where(F.size("occ") > 1)
    df = _pin(df, keep + ["occ"], F.array_sort(F.array_distinct(F.transform("occ", lambda o: o["vid"]))), "ids")

    def signature(v: Column) -> Column:
        mine = F.filter(F.col("occ"), lambda o: o["vid"] == v)
        single = F.when(F.size(mine) == 1, mine[0]["face"]).otherwise(F.lit(-1))
        return F.struct(v.alias("vid"), single.alias("sig"))

    df = _pin(df, keep, F.transform("ids", signature), "sigs")
    sigs = F.col("sigs")
    pairs = F.flatten(
        F.transform(
            sigs,
            lambda a, i: F.transform(
                F.filter(
                    F.slice(sigs, i + 2, F.greatest(F.size(sigs) - i - 1, F.lit(0))),
                    lambda c: ~((a["sig"] >= 0) & (a["sig"] == c["sig"])),
                ),
                lambda c: F.struct(a["vid"].alias("vid_a"), c["vid"].alias("vid_b")),
            ),
        )
    )
    exploded = df.select("camera_id", F.explode(pairs).alias("_p"))
    agg = exploded.groupBy(F.col("_p.vid_a").alias("vid_a"), F.col("_p.vid_b").alias("vid_b")).agg(
        F.count(F.lit(1)).alias("records"), F.size(F.collect_set("camera_id")).cast("bigint").alias("cameras")
    )
    return agg.where(F.col("records") >= min_records)
