"""Consecutive pairs in a global order, without putting any key in one task.

Rows are range-partitioned and sorted by (key, order...). Range partitioning
splits by the whole sort key, so a key that holds a large share of the rows
is spread over several tasks. Each task walks its sorted rows in Arrow
batches and pairs every row with the row before it when both share the key;
it also reports its first and last row. The pair that crosses from one task
to the next is rebuilt from those reports (two rows per task), ordered by
task number.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline import workspace


def consecutive_pairs(
    df: DataFrame, key: str | Sequence[str], order: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Every pair of consecutive rows with the same key in the order (key..., *order).

    ``key`` is one column or several. Output columns: the key columns, then
    ``prev_<c>`` and ``<c>`` for each ``c`` in ``order``. Rows that tie on
    (key, *order) are kept and paired like any other rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [key] if isinstance(key, str) else list(key)
    sort_cols = [*keys, *order]
    fields = {f.name: f.dataType for f in df.schema.fields}
    ranged = (
        df.select(*sort_cols)
        .repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
    )
    out_fields = [
        T.StructField("_kind", T.StringType()),
        T.StructField("_part", T.IntegerType()),
        *[T.StructField(k, fields[k]) for k in keys],
        *[T.StructField(f"prev_{c}", fields[c]) for c in order],
        *[T.StructField(c, fields[c]) for c in order],
    ]
    schema = T.StructType(out_fields)
    names = [f.name for f in out_fields]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        part = None
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            part = int(pdf["_part"].iloc[0])
            if last is None:
                first = pd.DataFrame({"_kind": ["first"], "_part": [part], **{k: [pdf[k].iloc[0]] for k in keys}})
                for c in order:
                    first[f"prev_{c}"] = None
                    first[c] = [pdf[c].iloc[0]]
                yield first[names]
                prev = pdf.iloc[:0]
            else:
                prev = last
            before = pd.concat([prev, pdf.iloc[:-1]], ignore_index=True)
            rows = pdf.iloc[len(pdf) - len(before):].reset_index(drop=True)
            same = np.ones(len(rows), dtype=bool)
            for k in keys:
                same &= before[k].to_numpy() == rows[k].to_numpy()
            if same.any():
                pairs = pd.DataFrame({"_kind": "pair", "_part": part, **{k: rows[k][same].to_numpy() for k in keys}})
                for c in order:
                    pairs[f"prev_{c}"] = before[c][same].to_numpy()
                    pairs[c] = rows[c][same].to_numpy()
                yield pairs[names]
            last = pdf.iloc[-1:]
        if last is not None:
            end = pd.DataFrame({"_kind": ["last"], "_part": [part], **{k: [last[k].iloc[0]] for k in keys}})
            for c in order:
                end[f"prev_{c}"] = [last[c].iloc[0]]
                end[c] = None
            yield end[names]

    # Written once: both the in-task pairs and the task edges read it, so the
    # sort and the scan run a single time.
    scanned = workspace.materialize(
        ranged.mapInPandas(scan, schema), workspace.new_run_dir(spark, "consecutive_pairs")
    )
    inner = scanned.where(F.col("_kind") == "pair")
    # At most two rows per task: the last row of a task meets the first row
    # of the next non-empty task.
    edges = scanned.where(F.col("_kind") != "pair").withColumn(
        "_rank", F.when(F.col("_kind") == "first", 0).otherwise(1)
    )
    w = Window.orderBy("_part", "_rank")
    stitched = edges.select(
        "_kind", *keys,
        *[F.lag(k).over(w).alias(f"_prev_key_{k}") for k in keys],
        F.lag("_kind").over(w).alias("_prev_kind"),
        *[F.lag(f"prev_{c}").over(w).alias(f"prev_{c}") for c in order],
        *order,
    )
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & (F.col(f"_prev_key_{k}") == F.col(k))
    stitched = stitched.where((F.col("_kind") == "first") & (F.col("_prev_kind") == "last") & same_key)
    cols = [*keys, *[f"prev_{c}" for c in order], *order]
    return inner.select(*cols).unionByName(stitched.select(*cols))
