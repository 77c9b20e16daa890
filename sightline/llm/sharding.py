"""Shuffle documents reproducibly and deal them into shards of equal length.

Every row gets a global number. A Feistel network permutes the numbers: it is
a keyed one-to-one map over a power of four, and a result beyond the number of
rows is sent through again until it falls inside (cycle walking), which leaves
a permutation of exactly the row numbers. Position p of the shuffled order is
slot ``p // shards`` of shard ``p % shards``, so anyone who knows the seed and
the row count can compute where a row lies, and shards differ by one row at most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import ordering
from sightline.llm.words import mix

ROUNDS = 6
_U = np.uint64


def permute(numbers: np.ndarray, total: int, seed: int) -> np.ndarray:
    """Where each of ``numbers`` (0 to total - 1) goes in the shuffled order."""
    half = _U(max(1, ((total - 1).bit_length() + 1) // 2))
    mask = (_U(1) << half) - _U(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=_U) + _U(seed) * _U(0x9E3779B97F4A7C15))
    out = numbers.astype(_U)
    walking = np.ones(len(out), bool)
    while walking.any():
        x = out[walking]
        left, right = x >> half, x & mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & mask)
        out[walking] = (left << half) | right
        walking = out >= _U(total)
    return out.astype(np.int64)


def shard_documents(docs: DataFrame, shards: int = 8, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``position``, ``shard`` and ``slot`` to every row of ``docs``.

    Rows are numbered by a hash of id and text. Repeated rows each get their own
    slot; which copy gets which is open, as they are equal. Null ids and null
    or empty texts are values like any other. An empty table stays empty.
    Input columns named like the three new ones are replaced.
    """
    total = docs.count()

    @F.pandas_udf("long")
    def shuffled(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), total, seed))

    rows = docs.drop("position", "shard", "slot").select(
        F.struct("*").alias("_row"),
        F.col(id_col).alias("_id"),
        F.xxhash64(text_col).alias("_text"),
    )
    numbered = ordering.with_running_total(rows, ["_id", "_text"], F.lit(1).cast("long"), "_number")
    return numbered.select("_row.*", shuffled("_number").alias("position")).select(
        "*",
        F.pmod("position", F.lit(shards)).cast("int").alias("shard"),
        F.expr(f"position div {int(shards)}").alias("slot"),
    )


def _size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, for 8 shards of equal row counts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        _size(F.col("text")).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_documents(docs, text_col="text_crc32").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
