"""Languages of documents that may mix several.

Each language is a distribution over hashed character n-grams, learned from labelled
texts. A document's n-grams are taken as a mixture of these distributions.
Expectation-maximisation estimates the proportions, and languages enter the mixture
one at a time, as long as each raises the log likelihood by more than a penalty
that grows with the logarithm of the document's length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM = 4
BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
PENALTY = 3.0
MAX_STEPS = 30
UNKNOWN = "und"

# ASCII letters in lower case, every other ASCII character as a space; bytes of other characters stay.
_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)


def gram_counts(text: bytes) -> np.ndarray:
    """How often each bucket's n-grams occur; n-grams of spaces alone are left out."""
    data = np.frombuffer(b" " + text.translate(_LETTERS) + b"   ", np.uint8).astype(np.uint32)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    grams = grams[grams != 0x20202020]
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            totals[lang] = totals.get(lang, 0) + gram_counts(text.as_py())
    for lang, counts in totals.items():
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int32()), pa.array(counts[found], pa.int64())],
            names=["lang", "bucket", "n"],
        )


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and their n-gram probabilities (buckets by languages) from ``text`` (binary) and ``lang``.

    Counts every labelled text. What reaches the driver is one number for each
    bucket and language, whatever the number of texts.
    """
    counts = (
        labelled.where("text IS NOT NULL AND lang IS NOT NULL")
        .select("lang", "text")
        .mapInArrow(_count_batches, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    names = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(names)), 0.5)
    for i, name in enumerate(names):
        own = counts[counts["lang"] == name]
        table[own["bucket"], i] += own["n"]
    return names, table / table.sum(axis=0)


def _mixture(counts: np.ndarray, likely: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions by expectation-maximisation, and the log likelihood they reach."""
    share, total, last = start, counts.sum(), -np.inf
    for _ in range(MAX_STEPS):
        joint = likely * share
        mixed = joint.sum(axis=1)
        reached = float(counts @ np.log(mixed))
        if reached - last < 1e-3:
            break
        share, last = (counts / mixed) @ joint / total, reached
    return share, reached


def infer(text: bytes, table: np.ndarray) -> np.ndarray:
    """The proportion of each language in ``text``; they sum to 1."""
    counts = gram_counts(text)
    found = np.flatnonzero(counts)
    counts, likely = counts[found].astype(float), table[found]
    out = np.zeros(table.shape[1])
    single = counts @ np.log(likely)
    chosen, share, reached = [int(single.argmax())], np.ones(1), float(single.max())
    penalty = PENALTY * np.log(counts.sum() + 1)
    while len(chosen) < len(out):
        mixed = likely[:, chosen] @ share
        # How fast the likelihood rises as each further language enters.
        slope = (counts / mixed) @ likely
        slope[chosen] = -np.inf
        best = int(slope.argmax())
        if slope[best] <= counts.sum():
            break
        tried, now = _mixture(counts, likely[:, [*chosen, best]], np.append(share * 0.8, 0.2))
        if now - reached <= penalty:
            break
        chosen, share, reached = [*chosen, best], tried, now
    out[chosen] = share
    return out


def _infer_batches(names: list[str], table: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score, mixes = [], [], []
            for letters, text in zip(batch.column("_letters").to_pylist(), batch.column("_text")):
                share = infer(text.as_py(), table) if letters and names else np.zeros(0)
                order = np.argsort(-share, kind="stable")[: np.count_nonzero(share)]
                best.append(names[order[0]] if len(order) else UNKNOWN)
                score.append(min(1.0, float(share[order[0]])) if len(order) else 0.0)
                mixes.append([{"lang": names[i], "share": float(share[i])} for i in order])
            kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), pa.array(best, pa.string()), pa.array(score, pa.float64()), pa.array(mixes, kind)],
                names=["_row", "lang_pred", "score", "languages"],
            )

    return run


def _with_languages(docs: DataFrame, labelled: DataFrame, keep: list[str], text_col: str) -> DataFrame:
    """``_row`` with the ``keep`` columns, beside ``lang_pred``, ``score`` and ``languages``."""
    names, table = learn_languages(labelled)
    text = F.col(text_col)
    rows = docs.select(
        F.struct(*keep).alias("_row"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("_letters"), text.cast("binary").alias("_text")
    )
    row_type = rows.schema["_row"].dataType.simpleString()
    return rows.mapInArrow(
        _infer_batches(names, table),
        f"_row {row_type}, lang_pred string, score double, languages array<struct<lang:string,share:double>>",
    )


def identify_languages(docs: DataFrame, labelled: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` with ``lang_pred``, ``score`` and ``languages``.

    Columns of ``docs`` that have one of these three names are replaced. ``labelled(text binary, lang)`` are the texts to learn from. ``languages`` lists the
    languages found with their shares, largest first; ``lang_pred`` is the first and ``score``
    its share. A null text, or one without any letter, is ``und`` with score 0, and so is
    every text if there is nothing to learn from. Repeated rows are judged alike.
    """
    found = _with_languages(docs, labelled, keep, text_col)
    new = found.columns[1:]
    return found.select(*[F.col(f"_row.`{c}`").alias(c) for c in keep if c not in new], *new)


def keep_languages(
    docs: DataFrame, labelled: DataFrame, wanted: list[str] | None = None, least_share: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` of which one of the ``wanted`` languages makes up ``least_share`` or more.

    Without ``wanted``, any language of ``labelled`` will do, but a text that is a jumble of several, none with
    that share, goes. So do null texts and those without a letter. The columns stay as they are, whatever
    their names. An empty table gives an empty result.
    """
    found = _with_languages(docs, labelled, docs.columns, text_col)
    good = F.exists("languages", lambda x: (x["share"] >= least_share) & (x["lang"].isin(wanted) if wanted is not None else F.lit(True)))
    return found.where(good).select(*[F.col(f"_row.`{c}`").alias(c) for c in docs.columns])


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document's id, hashed as text, falls into the fold that is not learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from three quarters of those that are labelled."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = held_out(F.col("doc_id"), 4, 2)
    labelled = docs.where(~out).select("lang", F.col("text").cast("binary").alias("text"))
    found = identify_languages(docs.select("doc_id", "text"), labelled, ["doc_id"])
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score", "languages")
