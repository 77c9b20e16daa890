"""Phrases whose words occur together more often than their parts suggest.

Frequent phrases are found by *dynamic itemset counting*. The corpus is written into
shards of word hashes, which are scanned in a cycle. Single words count from the first scan on. A longer
phrase starts to count as soon as both phrases that it has without its last and without its first
word have reached the threshold, in the middle of a cycle if need be, and it is
complete after one full cycle of its own. Phrases of different lengths are therefore counted in the
same scan, and scans end when nothing has reached the threshold for a whole cycle.

Tasks know which phrases have reached the threshold, and in which scan, from a table
of fixed size that is addressed by hash. Phrases that share a place there can only
make a task count too much. A last scan over the texts therefore counts all phrases that the table
names once more, by their words, so results are exact. What a task holds in memory does
not grow with the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline import workspace
from sightline.llm import words

LONGEST = 4
SHARDS = 2
SLOT_BITS = 23
# Counts travel by so many bits of a hash. Phrases that share them can only reach the threshold too early.
KEY_BITS = 40
# The last scan needs one bit for each place, so its table can have more of them.
NAMED_BITS = 26
STORED_BYTES = 64 << 10
ROW_GROUP_BYTES = 8 << 20
CHUNK_BYTES = 2 << 20
SCAN_WORDS = 1 << 19
BREAKS = re.compile(rb"[.,;:!?\x0A-\x0D]+")
_U = np.uint64


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> _U(64 - SLOT_BITS)).astype(np.int64)


def _longer(hashes: np.ndarray, single: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the phrases of ``length`` words, from those with one word less."""
    return words.mix(hashes[:-1] * _U(0x9E3779B97F4A7C15) + single[length - 1 :])


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[str, list[bytes]]]:
    """Pieces of text between breaks, gathered by language up to ``size`` bytes."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            for piece in BREAKS.split(text.as_buffer().to_pybytes().lower()):
                held.setdefault(lang, []).append(piece)
                sizes[lang] = sizes.get(lang, 0) + len(piece)
                if sizes[lang] >= size:
                    yield lang, held.pop(lang)
                    sizes[lang] = 0
            if sum(sizes.values()) >= 4 * size:
                yield from held.items()
                held, sizes = {}, {}
    yield from held.items()


def _word_hashes(lang: str, pieces: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """All words, with an empty one after each piece, and their hashes in this language; 0 for an empty one."""
    tokens = list(chain.from_iterable([*piece.split(), b""] for piece in pieces))
    hashes = words.mix(words.hashes(tokens) ^ words.hashes([lang.encode()])[0]) | _U(1)
    hashes[np.fromiter(map(len, tokens), np.int64, len(tokens)) == 0] = 0
    return tokens, hashes


def _stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, pieces in _chunks(batches, STORED_BYTES):
        yield pa.record_batch({"hashes": pa.array([_word_hashes(lang, pieces)[1].tobytes()], pa.binary())})


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Stored rows put together up to SCAN_WORDS words; each ends with a break, so no phrase lies across two."""
    held, size = [], 0
    for batch in batches:
        for row in batch.column("hashes"):
            if size and size + len(row.as_buffer()) // 8 > SCAN_WORDS:
                yield np.concatenate(held)
                held, size = [], 0
            held.append(np.frombuffer(row.as_buffer(), _U))
            size += len(held[-1])
    if held:
        yield np.concatenate(held)


def _count_due(single: np.ndarray, starts: int, reached: np.ndarray, scan: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that are due in this scan and begin at one of the first ``starts`` places.

    The last two bits of a key are the length of the phrase less one.
    """
    earlier = np.uint32((1 << scan) - 1)
    within_cycle = np.uint32(earlier & ~np.uint32((1 << max(0, scan - shards)) - 1))
    hashes, whole = single, single != 0
    due = whole if scan < shards else np.zeros(len(single), bool)
    for length in range(1, LONGEST + 1):
        if length > 1:
            # Phrases start at each place; the one without its first word starts one place later.
            seen = np.where(whole, reached[_slots(hashes)], np.uint32(0))
            recent, known = (seen & within_cycle) != 0, (seen & earlier) != 0
            due = (recent[:-1] & known[1:]) | (known[:-1] & recent[1:])
            hashes, whole = _longer(hashes, single, length), known[:-1] & known[1:]
        found = hashes[:starts][due[:starts]]
        if len(found):
            keys, count = np.unique(((found >> _U(64 - KEY_BITS)) & ~_U(3)) | _U(length - 1), return_counts=True)
            yield pa.record_batch({"key": pa.array(keys.view(np.int64)), "count": pa.array(count.astype(np.int64))})
        if len(hashes) < 2 or not whole.any():
            return


def _is_named(named: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bits that ``_named`` returned hold each phrase."""
    place = hashes >> _U(64 - NAMED_BITS)
    return (named[(place >> _U(3)).astype(np.int64)] >> (place & _U(7)).astype(np.uint8)) & 1 != 0


def _count_named(lang: str, pieces: list[bytes], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of all phrases that the table names, and the number of words as a phrase of length 0."""
    tokens, single = _word_hashes(lang, pieces)
    hashes, named = single, single != 0

    def rows(length: int, phrases: list[bytes], count: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({
            "lang": pa.array([lang] * len(phrases), pa.string()),
            "length": pa.array(np.full(len(phrases), length, np.int32)),
            "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
            "count": pa.array(count.astype(np.int64)),
        })

    yield rows(0, [b""], np.array([named.sum()]))
    for length in range(1, LONGEST + 1):
        if length > 1:
            if len(hashes) < 2:
                return
            hashes, named = _longer(hashes, single, length), named[:-1] & named[1:]
        named = named & _is_named(table, hashes)
        places = np.flatnonzero(named)
        if not len(places):
            return
        _, at, count = np.unique(hashes[places], return_index=True, return_counts=True)
        yield rows(length, [b" ".join(tokens[i : i + length]) for i in places[at].tolist()], count)


def _bitmaps(keys: DataFrame, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of all keys in a table of 2 to the power of ``size`` bits: its parts that hold any, as first byte and bytes."""
    place = F.shiftrightunsigned("key", KEY_BITS - size) + 1
    bitmaps = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    for row in bitmaps.toLocalIterator():
        part = np.frombuffer(bytes(row["bits"]), np.uint8)[: 1 << (size - 3)]
        yield (row["bucket"] - 1) * len(part), part


def _mark(reached: np.ndarray, new: DataFrame, scan: int) -> None:
    """Set the bit of this scan at the place of every new phrase."""
    for first, part in _bitmaps(new, SLOT_BITS):
        bits = np.unpackbits(part, bitorder="little")
        reached[8 * first : 8 * first + len(bits)] |= bits.astype(np.uint32) << np.uint32(scan)


def _named(keys: DataFrame) -> np.ndarray:
    """One bit for each place of the table that the last scan uses."""
    named = np.zeros(1 << (NAMED_BITS - 3), np.uint8)
    for first, part in _bitmaps(keys, NAMED_BITS):
        named[first : first + len(part)] = part
    return named


def _with_earlier(found: DataFrame, earlier: DataFrame | None, threshold: int, shards: int) -> DataFrame:
    """Counts by key of this scan (``c0``) and of those before it in the cycle (``c1`` and on).

    ``earlier`` is the same table of the scan before. Only keys that are still below the threshold
    are taken from it, so each count is exchanged once a scan and no longer than it matters.
    """
    ages = [f"c{age}" for age in range(shards)]
    rows = found.select("key", F.col("count").alias("c0"), *[F.lit(0).cast("long").alias(c) for c in ages[1:]])
    if earlier is not None and shards > 1:
        open_keys = earlier.where((_total(shards) < threshold) & (F.greatest(F.lit(0), *ages[:-1]) > 0))
        rows = rows.union(open_keys.select("key", F.lit(0).cast("long"), *ages[:-1]))
    return rows.groupBy("key").agg(*[F.sum(c).alias(c) for c in ages])


def _total(shards: int) -> Column:
    return reduce(Column.__add__, [F.col(f"c{age}") for age in range(shards)])


def _find_reached(corpus: DataFrame, threshold: int, shards: int, run: str) -> np.ndarray:
    """Scan the shards in a cycle until no phrase is incomplete; returns the bits of all that reached the threshold."""
    context = corpus.sparkSession.sparkContext
    reached = np.zeros(1 << SLOT_BITS, np.uint32)
    counts: DataFrame | None = None
    new: list[DataFrame] = []
    scan, last_reached = 0, 0
    # A phrase that reached the threshold in scan s can start longer ones, which count until scan s + shards.
    while scan < shards or scan <= last_reached + shards:
        known = context.broadcast(reached)

        def count(batches: Iterator[pa.RecordBatch], scan: int = scan, known=known) -> Iterator[pa.RecordBatch]:
            for single in _scanned(batches):
                for start in range(0, len(single), SCAN_WORDS):
                    part = single[start : start + SCAN_WORDS + LONGEST - 1]
                    yield from _count_due(part, SCAN_WORDS, known.value, scan, shards)

        found = corpus.where(F.col("shard") == scan % shards).select("hashes").mapInArrow(count, "key long, count long")
        counts = workspace.materialize(_with_earlier(found, counts, threshold, shards), f"{run}/counts-{scan}", "zstd")
        known.destroy()
        frequent = counts.where(_total(shards) >= threshold).select("key")
        if new:
            frequent = frequent.join(reduce(DataFrame.union, new), "key", "left_anti")
        new.append(workspace.materialize(frequent, f"{run}/reached-{scan}"))
        if not new[-1].where(F.col("key").bitwiseAND(F.lit(3)) < LONGEST - 1).isEmpty():
            last_reached = scan
        _mark(reached, new[-1], scan)
        scan += 1
    return _named(reduce(DataFrame.union, new))


def frequent_phrases(
    docs: DataFrame, threshold: int = 30, shards: int = SHARDS, text_col: str = "text", lang_col: str = "lang",
) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to LONGEST words with at least ``threshold`` occurrences, and the word total per language.

    Returns ``(lang, length, phrase, count)`` and ``(lang, n)``. A to Z are lower-cased. Phrases do not
    cross ``. , ; : ! ?`` or line ends. Every occurrence counts, overlaps
    included. A null language is ``und``; null and empty texts have no words. Repeated rows
    count each time. An empty table gives two empty tables. ``shards`` may be up to 8.
    """
    run = workspace.new_run_dir(docs.sparkSession, "collocations")
    rows = docs.select(
        F.coalesce(lang_col, F.lit("und")).alias("lang"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    ).where(F.col("text") != "")
    shard = F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int")
    # Row groups are read whole, so small ones keep the memory of a task small.
    stored = rows.mapInArrow(_stored, "hashes binary").withColumn("shard", shard)
    options = {"parquet.block.size": ROW_GROUP_BYTES, "compression": "zstd"}
    stored.write.mode("errorifexists").options(**options).parquet(f"{run}/shards")
    corpus = docs.sparkSession.read.schema("hashes binary, shard int").parquet(f"{run}/shards")
    known = docs.sparkSession.sparkContext.broadcast(_find_reached(corpus, threshold, shards, run))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, pieces in _chunks(batches, CHUNK_BYTES):
            yield from _count_named(lang, pieces, known.value)

    counted = rows.mapInArrow(count, "lang string, length int, phrase string, count long")
    counted = counted.groupBy("lang", "length", "phrase").agg(F.sum("count").alias("count"))
    counted = workspace.materialize(counted.where((F.col("length") == 0) | (F.col("count") >= threshold)), f"{run}/frequent")
    totals = counted.where((F.col("length") == 0) & (F.col("count") > 0))
    return counted.where(F.col("length") > 0), totals.select("lang", F.col("count").alias("n"))


def _part(first: int | str, length: str) -> str:
    return f"array_join(slice(words, {first}, {length}), ' ')"


def scored_phrases(frequent: DataFrame, covered_percent: int = 80) -> DataFrame:
    """Score phrases of two or more words by their weakest cut; leave out parts of longer phrases.

    A cut splits a phrase into a first part and a rest with l and r occurrences. The score of a phrase
    with a occurrences is ``floor(2000000 a / (l + r))`` at the cut where this is lowest, the earliest one on ties. A
    phrase is left out if a longer one contains it and has ``covered_percent`` of its occurrences.
    """
    phrases = frequent.where(F.col("length") > 1).withColumn("words", F.split("phrase", " "))
    parts = frequent.select("lang", F.col("phrase").alias("part"), F.col("count").alias("f"))
    cuts = phrases.select(
        "lang", "phrase", "words", "length", F.col("count").alias("a"), F.explode(F.expr("sequence(1, length - 1)")).alias("k")
    ).select(
        "lang", "phrase", "a", "k",
        F.expr(_part(1, "k")).alias("first"), F.expr(_part("k + 1", "length - k")).alias("rest"),
    )
    cuts = cuts.join(parts.select("lang", F.col("part").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("part").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    score = F.expr("(cast(a AS decimal(20, 0)) * 2000000BD) div cast(l + r AS decimal(20, 0))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = phrases.where(F.col("length") > 2).select(
        "lang", "count", F.explode(F.expr(
            "flatten(transform(sequence(2, length - 1), n -> transform(sequence(1, length - n + 1),"
            " i -> array_join(slice(words, i, n), ' '))))"
        )).alias("phrase"),
    ).groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    covered = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * covered_percent
    return scored.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False))).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score"
    )


def top_phrases(scored: DataFrame, first: int = 2000, groups: int = 32) -> DataFrame:
    """The ``first`` best phrases of each language with their rank, from 1.

    Ranked within ``groups`` parts of a language first, so that no task orders a whole language.
    """
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(groups))).orderBy(*best)
    whole = Window.partitionBy("lang").orderBy(*best)
    some = scored.withColumn("_place", F.row_number().over(part)).where(F.col("_place") <= first)
    return some.withColumn("rank", F.row_number().over(whole).cast("long")).where(F.col("rank") <= first).drop("_place")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of ``documents``."""
    frequent, totals = frequent_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
    return top_phrases(scored_phrases(frequent)).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
