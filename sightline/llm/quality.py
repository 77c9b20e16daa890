"""Quality and toxicity of documents, learned from weak labels.

Several simple rules vote on each document, or abstain; so do earlier annotations, where there
are any. Expectation-maximisation estimates from their agreement how accurate each labeller
is, and gives every pattern of votes the probability that the document is bad. These
probabilities then train a linear scorer on hashed words, word beginnings and measures,
which also judges documents that no rule knows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sightline import workspace
from sightline.llm.language import held_out

FEATURE_BITS = 16
HASHED = 1 << FEATURE_BITS
# The scorer is fitted on this many documents; votes are counted over all.
TRAINING_ROWS = 20_000
EPOCHS = 8
RATE = 0.3
GOOD, BAD, ABSTAIN = 0, 1, -1

# Insults, in overlapping lists: stupidity, worthlessness, disgust.
INSULTS = (
    b"idiot idiots moron morons stupid dumb imbecile fool clown loser losers".split(),
    b"worthless pathetic useless loser trash garbage scum filth vermin clown".split(),
    b"disgusting revolting scum trash pathetic disgrace stupid idiot moron".split(),
)
# Measures are in tenths, 0 to 10; each of them and each list of insults has a range of its own.
LEVELS = 11
_LISTS = tuple(frozenset(words) for words in INSULTS)
_EDGES = b".,;:!?\"'()[]"


_MARKS = frozenset(b"| - * # = + / \\ > < ~ _ . , : ;".split())
_SMALL, _CAPITAL = bytes(range(97, 123)), bytes(range(65, 91))
_USUAL = _SMALL + _CAPITAL + bytes(range(128, 256)) + b" \t\n\r"


def measures(text: bytes, own: list[bytes]) -> dict[str, float]:
    """Shares that tell junk from prose: tables, symbols, shouting, stutter and loops."""
    n, size, runs = max(len(own), 1), max(len(text), 1), len(own) - 2
    small, capital = (len(text) - len(text.translate(None, letters)) for letters in (_SMALL, _CAPITAL))
    return {
        "odd words": sum(w in _MARKS or w[-1] < 48 and w[-2:-1] == w[-1:] for w in own) / n,
        "odd characters": len(text.translate(None, _USUAL)) / size,
        "capitals": capital / max(small + capital, 1),
        "repetition": 1 - len(set(zip(own, own[1:], own[2:]))) / runs if runs > 0 else 0.0,
        "compression": max(0.0, 1 - len(compress(text, 1)) / size),
    }


# A rule votes good up to the first bound, bad from the second, and abstains between. The rules
# overlap: each kind of junk is seen by two of them at least.
QUALITY_RULES = {
    "odd words": (0.05, 0.2),
    "odd characters": (0.05, 0.12),
    "capitals": (0.2, 0.5),
    "repetition": (0.1, 0.3),
    "compression": (0.65, 0.75),
}


def vocabulary_of(text: bytes) -> set[bytes]:
    return {w.strip(_EDGES) for w in set(text.lower().split())}


def insult_votes(vocabulary: set[bytes]) -> list[int]:
    return [BAD if vocabulary & words else GOOD for words in _LISTS]


def votes_on(text: bytes) -> tuple[list[int], list[int]]:
    """The rules' votes on quality and on toxicity."""
    own = text.split()
    shares = measures(text, own)
    quality = [BAD if shares[k] >= high else GOOD if shares[k] <= low else ABSTAIN for k, (low, high) in QUALITY_RULES.items()]
    return quality if own else [BAD] * len(quality), insult_votes(vocabulary_of(text))


def features_of(text: bytes) -> np.ndarray:
    """Hashed words and word beginnings that occur in a text, then one feature for each measure and insult list."""
    vocabulary = vocabulary_of(text)
    tokens = [*vocabulary, *{b"\0" + w[:n] for w in vocabulary for n in (5, 7) if len(w) > n}]
    buckets = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens)) >> np.uint64(64 - FEATURE_BITS)
    levels = [int(v * 10) for v in measures(text, text.split()).values()] + insult_votes(vocabulary)
    marks = [HASHED + LEVELS * i + level for i, level in enumerate(levels)]
    return np.append(np.unique(buckets), np.array(marks, np.uint64)).astype(np.int32)


def feature_values(rows: np.ndarray) -> np.ndarray:
    """Words weigh less the more there are, so that a long text does not drown its marks."""
    hashed = rows < HASHED
    return np.where(hashed, 1 / np.sqrt(max(hashed.sum(), 1)), 1.0)


def _vote_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [votes_on(text.as_py() or b"") for text in batch.column("text")]
        columns = list(zip(*rows)) or [[], []]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(c, pa.list_(pa.int8())) for c in columns)], names=["id", "quality", "toxicity"]
        )


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [features_of(text.as_py() or b"") for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.int32()))], names=["id", "features"])


def _bad(weights: np.ndarray, rows: np.ndarray, values: np.ndarray) -> float:
    return float(1 / (1 + np.exp(-np.clip(weights[rows] @ values + weights[-1], -50, 50))))


def _score_batches(quality: np.ndarray, toxicity: np.ndarray) -> Callable:

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, toxic = [], []
            for text in batch.column("text"):
                text = text.as_py() or b""
                rows = features_of(text)
                values = feature_values(rows)
                good.append(1 - _bad(quality, rows, values) if text.split() else 0.0)
                toxic.append(_bad(toxicity, rows, values) if text.split() else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(good, pa.float64()), pa.array(toxic, pa.float64())], names=["id", "quality", "toxicity"]
            )

    return run


def bad_probability(votes: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """The probability that each pattern of votes is of a bad document.

    ``votes`` has a row for each pattern and a column for each rule, ``counts`` says how
    often each pattern occurs. A rule knows some kinds of bad documents and votes good on
    the others, so the start takes a single bad vote seriously.
    """
    cast = votes != ABSTAIN
    bad = np.where((votes == BAD).any(axis=1), 0.9, 0.1)
    for _ in range(steps):
        logs = []
        for share in (1 - bad, bad):
            weight = counts * share
            # How often the rule votes bad on documents of this kind.
            rate = ((weight[:, None] * (votes == BAD)).sum(axis=0) + 0.5) / ((weight[:, None] * cast).sum(axis=0) + 1)
            chosen = np.where(votes == BAD, np.log(rate), np.log(1 - rate))
            logs.append(np.log(weight.sum() + 1) + np.where(cast, chosen, 0).sum(axis=1))
        now = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
        if np.abs(now - bad).max() < 1e-6:
            break
        bad = now
    return bad


def fit_scorer(features: np.ndarray, ends: np.ndarray, target: np.ndarray, seed: int = 1) -> np.ndarray:
    """Weights of a logistic scorer; the last one is the constant.

    ``features`` has those of all examples in one array, and those of example i end before ``ends[i + 1]``.
    """
    size = HASHED + LEVELS * (len(QUALITY_RULES) + len(INSULTS)) + 1
    weights, squares = np.zeros(size), np.full(size, 1e-3)
    rng = np.random.default_rng(seed)
    weight = np.concatenate([feature_values(features[a:b]) for a, b in zip(ends, ends[1:])] or [np.zeros(0)]).astype(np.float32)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(target)):
            rows, values = features[ends[i] : ends[i + 1]], weight[ends[i] : ends[i + 1]]
            gap = _bad(weights, rows, values) - target[i]
            for at, gradient in ((rows, gap * values), (-1, gap)):
                squares[at] += gradient * gradient
                weights[at] -= RATE * gradient / np.sqrt(squares[at])
    return weights


def score_quality(docs: DataFrame, annotated: DataFrame, work_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, quality, toxicity, keep`` for every row of ``docs``.

    ``annotated(id, quality, toxic)`` has earlier judgements, 1 or 0 or null, of some documents;
    it may be empty. Both scores lie between 0 and 1; a document is kept if its quality is at least
    0.5 and its toxicity below. Null texts and texts without words have quality and toxicity 0.
    Repeated rows are judged alike. An empty table gives an empty result. Other columns are ignored.

    Votes are counted over all documents. The scorer is fitted on at most TRAINING_ROWS
    of them: annotated ones, or any if none is.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    verdict = lambda column, bad: F.array(F.when(column.isNull(), ABSTAIN).when(column == bad, BAD).otherwise(GOOD).cast("byte"))
    known = annotated.groupBy("id").agg(F.min("quality").alias("was_good"), F.max("toxic").alias("was_toxic"))
    judged = texts.mapInArrow(_vote_batches, f"id {kind}, quality array<byte>, toxicity array<byte>").join(known, "id", "left")
    votes = workspace.materialize(
        judged.select(
            "id",
            F.concat("quality", verdict(F.col("was_good"), 0)).alias("quality"),
            F.concat("toxicity", verdict(F.col("was_toxic"), 1)).alias("toxicity"),
            (F.col("was_good").isNotNull() | F.col("was_toxic").isNotNull()).alias("annotated"),
        ),
        f"{work_dir}/votes",
    )
    # That no rule objects says little where rules are blind, so annotated documents teach alone if there are any.
    candidates = votes.where("id IS NOT NULL")
    if candidates.where("annotated").limit(1).count():
        candidates = candidates.where("annotated")
    sample = candidates.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS)
    chosen = workspace.materialize(sample, f"{work_dir}/sample")
    # At most TRAINING_ROWS ids.
    found = texts.join(F.broadcast(chosen), "id").select("id", "text").mapInArrow(_feature_batches, f"id {kind}, features array<int>")
    # As Arrow, whose flat arrays take a tenth of the memory of Python's numbers. Sorted here, since a sort in Spark
    # would read the texts twice.
    examples = chosen.join(found, "id").toArrow().sort_by("id")
    lists = pa.concat_arrays(examples["features"].chunks or [pa.array([], pa.list_(pa.int32()))])
    features, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
    weights = {}
    for name in ("quality", "toxicity"):
        patterns = {tuple(votes_cast): count for votes_cast, count in votes.groupBy(name).count().collect()}
        bad = bad_probability(np.array(list(patterns), int), np.array(list(patterns.values()), float)) if patterns else []
        chance = dict(zip(patterns, bad))
        weights[name] = fit_scorer(features, ends, np.array([chance[tuple(v)] for v in examples[name].to_pylist()]))
    scored = texts.mapInArrow(_score_batches(weights["quality"], weights["toxicity"]), f"id {kind}, quality double, toxicity double")
    return scored.withColumn("keep", (F.col("quality") >= 0.5) & (F.col("toxicity") < 0.5))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality, toxicity and whether to keep it, for every document; a quarter of the annotations is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id"), 4, 2))
    scores = score_quality(docs, labels.withColumnRenamed("doc_id", "id"), workspace.new_run_dir(spark, "quality"))
    return scores.select(F.col("id").alias("doc_id"), held_out(F.col("id"), 4, 2).alias("held_out"), "quality", "toxicity", "keep")
