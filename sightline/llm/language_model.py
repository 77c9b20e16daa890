"""A hashed maximum-entropy language model with a class-factored softmax.

The probability of a word is that of its class given the words before it, times that
of the word within its class:

    P(word | before) = P(class | before) * (count + 1) / (class tokens + class words + 1)

A class is a frequent word ending (its last two bytes); all other endings share one
class and the end of a text has its own. The class softmax has hashed features: the
last word, the last two words together, and the words two and three places back. The
1 in the denominator is left for words never seen, so the model spreads a probability
of 1 over all words and can be compared with smoothed word frequencies.

Training is distributed: in each round every task sums observed and expected feature
counts over its texts at fixed weights, and their difference is one gradient step.
Each text is used in one round. Counts of the most frequent words travel with the tasks;
all others are looked up with a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import workspace
from sightline.llm import words
from sightline.llm.language import held_out

ENDINGS = 30
CLASSES = ENDINGS + 2
OTHER, END = ENDINGS, ENDINGS + 1
FEATURES = 4
ROWS = 1 << 12
ROUNDS = 5
FREQUENT_WORDS = 1 << 18
BLOCK_TOKENS = 1 << 16
_CHUNK = 64
_END_WORD = np.uint64(1)
_U = np.uint64


@dataclass
class Model:
    classes: dict[bytes, int]
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The class scores of each token, not normalised.

        No round moves a weight by more than 1, so exponentials of the scores fit into single precision.
        """
        scores = self.bias + np.take(self.weights, features[0], axis=0)
        for rows in features[1:]:
            scores += np.take(self.weights, rows, axis=0)
        return scores


def _endings(own: list[bytes]) -> np.ndarray:
    """The last two bytes of each word as one number; a word of one byte has a space before it."""
    text = np.frombuffer(b" " + b" ".join(own), np.uint8)
    last = np.cumsum(np.fromiter(map(len, own), np.int64, len(own)) + 1) - 1
    return text[last - 1].astype(np.int64) << 8 | text[last]


def token_blocks(texts: Iterator[bytes | None], classes: dict[bytes, int]) -> Iterator[tuple]:
    """Blocks of whole texts: word hashes, classes, feature rows and text number of all tokens."""
    class_of = np.full(1 << 16, OTHER)
    for ending, number in classes.items():
        class_of[int.from_bytes(ending.rjust(2))] = number

    def block(own: list[bytes], sizes: list[int], first: int) -> tuple:
        # Three places without a word keep the texts of a block apart.
        widths = np.array(sizes) + 4
        ends = np.cumsum(widths) - 1
        plain = np.ones(ends[-1] + 1, bool)
        plain[ends] = False
        for k in range(3):
            plain[ends - widths + 1 + k] = False
        word, kind = np.zeros(len(plain), _U), np.full(len(plain), -1)
        word[plain], kind[plain] = words.hashes(own), class_of[_endings(own)]
        word[ends], kind[ends] = _END_WORD, END
        before = [np.concatenate((np.zeros(k, _U), word[:-k])) for k in (1, 2, 3)]
        mixed = (before[0], words.mix(before[0]) + before[1], words.mix(before[1] + _U(7)), words.mix(before[2] + _U(11)))
        real = kind >= 0
        rows = np.stack([(words.mix(x) % _U(ROWS)).astype(np.int64)[real] for x in mixed])
        return word[real], kind[real], rows, np.repeat(np.arange(first, first + len(sizes)), widths)[real]

    own, sizes, first = [], [], 0
    for text in texts:
        found = (text or b"").lower().split()
        own += found
        sizes.append(len(found))
        if len(own) + 4 * len(sizes) >= BLOCK_TOKENS:
            yield block(own, sizes, first)
            own, sizes, first = [], [], first + len(sizes)
    if sizes:
        yield block(own, sizes, first)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: Counter[bytes] = Counter()
        for text in batch.column("text"):
            seen.update((text.as_py() or b"").lower().split())
        columns = [pa.array(words.hashes(list(seen)).view(np.int64)), pa.array([w[-2:] for w in seen], pa.binary()), pa.array(seen.values(), pa.int64())]
        columns = [c if len(seen) else c.cast(k) for c, k in zip(columns, (pa.int64(), pa.binary(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["word", "ending", "n"])


def _gradient_batches(model: Model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, expected = np.zeros((ROWS, CLASSES)), np.zeros((CLASSES, ROWS))
        for batch in batches:
            for _, kind, features, _ in token_blocks((t.as_py() for t in batch.column("text")), model.classes):
                likely = np.exp(model.scores(features))
                likely /= likely.sum(axis=1, keepdims=True)
                # One row a class, as sums over adjacent values are several times faster.
                by_class = likely.T.astype(float, order="C")
                for rows in features:
                    seen += np.bincount(rows * CLASSES + kind, minlength=ROWS * CLASSES).reshape(ROWS, CLASSES)
                    for k in range(CLASSES):
                        expected[k] += np.bincount(rows, by_class[k], ROWS)
        both = np.concatenate((seen, expected.T), axis=1).astype(np.float32).reshape(_CHUNK, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(_CHUNK), pa.int32()), pa.array(list(both), pa.list_(pa.float32()))], names=["chunk", "sums"])

    return run


def _summed(parts: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"chunk": parts["chunk"].iloc[:1], "sums": [np.sum(parts["sums"].to_list(), axis=0)]})


def train(texts: DataFrame, classes: dict[bytes, int], class_tokens: np.ndarray) -> Model:
    """Fit the class softmax on ``texts(fold, text)``, with folds 0 to ROUNDS - 1."""
    model = Model(classes, np.zeros((ROWS, CLASSES), np.float32), np.log((class_tokens + 1) / (class_tokens + 1).sum()).astype(np.float32))
    schema = "chunk int, sums array<float>"
    for fold in range(ROUNDS):
        parts = texts.where(F.col("fold") == fold).select("text").mapInArrow(_gradient_batches(model), schema)
        # Two steps, so that no task adds up the parts of all others.
        some = parts.groupBy("chunk", F.pmod(F.spark_partition_id(), F.lit(32))).applyInPandas(_summed, schema)
        total = some.groupBy("chunk").applyInPandas(_summed, schema).toPandas().sort_values("chunk")
        if total.empty:
            continue
        seen, expected = np.split(np.concatenate(total["sums"].to_list()).reshape(ROWS, 2 * CLASSES), 2, axis=1)
        step = (seen - expected) / (FEATURES * (expected + 2))
        model.weights = model.weights + np.clip(step, -1, 1).astype(np.float32)
    return model


def _score_batches(model: Model, shared: object, class_mass: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = shared.value
        for batch in batches:
            size = batch.num_rows
            tokens, found, counts, score = (np.zeros(size) for _ in range(4))
            rare: list = [[] for _ in range(size)]
            for word, kind, features, owner in token_blocks((t.as_py() for t in batch.column("text")), model.classes):
                by_text = lambda values: np.bincount(owner, values, size)
                scores = model.scores(features)
                chosen = (scores[np.arange(len(kind)), kind] - np.log(np.exp(scores).sum(axis=1))) / np.log(10)
                # The end of a text is alone in its class.
                score += by_text(chosen - np.where(kind == END, 0, class_mass[kind]))
                tokens += np.bincount(owner, minlength=size)
                plain = kind != END
                slot = np.minimum(np.searchsorted(known, word), max(len(known) - 1, 0))
                hit = plain & (known[slot] == word) if len(known) else np.zeros(len(word), bool)
                found += by_text(hit)
                counts += by_text(np.where(hit, logs[slot] if len(known) else 0, 0))
                left = np.flatnonzero(plain & ~hit)
                for number, part in zip(*_split(owner[left], word[left].view(np.int64))):
                    rare[number] = part
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(tokens.astype(np.int64)), pa.array(found.astype(np.int64)), pa.array(counts), pa.array(score), pa.array(rare, pa.list_(pa.int64()))],
                names=["id", "n_tokens", "found", "counts", "score", "rare"],
            )

    return run


def _split(owner: np.ndarray, values: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    if not len(owner):
        return [], []
    cuts = np.flatnonzero(np.diff(owner)) + 1
    return owner[np.concatenate(([0], cuts))].tolist(), np.split(values, cuts)


def frequent_words(counts: DataFrame) -> DataFrame:
    """The rows of ``counts(word, n)`` with the largest counts, FREQUENT_WORDS at most; equal counts stay together.

    Only the number of words of each count is collected, so that no partition sends all its words to be sorted.
    """
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    too_many = max(sizes["n"][sizes["words"].cumsum() > FREQUENT_WORDS], default=0)
    return counts.where(F.col("n") > int(too_many)).select("word", "n")


def score_texts(docs: DataFrame, training: DataFrame, work_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of each text: ``id, n_tokens, n_known, train_tokens, base_score, score``.

    ``docs`` are scored and ``training`` is learned from; both have the id and text columns.
    ``base_score`` is that of smoothed word frequencies, ``score`` that of the model. A null or empty
    text has one token, its end. Repeated rows are scored alike if their ids differ; rows with
    one id are scored row by row. Without training rows every word is unknown.
    """
    spark = docs.sparkSession
    pick = lambda df: df.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    learned = pick(training)
    counts = workspace.materialize(
        learned.select("text").mapInArrow(_count_batches, "word long, ending binary, n long")
        .groupBy("word").agg(F.sum("n").alias("n"), F.min("ending").alias("ending")),
        f"{work_dir}/counts",
    )
    endings = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words"))
    top = endings.orderBy(F.desc("n"), "ending").limit(ENDINGS).collect()
    whole = endings.agg(F.sum("n"), F.sum("words")).first()
    texts = learned.count()
    tokens, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for i, row in enumerate(top):
        tokens[i], distinct[i] = row["n"], row["words"]
    tokens[OTHER], distinct[OTHER] = (whole[0] or 0) - tokens.sum(), (whole[1] or 0) - distinct.sum()
    tokens[END] = texts
    classes = {bytes(row["ending"]): i for i, row in enumerate(top)}
    model = train(learned.select("text", F.pmod(F.xxhash64("id"), F.lit(ROUNDS)).alias("fold")), classes, tokens)

    frequent = frequent_words(counts).toArrow()
    known = frequent["word"].to_numpy().view(_U)
    order = np.argsort(known)
    shared = spark.sparkContext.broadcast((known[order], np.log10(frequent["n"].to_numpy()[order] + 1)))
    rows = pick(docs).withColumn("id", F.struct("id", F.monotonically_increasing_id().alias("row")))
    scored = workspace.materialize(
        rows.mapInArrow(
            _score_batches(model, shared, np.log10(tokens + distinct + 1)),
            f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, found long, counts double, score double, rare array<long>",
        ),
        f"{work_dir}/scored",
    )
    rare = scored.select("id.row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rest")
    )
    total = int((whole[0] or 0) + texts)
    size = float(np.log10(total + (whole[1] or 0) + (texts > 0) + 1))
    word_logs = F.col("counts") + F.coalesce("rest", F.lit(0.0))
    return scored.withColumn("row", F.col("id.row")).join(rare, "row", "left").select(
        F.col("id.id").alias("id"),
        "n_tokens",
        (F.col("found") + F.coalesce("more", F.lit(0)) + F.lit(int(texts > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (word_logs + F.lit(float(np.log10(texts + 1))) - F.col("n_tokens") * F.lit(size)).alias("base_score"),
        (word_logs + F.col("score")).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, by a model learned from six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    out = held_out(F.col("doc_id"), 7, 2)
    scores = score_texts(docs, docs.where(~out), workspace.new_run_dir(spark, "language_model"))
    return scores.select(F.col("id").alias("doc_id"), held_out(F.col("id"), 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
