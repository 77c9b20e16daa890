"""Readable quality rules, learned from labelled documents.

A decision list is an ordered list of rules; each rule is a conjunction of
thresholds on text statistics, such as ``symbol_share > 0.31 AND upper_share <= 0.05``.
The first rule that a document meets rejects it, and a document that meets none
is kept. The list is learned by sequential covering:

1. *Grow*: start with the empty rule and keep adding the threshold with the largest
   information gain, until the rule covers no good document or nothing helps.
2. *Prune*: on labelled documents that were not used for growing, cut the rule back
   to the length that separates best. A rule that is not precise enough there ends
   the search.
3. Leave out what the rule covers and learn the next one from the rest.

Each step reads one histogram of the labelled statistics (features x thresholds x
labels), which Spark aggregates; only that histogram reaches the driver, and its size
does not depend on the number of documents. Statistics and rules are built-in column
expressions throughout.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import workspace

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = (
    "repeat_share", "symbol_share", "distinct_share", "chars_per_word",
    "upper_share", "digit_share", "mark_share", "dup_lines_per_word",
)


def _once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add array columns behind a generator, so that later lambdas read them instead of computing them again."""
    for name, value in columns.items():
        rows = rows.select("*", F.explode(F.array(value)).alias(name))
    return rows


def text_statistics(docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of ``docs`` with the columns COUNTS and FEATURES for each text.

    A null text counts as empty; a share of nothing is 0. Repeated words are found by
    sorting the hashes of a text's 3-word windows, so the work for one text
    grows with its length times its logarithm.
    """
    rows = docs.select(*keep, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    rows = _once(rows, _words=F.filter(F.split("_text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    rows = _once(rows, _hashes=F.transform("_words", lambda w: F.xxhash64(w)))
    no_numbers = F.array().cast("array<int>")
    starts = F.when(F.size("_hashes") >= 3, F.sequence(F.lit(0), F.size("_hashes") - 3)).otherwise(no_numbers)
    rows = _once(rows, _windows=F.transform(
        starts, lambda i: F.xxhash64(F.get("_hashes", i), F.get("_hashes", i + 1), F.get("_hashes", i + 2))
    ))
    # Most texts repeat no window, which a hash set tells without sorting.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    windows = F.when(repeats, F.col("_windows")).otherwise(F.array().cast("array<bigint>"))
    rows = _once(rows, _sorted=F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    repeated = F.filter(
        "_sorted",
        lambda x, j: F.coalesce(x["h"] == F.get("_sorted", j - 1)["h"], F.lit(False))
        | F.coalesce(x["h"] == F.get("_sorted", j + 1)["h"], F.lit(False)),
    )
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    lines = F.filter(F.split("_text", "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))
    rows = _once(rows, _lines=lines)
    rows = rows.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct("_hashes")).alias("_distinct"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).alias("_upper"),
        F.regexp_count("_text", F.lit("[0-9]")).alias("_digits"),
        F.regexp_count("_text", F.lit("[.,;:!?]")).alias("_marks"),
    )
    per_word = F.greatest("n_words", F.lit(1))
    per_char = F.greatest("word_chars", F.lit(1))
    return rows.select(
        *keep, *COUNTS,
        (F.col("n_repeat_words") / per_word).alias("repeat_share"),
        (F.col("n_symbols") / per_word).alias("symbol_share"),
        (F.col("_distinct") / per_word).alias("distinct_share"),
        (F.col("word_chars") / per_word).alias("chars_per_word"),
        (F.col("_upper") / per_char).alias("upper_share"),
        (F.col("_digits") / per_char).alias("digit_share"),
        (F.col("_marks") / per_word).alias("mark_share"),
        (F.col("n_dup_lines") / per_word).alias("dup_lines_per_word"),
    )


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def sql(self) -> str:
        return f"`{self.feature}` {'>' if self.above else '<='} {self.value!r}D"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds; ``precision`` is measured on documents held out from growing it."""

    thresholds: tuple[Threshold, ...]
    precision: float

    def sql(self) -> str:
        return " AND ".join(t.sql() for t in self.thresholds)


@dataclass(frozen=True)
class DecisionList:
    rules: tuple[Rule, ...]

    def rejected_by(self) -> Column:
        """Number of the first rule that a row meets, from 1; null if it meets none."""
        if not self.rules:
            return F.lit(None).cast("int")
        cases = " ".join(f"WHEN {rule.sql()} THEN {i}" for i, rule in enumerate(self.rules, 1))
        return F.expr(f"CASE {cases} END")


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def _cut_points(rows: DataFrame, features: Sequence[str], cuts: int) -> dict[str, list[float]]:
    """Candidate thresholds: quantiles of each feature over all rows and over the bad ones."""
    at = [i / cuts for i in range(cuts)]
    found = rows.agg(
        *[F.percentile_approx(f, at, 1000).alias(f"all_{f}") for f in features],
        *[F.percentile_approx(F.when(F.col("_bad"), F.col(f)), at, 1000).alias(f"bad_{f}") for f in features],
    ).first()
    return {f: sorted({*(found[f"all_{f}"] or []), *(found[f"bad_{f}"] or [])}) for f in features}


def _bin(feature: str, points: list[float]) -> Column:
    """How many cut points lie below the feature."""
    return F.size(F.filter(F.array(*[F.lit(p) for p in points]).cast("array<double>"), lambda p: p < F.col(feature)))


def _best_threshold(rows: DataFrame, cut_points: dict[str, list[float]]) -> tuple[Threshold | None, int]:
    """The threshold with the largest gain over ``rows``, and how many good rows it leaves."""
    bins = F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.col(f"_bin_{f}").alias("b")) for f in cut_points]))
    histogram = rows.select("_bad", bins.alias("x")).groupBy("x.f", "x.b", "_bad").count().collect()
    counts = {f: [[0, 0] for _ in range(len(points) + 1)] for f, points in cut_points.items()}
    for r in histogram:
        counts[r["f"]][r["b"]][r["_bad"]] += r["count"]
    best, best_gain, best_good = None, 1e-9, 0
    for f, points in cut_points.items():
        good_all, bad_all = (sum(c[k] for c in counts[f]) for k in (0, 1))
        if not bad_all:
            return None, good_all
        good = bad = 0
        for i, value in enumerate(points):
            good, bad = good + counts[f][i][0], bad + counts[f][i][1]
            for above, b, g in ((False, bad, good), (True, bad_all - bad, good_all - good)):
                gain = _gain(b, g, bad_all, good_all)
                if gain > best_gain + 1e-9:
                    best, best_gain, best_good = Threshold(f, above, value), gain, g
    return best, best_good


def learn_rules(
    labelled: DataFrame, good_col: str, features: Sequence[str] = FEATURES,
    max_rules: int = 8, max_thresholds: int = 4, min_precision: float = 0.8, cuts: int = 100,
) -> DecisionList:
    """Learn which rows to reject from ``labelled``: numeric ``features`` and ``good_col`` (1 good, 0 bad).

    Rows with a null label or a null feature are left out; without any bad row the list
    is empty. Equal gains go to the first feature and the smallest threshold. A third of the rows,
    drawn by a hash of all columns, is held out for pruning; an id among the columns spreads equal texts over both parts. A rule needs a share of
    ``min_precision`` bad rows among the held-out rows that it covers.
    """
    spark = labelled.sparkSession
    rows = labelled.select(
        *[F.col(f).cast("double").alias(f) for f in features], (F.col(good_col) == 0).alias("_bad"),
        (F.pmod(F.xxhash64(*labelled.columns), F.lit(3)) == 0).alias("_held_out"),
    ).dropna()
    cut_points = _cut_points(rows, features, cuts)
    binned = rows.select(
        "*",
        *[_bin(f, points).alias(f"_bin_{f}") for f, points in cut_points.items()],
    )
    rest = workspace.materialize(binned, workspace.new_run_dir(spark, "quality_rules"))
    rules: list[Rule] = []
    while len(rules) < max_rules:
        thresholds: list[Threshold] = []
        growing = rest.where(~F.col("_held_out"))
        while len(thresholds) < max_thresholds:
            best, good_left = _best_threshold(growing, cut_points)
            if best is None:
                break
            thresholds.append(best)
            growing = growing.where(best.sql())
            if not good_left:
                break
        if not thresholds:
            break
        rule = _pruned(rest.where("_held_out"), thresholds)
        if rule is None or rule.precision < min_precision:
            break
        rules.append(rule)
        rest = rest.where(f"NOT ({rule.sql()})")
    return DecisionList(tuple(rules))


def _pruned(held_out: DataFrame, thresholds: list[Threshold]) -> Rule | None:
    """The first thresholds of a rule that separate the held-out rows best; None if they cover none."""
    covers = [reduce(lambda a, b: a & b, [F.expr(t.sql()) for t in thresholds[:n]]) for n in range(1, len(thresholds) + 1)]
    seen = held_out.agg(*[
        F.count_if(c & (F.col("_bad") if bad else ~F.col("_bad"))) for c in covers for bad in (True, False)
    ]).first()
    shares = [(seen[2 * i] / (seen[2 * i] + seen[2 * i + 1]), -i) for i in range(len(covers)) if seen[2 * i] + seen[2 * i + 1]]
    if not shares:
        return None
    precision, i = max(shares)
    # A later threshold on the same side of a feature is the tighter one.
    tightest = {(t.feature, t.above): t for t in thresholds[: 1 - i]}
    return Rule(tuple(tightest.values()), precision)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every document: fixed limits on length and repetition, then rules learned from ``labels``."""
    stats = workspace.materialize(
        text_statistics(spark.read.parquet(f"{folder}/documents.parquet")), workspace.new_run_dir(spark, "text_statistics")
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    found = learn_rules(stats.where(~failed).join(labels, "doc_id"), "quality")
    return stats.select(
        "doc_id", *COUNTS, failed.alias("base_failed"), found.rejected_by().alias("rejected_by")
    ).select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.col("rejected_by").isNull()).alias("kept"), "rejected_by"
    )
