"""Phrase counts and scores against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sightline.llm import collocations

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_phrases(docs, threshold, first):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts[lang][tuple(words[i : i + n])] += 1
    rows = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= threshold}
        longer = Counter()
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longer[p[i : i + n]] = max(longer[p[i : i + n]], a)
        kept = []
        for p, a in frequent.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:first], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(rows)


def mined(spark, docs, threshold, first, shards=3):
    table = spark.createDataFrame([(i, *d) for i, d in enumerate(docs)], "rank int, lang string, text string")
    frequent, totals = collocations.frequent_phrases(table, threshold, shards)
    best = collocations.top_phrases(collocations.scored_phrases(frequent), first).join(totals, "lang")
    return sorted(tuple(r) for r in best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())


@pytest.mark.parametrize("shards", [1, 2])
def test_phrases_equal_a_plain_count(spark, shards):
    rng = random.Random(5)
    words = ["new", "York", "city", "of", "the", "é", "ÉA", "x\x85y", "a", "b"]
    docs = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(words) + rng.choice([" ", " ", "\t", ", ", "\n", "  "]) for _ in range(60))) for _ in range(120)]
    docs += [("en", "United Nations Security Council " * 40), ("en", None), (None, ""), ("xx", "... !"), ("en", "la " * 300)]
    docs += [("de", "immer wieder gleich")] * 9
    assert mined(spark, docs, 8, 40, shards) == plain_phrases(docs, 8, 40)


def test_long_text_is_counted_in_chunks(spark, monkeypatch):
    pieces = ["good morning sir", "good night", "good morning"] * 200
    chunks = [c for _, c in collocations._chunks(iter(table_of(pieces)), 100)]
    assert max(map(len, chunks)) < 20 and sum(map(len, chunks)) == len(pieces)
    # Phrases that lie across the end of a part of a scan count too.
    monkeypatch.setattr(collocations, "SCAN_WORDS", 7)
    docs = [("en", ".".join(pieces)), ("en", "one two three four five " * 50)]
    assert mined(spark, docs, 40, 50) == plain_phrases(docs, 40, 50)


def table_of(pieces):
    import pyarrow as pa

    return [pa.record_batch({"lang": ["en"], "text": [".".join(pieces)]})]


def test_large_counts_are_scored_exactly(spark):
    big = 9_007_199_254_740_993
    rows = [("en", 1, "a", big), ("en", 1, "b", big + 2), ("en", 2, "a b", big - 1)]
    frequent = spark.createDataFrame(rows, "lang string, length int, phrase string, count long")
    assert collocations.scored_phrases(frequent).first()["score"] == 2000000 * (big - 1) // (2 * big + 2)


def test_empty_table_has_no_phrases(spark):
    assert mined(spark, [], 2, 5) == []


def test_only_open_counts_travel_on(spark):
    """A count leaves once its phrase reached the threshold or once it is a whole cycle old."""
    found = spark.createDataFrame([(1, 2), (1, 3), (2, 4)], "key long, count long")
    earlier = spark.createDataFrame(
        [(1, 1, 0, 0), (3, 5, 5, 0), (4, 0, 1, 0), (5, 0, 0, 9), (6, 2, 0, 1)], "key long, c0 long, c1 long, c2 long"
    )
    rows = collocations._with_earlier(found, earlier, 10, 3).collect()
    assert sorted(map(tuple, rows)) == [(1, 5, 1, 0), (2, 4, 0, 0), (4, 0, 0, 1), (6, 0, 2, 0)]


def test_last_scan_counts_few_phrases_below_the_threshold(spark):
    """Of phrases that did not reach the threshold, hardly any shares a place with one that did."""
    hashes = collocations.words.mix(np.arange(1, 400_001, dtype=np.uint64))
    keys = (hashes[:200_000] >> np.uint64(64 - collocations.KEY_BITS)).astype(np.int64)
    table = collocations._named(spark.createDataFrame([(k,) for k in keys.tolist()], "key long"))
    found = collocations._is_named(table, hashes)
    assert found[:200_000].all() and found[200_000:].mean() < 0.005
