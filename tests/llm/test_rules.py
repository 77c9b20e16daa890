"""Text statistics against a plain count, and decision lists on rows whose rule is known."""

import re
from collections import Counter

from sightline.llm import rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)), len(covered),
    )


def test_statistics_equal_a_plain_count(spark):
    texts = [
        None, "", " \t\n", "one", "a b c a b c", "a a a a", "x\ny\nx\n\nx \n", "# $5 <b> 50%|&*", "é\x0bü\x0cß\x85\xa0z",
        "long words here\n" * 500, "w " * 5000, " ".join(f"w{i}" for i in range(20000)),
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: tuple(r[c] for c in rules.COUNTS) for r in rules.text_statistics(docs).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


def labelled(spark, rows):
    return spark.createDataFrame(rows, "a double, b double, good int")


def test_learns_a_conjunction_and_leaves_good_rows_alone(spark):
    rows = [(float(i % 20), float(i % 17), 0 if i % 20 > 12 and i % 17 <= 5 else 1) for i in range(2000)]
    found = rules.learn_rules(labelled(spark, rows), "good", ["a", "b"])
    assert {t.feature for r in found.rules for t in r.thresholds} == {"a", "b"}
    # Rows that were not there for learning.
    fresh = [(i + 0.0, j + 0.0, 0 if i > 12 and j <= 5 else 1) for i in range(20) for j in range(17)]
    verdicts = labelled(spark, fresh).select("good", found.rejected_by().isNull().alias("kept")).collect()
    assert all(bool(r["good"]) == r["kept"] for r in verdicts)


def test_two_kinds_of_bad_rows_give_two_rules(spark):
    rows = [(float(i % 50), float(i % 31), 0 if i % 50 > 44 or i % 31 > 27 else 1) for i in range(3000)]
    found = rules.learn_rules(labelled(spark, rows), "good", ["a", "b"])
    wrong = labelled(spark, rows).where((rules.F.col("good") == 1) != found.rejected_by().isNull()).count()
    assert len(found.rules) >= 2 and wrong == 0


def test_labels_without_a_pattern_or_without_rows_reject_nothing(spark):
    noise = [(float(i % 7), float(i % 11), int(i * 7919 % 13 > 5)) for i in range(1001)]
    only_good = [(1.0, 2.0, 1), (None, 2.0, 0), (1.0, 1.0, None)]
    for rows in (noise, only_good, []):
        found = rules.learn_rules(labelled(spark, rows), "good", ["a", "b"], min_precision=0.9)
        assert labelled(spark, noise).where(found.rejected_by().isNotNull()).count() == 0


def test_verdicts_of_a_folder(spark, tmp_path):
    docs = [(i, " ".join(f"plain{i}x{k}" for k in range(60 + i))) for i in range(60)]
    docs += [(100 + i, " ".join(f"w{i}x{k}###" for k in range(80))) for i in range(60)]
    docs += [(200, None), (201, "too short"), (202, "again and again " * 40)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 100)) for i, _ in docs if i % 2 == 0]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r["doc_id"]: r for r in rules.document_rules(spark, str(tmp_path)).collect()}
    assert {i for i, r in got.items() if r["base_failed"]} == {200, 201, 202}
    assert {i for i, r in got.items() if r["kept"]} == set(range(60))
