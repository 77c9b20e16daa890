"""Each stage of the corpus pipeline on small tables with odd rows and clashing column names."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

# Columns beyond those of a plain corpus have names that the stages use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, languages string, lang_pred string"
STAGES = dict(corpus_pipeline.STAGES)


def prose(rng, n, letters):
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test, in three invented languages."""
    rng = random.Random(3)
    letters = {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "qrstuvwx"}
    texts = [(prose(rng, 80, letters[lang]), lang) for lang in letters for _ in range(12)]
    texts += [(texts[0][0], "aa"), (texts[0][0] + " more", "aa"), (None, "aa"), ("", None), ("12 !", "bb"), ("word", None)]
    jumble = " ".join(prose(rng, 60, part) for part in letters.values())
    texts.append((jumble, None))
    return [(i, t, lang, None if i % 5 == 0 else f"s{i % 3}", len(t or ""), 0.5, "old", "old") for i, (t, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    items = [(1, " ".join(rows[5][1].split()[10:40])), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(frame):
    return sorted(r["doc_id"] for r in frame.collect())


def test_language_stage_drops_jumbles_and_texts_without_letters(spark, docs, rows, folder):
    kept = STAGES["language"](spark, docs, folder)
    assert kept.columns == docs.columns
    found = {tuple(r) for r in kept.collect()}
    assert found <= set(rows)
    assert {r[0] for r in rows} - {r[0] for r in found} == {38, 39, 40, 42}


def test_near_duplicate_stage_keeps_the_first_of_a_group(spark, docs, rows, folder):
    kept = STAGES["near_duplicates"](spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept) == [r[0] for r in rows if r[0] not in (36, 37)]


def test_decontamination_stage_drops_the_leak(spark, docs, rows, folder):
    kept = STAGES["decontamination"](spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept) == [r[0] for r in rows if r[0] != 5]


def test_mixing_stage_takes_whole_rows(spark, docs, rows, folder):
    mixed = STAGES["mixing"](spark, docs, folder)
    assert mixed.columns == docs.columns
    copies = Counter(tuple(r) for r in mixed.collect())
    assert set(copies) <= set(rows) and max(copies.values()) <= 3


def test_sharding_stage_places_every_row(spark, docs, rows, folder):
    assert ids(STAGES["sharding"](spark, docs, folder)) == [r[0] for r in rows]


@pytest.mark.parametrize("stage", STAGES)
def test_stages_take_empty_tables(spark, docs, folder, stage):
    assert STAGES[stage](spark, docs.limit(0), folder).count() == 0
