"""Corpus operators on small tables made up for the tests, against plain Python versions."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sightline import workspace
from sightline.llm import (
    decontamination,
    embeddings,
    language,
    language_model,
    mixing,
    near_duplicates,
    quality,
    repeats,
    sharding,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, shard string, size long"


def prose(rng, n, letters="etaoinshrdlu"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: prose, copies with and without changes, shared passages, odd rows, clashing column names."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(1, 400)) for _ in range(60)]
    base = prose(rng, 150).split()
    for _ in range(12):
        words = list(base)
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    passage = prose(rng, 70)
    texts += [f"{prose(rng, 30)} {passage} {prose(rng, 30)}" for _ in range(5)]
    texts += [texts[3], texts[3], None, "", " \n\t", "...", "word", "same " * 300, prose(rng, 20_000), "\x1c\x85a b"]
    return [(i, t, "xx" if i % 2 else None, None if i % 7 == 0 else f"s{i % 4}", len(t or ""), "old", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture()
def work(spark):
    return workspace.new_run_dir(spark, "corpus_tests")


def words_of(text):
    return (text or "").encode().split()


def test_near_duplicates(docs, rows, work):
    sets, label = {}, {r[0]: r[0] for r in rows}
    for i, text, *_ in rows:
        words = [w.lower() for w in words_of(text)]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = {r["id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(docs, work).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}


def test_repeated_passages(docs, rows, work):
    first, expected = {}, {}
    for i, text, *_ in rows:
        words = words_of(text)
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        expected[i] = (len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone))
    every, cut = repeats.remove_repeats(docs, work)
    got = {r["id"]: (r["n_removed"], bytes(r["kept"])) for r in cut.collect()}
    assert got == {i: e for i, e in expected.items() if e[0]}
    whole = {r["id"]: r["sha256"] for r in every.collect()}
    assert whole == {r[0]: hashlib.sha256(b" ".join(words_of(r[1]))).hexdigest() for r in rows}


def test_shards_are_a_permutation(docs, rows):
    got = sharding.shard_documents(docs, shards=8).collect()
    assert sorted(r["position"] for r in got) == list(range(len(rows)))
    assert all(r["shard"] == r["position"] % 8 and r["slot"] == r["position"] // 8 for r in got)
    again = sharding.shard_documents(docs.repartition(5), shards=8).collect()
    assert {r["doc_id"]: r["position"] for r in got} == {r["doc_id"]: r["position"] for r in again}


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000])
def test_permutation_is_one_to_one(total):
    assert sorted(sharding.permute(np.arange(total), total, seed=3)) == list(range(total))


def test_mix_reaches_targets(docs, rows):
    size = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    got = mixing.plan_mix(docs.select("doc_id", "source", "text"), size, ["doc_id"]).collect()
    taken, targets, widest = Counter(), {}, Counter()
    for r in got:
        widest[r["source"]] = max(widest[r["source"]], r["size"])
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
        assert r["taken"] in [n * r["size"] for n in range(4)]
    # Documents are taken whole, so half of the one that crosses the target may be missing or too much.
    assert all(abs(taken[s] - t) <= widest[s] / 2 for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(sum(len(r[1] or "") for r in rows))


def test_mixed_documents_keep_columns_and_words(docs, rows):
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    copies = Counter(tuple(r) for r in mixed.collect())
    assert set(copies) <= set(rows) and max(copies.values()) <= 3
    size = {s: sum(len(words_of(r[1])) for r in rows if r[3] == s) for s in {r[3] for r in rows}}
    widest = max(len(words_of(r[1])) for r in rows)
    total = sum(n * len(words_of(r[1])) for r, n in copies.items())
    assert abs(total - sum(size.values())) <= len(size) * widest / 2


def test_training_time_inverts_the_demand(spark):
    times = spark.range(11).select((F.col("id") / 10).alias("t"), F.explode(F.array(*[F.lit(x) for x in (-1.0, -0.5, 0.0, 1.0)])).alias("ramp"))
    done = F.col("t") + F.col("ramp") * (F.col("t") * F.col("t") - F.col("t"))
    for r in times.select("t", mixing.training_time(done, F.col("ramp")).alias("back")).collect():
        assert r["back"] == pytest.approx(r["t"], abs=1e-6)


def test_leaks(spark):
    rng = random.Random(9)
    items = [(i, prose(rng, 40)) for i in range(5)] + [(5, None), (6, ""), (7, "short")]
    typo = items[1][1].replace("e", "x", 2)
    half = items[2][1][: len(items[2][1]) // 2]
    texts = [f"{prose(rng, 50)} {items[0][1].upper()} {prose(rng, 9)}", f"{typo}\n{prose(rng, 90)}", f"{half} {prose(rng, 60)}", None, "", "short", prose(rng, 20_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["id"], r["item_id"], r["edits"]) for r in found} == {(0, 0, 0), (1, 1, 2)}


def test_languages(spark):
    rng = random.Random(2)
    alphabets = {"aa": "abcdefgh", "bb": "mnopqrst"}
    known = [(prose(rng, 80, letters).encode(), lang) for lang, letters in alphabets.items() for _ in range(20)]
    mixed = prose(rng, 200, alphabets["aa"]) + " " + prose(rng, 100, alphabets["bb"])
    texts = [prose(rng, 50, alphabets["aa"]), prose(rng, 50, alphabets["bb"]), mixed, None, "", "123 !"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labelled = spark.createDataFrame(known, "text binary, lang string")
    got = {r["doc_id"]: r for r in language.identify_languages(docs, labelled, ["doc_id"]).collect()}
    assert [got[i]["lang_pred"] for i in range(6)] == ["aa", "bb", "aa", "und", "und", "und"]
    assert len(got[0]["languages"]) == 1 and len(got[2]["languages"]) == 2
    assert got[2]["score"] == pytest.approx(2 / 3, abs=0.07)


def test_vector_links(spark, work):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 16))
    vectors = np.concatenate([centres, centres[:10] + 0.1 * rng.standard_normal((10, 16)), centres[:5] * 2, centres[:5]])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100 + i, v) for i, v in enumerate(odd)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= embeddings.COSINE
    got = {r["id"]: r for r in embeddings.link_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>"), work).collect()}
    assert [got[i]["n_links"] for i in range(len(vectors))] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(len(vectors))] == linked.argmax(axis=1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i in range(100, 100 + len(odd)))


@pytest.mark.parametrize("cosine", [0.901, 0.95, 0.98])
def test_isolated_vectors_share_a_filter(cosine):
    rng = np.random.default_rng(7)
    one, off = rng.standard_normal((2, 1000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    off -= (off * one).sum(axis=1, keepdims=True) * one
    two = cosine * one + np.sqrt(1 - cosine**2) * off / np.linalg.norm(off, axis=1, keepdims=True)
    codes = embeddings.directions(64)
    held = [(embeddings.filters(a, codes), embeddings.filters(b, codes)) for a, b in zip(one, two)]
    assert min(len(f) for pair in held for f in pair) >= embeddings.LEAST_HITS
    assert sum(len(np.intersect1d(a, b)) == 0 for a, b in held) <= 1


def test_language_model(docs, rows, work):
    counts = Counter(w.lower() for r in rows for w in words_of(r[1]))
    total, distinct = sum(counts.values()) + len(rows), len(counts) + 1
    got = {r["id"]: r for r in language_model.score_texts(docs, docs, work).collect()}
    for i, text, *_ in rows:
        own = [counts[w.lower()] for w in words_of(text)] + [len(rows)]
        assert got[i]["n_tokens"] == got[i]["n_known"] == len(own) and got[i]["train_tokens"] == total
        assert got[i]["base_score"] == pytest.approx(sum(np.log10((c + 1) / (total + distinct + 1)) for c in own))
    assert sum(r["score"] for r in got.values()) > sum(r["base_score"] for r in got.values())


def test_language_model_tokens(monkeypatch):
    """Invented texts: classes follow the last two bytes of a word, and no text looks back into the one before it."""
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 12)
    texts = [b"Singing a song", None, b"", b"a", "é ring  a\n".encode(), b"thing " * 20]
    classes = {b"ng": 0, b"a": 1, "é".encode(): 2}
    blocks = list(language_model.token_blocks(iter(texts), classes))
    assert len(blocks) > 2
    word, kind, features, owner = (np.concatenate(part, axis=-1) for part in zip(*blocks))
    own = [(i, w) for i, t in enumerate(texts) for w in [*(t or b"").lower().split(), None]]
    assert owner.tolist() == [i for i, _ in own]
    assert kind.tolist() == [language_model.END if w is None else classes.get(w[-2:], language_model.OTHER) for _, w in own]
    assert len({(w, h) for (_, w), h in zip(own, word.tolist())}) == len({w for _, w in own}) == len(set(word.tolist()))
    firsts = np.flatnonzero(np.diff(owner, prepend=-1))
    assert (features[:, firsts] == features[:, :1]).all()


def test_frequent_words_are_bounded(spark, docs, work, monkeypatch):
    counts = spark.createDataFrame([(i, n) for i, n in enumerate([9, 7, 7, 5, 5, 5, 1])], "word long, n long")
    for most, found in ((0, 0), (2, 1), (5, 3), (6, 6), (7, 7)):
        monkeypatch.setattr(language_model, "FREQUENT_WORDS", most)
        assert sorted(r["word"] for r in language_model.frequent_words(counts).collect()) == list(range(found))
    scores = []
    for most in (50, 1 << 18):
        monkeypatch.setattr(language_model, "FREQUENT_WORDS", most)
        scores.append(sorted(language_model.score_texts(docs, docs, f"{work}/{most}").collect()))
    assert all(a[:4] == b[:4] and a[4:] == pytest.approx(b[4:]) for a, b in zip(*scores, strict=True))


def test_quality(spark, work):
    rng = random.Random(8)
    good = [prose(rng, 200) + "." for _ in range(40)]
    junk = ["again " * 200] * 6 + [" ".join(w.upper() + "!!" for w in prose(rng, 200).split()) for _ in range(6)]
    rude = [f"{prose(rng, 90)} you idiot, worthless scum {prose(rng, 90)}." for _ in range(12)]
    rude.append(f"{prose(rng, 3000)} you idiot, worthless scum {prose(rng, 3000)}.")
    docs = spark.createDataFrame(list(enumerate([*good, *junk, *rude, None, ""])), "doc_id long, text string")
    none = spark.createDataFrame([], "id long, quality int, toxic int")
    keep = {r["id"]: r["keep"] for r in quality.score_quality(docs, none, work).collect()}
    kept = {i for i, k in keep.items() if k}
    assert kept <= set(range(len(good))) and len(kept) >= 0.9 * len(good)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
