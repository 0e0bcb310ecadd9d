"""Exact, near and passage deduplication against brute force on small rows made up for these tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from clickweave.llm import exact_dedup, near_dedup, substring_dedup
from clickweave.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, n int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["w%d" % i for i in range(400)]
    base = [[rng.choice(words) for _ in range(rng.randint(5, 200))] for _ in range(40)]
    texts = [" ".join(b) for b in base]
    for b in base[:20]:
        edited = list(b)
        for _ in range(rng.randint(0, 3)):
            edited[rng.randrange(len(b))] = "EDIT"
        texts += [" ".join(edited), " ".join(edited).upper(), "\t".join(b[3:40]) + " \n new end " + " ".join(rng.choices(words, k=20))]
    texts += [None, "", " \n ", "one", "One", "one two", texts[0], texts[0], "é ü 中文 \U0001F600 " * 10, "x " * 5000]
    return [(i * 7 % 1009, t, "en", i) for i, t in enumerate(texts)]


def test_copy_report_and_survivors(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[t or ""].append(i)
    want = {i: (max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
            for i, t, *_ in rows}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.copy_report(docs, salts=4).collect()} == want
    kept = exact_dedup.drop_copies(docs, salts=4)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {max(g) for g in groups.values()}


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a", "x", 1), (1, "a", "x", 1), (None, "a", "x", 1), (None, None, None, None)], SCHEMA)
    assert sorted(exact_dedup.drop_copies(docs).collect(), key=str) == sorted(
        spark.createDataFrame([(1, "a", "x", 1), (None, None, None, None)], SCHEMA).collect(), key=str)


def test_near_duplicates_match_all_pairs(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    sets = {}
    for i, t, *_ in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else ({tuple(w)} if w else set())
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * len(sets[a] | sets[b]) and component[a] != component[b]:
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(5)
    words = [str(rng.random()) for _ in range(300)]
    texts = [" ".join(w if k != j * 7 else "edit%d" % j for k, w in enumerate(words)) for j in range(30)]
    monkeypatch.setattr(near_dedup, "CELL_SHINGLES", 1500)
    docs = spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["component_id"] for r in near_dedup.near_duplicates(docs).collect()} == {1}


def test_passages_match_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    first, words = {}, {}
    for i, t, *_ in sorted(rows, key=lambda r: r[0]):
        words[i] = WORD.findall(t or "")
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    want = {}
    for i, w in words.items():
        kept = [True] * len(w)
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < i:
                kept[k:k + 13] = [False] * 13
        want[i] = (len(w), len(w) - sum(kept), " ".join(x for x, keep in zip(w, kept) if keep))
    assert {r[0]: tuple(r[1:]) for r in substring_dedup.remove_repeats(docs).collect()} == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def test_empty_tables_and_missing_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (exact_dedup.copy_report, exact_dedup.drop_copies, near_dedup.near_duplicates, near_dedup.drop_near_duplicates,
                     substring_dedup.remove_repeats):
        assert operator(empty).count() == 0
    missing = spark.createDataFrame([(None, "a b c", None, None), (None, None, None, None)], SCHEMA)
    assert near_dedup.near_duplicates(missing).where("component_id IS NULL AND kept").count() == 2
    assert near_dedup.drop_near_duplicates(missing).count() == 2
    assert substring_dedup.remove_repeats(missing).where("doc_id IS NULL").count() == 2
