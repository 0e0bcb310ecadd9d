"""The Merkle manifest against a plain recursive one, on made-up rows."""

import hashlib

import pytest

from clickweave.llm.merkle_manifest import build_manifest, path_digest, verify_rows

SCHEMA = "id long, source string, text string, tree string, digest int"
COLUMNS = ("id", "source", "text")


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def top(nodes):
    while len(nodes) > 1:
        nodes = [H(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


@pytest.fixture(scope="module")
def rows():
    big = [(i * 37 % 5000, "src0", f"tëxt {i}", "x", 1) for i in range(700)]
    other = [(10_000 + i, f"s{i % 20}", "" if i % 3 else None, None, None) for i in range(60)]
    return big + other + [(20_000, None, "a" * 100_000, "x", 1), (20_001, "", "z\0", "x", 1), (20_002, "ß", "lone", "x", 1)]


def test_manifest_matches_a_recursive_one(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = {r["id"]: r for r in verify_rows(build_manifest(docs, "id", "source", COLUMNS), docs).collect()}
    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[1], []).append(leaf(row))
    subroots = {s: top(leaves) for s, leaves in groups.items()}
    root = top([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    assert len(found) == len(rows)
    for row in rows:
        r = found[row[0]]
        assert (r["leaf"], r["subroot"], r["root"], r["folded_root"], r["verified"]) == (leaf(row), subroots[row[1]], root, root, True)


def test_changed_and_missing_rows_fail(spark, rows):
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA), "id", "source", COLUMNS)
    now = [r if r[0] != 20_001 else (20_001, "", "Z\0", "x", 1) for r in rows if r[0] != 37] + [(99_999, "new", "", "x", 1)]
    checked = verify_rows(manifest, spark.createDataFrame(now, SCHEMA))
    assert {r["id"] for r in checked.where("not verified").collect()} == {37, 20_001}
    assert checked.count() == len(rows)
    assert checked.where("id = 37 and folded_root is null").count() == 1


def test_siblings_of_a_small_group(spark):
    docs = spark.createDataFrame([(i, "a", str(i), "x", 1) for i in range(3)], SCHEMA)
    leaves = [leaf((i, "a", str(i))) for i in range(3)]
    checked = verify_rows(build_manifest(docs, "id", "source", COLUMNS), docs)
    assert [r[0] for r in checked.orderBy("id").select(path_digest(checked["path"])).collect()] == [
        H(*[h for j, h in enumerate(leaves) if j != i]) for i in range(3)]


def test_repeated_rows_are_leaves_and_no_rows_have_no_manifest(spark):
    twice = spark.createDataFrame([(1, "a", "t", "x", 1)] * 2 + [(None, None, None, None, None)], SCHEMA)
    checked = verify_rows(build_manifest(twice, "id", "source", COLUMNS), twice).collect()
    assert len(checked) == 5 and all(r["verified"] for r in checked)
    none = twice.limit(0)
    assert verify_rows(build_manifest(none, "id", "source", COLUMNS), none).collect() == []
