"""The conversation trie against a brute-force one, on made-up turns."""

import hashlib
import random
import re

import pytest

from clickweave.llm.conversation_trie import build_trie, end_digests

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "conv_id long, turn long, role string, text string, node string"


def brute_force(turns, more=()):
    paths = {c: [] for c in more}
    for c, t, role, text, _ in turns:
        if c is not None:
            paths.setdefault(c, []).append((t is not None, t or 0, role or "", hashlib.md5((text or "").encode()).hexdigest(), text or ""))
    paths = {c: [(r, x) for *_, r, _, x in sorted(p)] for c, p in paths.items()}
    nodes = {}
    for c in sorted(paths):
        for d in range(len(paths[c]) + 1):
            nodes.setdefault(tuple(paths[c][:d]), []).append(c)
    result = []
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(nodes[n]) - 1) * len(WORD.findall(n[-1][1])) for n in below if n)
        ends = [c for c in members if len(paths[c]) == len(node)]
        result.append((len(node), members[0], nodes[node[:-1]][0] if node else None, len(members), len(children), len(leaves), saved, ends))
    return sorted(result, key=str)


def of_trie(trie):
    ends = {}
    for r in trie.ends.orderBy("first").collect():
        ends.setdefault(bytes(r["node"]), []).extend(r["conv_ids"])
    return sorted(((r["depth"], r["conv_id"], r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"],
                    ends.get(bytes(r["node"]), [])) for r in trie.nodes.collect()), key=str)


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "bot"]), rng.choice(["a b", "c", "d  e f", "", None]), "x")
            for c in range(60) for t in range(rng.randint(1, 6))]
    rows += [(c, t, "user", "the same", "x") for c in range(100, 130) for t in range(3)]
    rows += [(7, None, None, None, None), (7, None, None, "late", None), (7, 1, "user", "c", None), (7, 1, "user", "c", None)]
    rows += [(200, t, "bot", "long " * (t % 3), "x") for t in range(40)] + [(None, 1, "user", "nobody's", "x")]
    return rows


@pytest.mark.parametrize("limits", [(4096, 1 << 17), (5, 7), (1, 1)])
def test_trie_matches_brute_force_however_it_is_cut(spark, turns, limits):
    more = spark.createDataFrame([(7,), (300,), (301,), (301,)], "conv_id long")
    trie = build_trie(spark.createDataFrame(turns, SCHEMA).repartition(5), more, *limits)
    assert of_trie(trie) == brute_force(turns, [300, 301])
    digests = {bytes(r["node"]): r["ends_sha256"] for r in end_digests(trie.ends).collect()}
    assert digests[bytes(16)] == hashlib.sha256(b"300,301").hexdigest()
    assert len(digests) == sum(bool(r[-1]) for r in of_trie(trie))


def test_no_turns_give_no_nodes(spark):
    trie = build_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.collect() == [] and end_digests(trie.ends).collect() == []
