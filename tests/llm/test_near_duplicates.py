"""Near-duplicate groups against a comparison of all pairs of shingle sets."""

import random
import re

import numpy as np

from marketlake.llm import near_duplicates
from marketlake.llm.components import connected_components

SPACE = re.compile("[\x20\x09-\x0d]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text):
    words = [w for w in SPACE.split((text or "").translate(LOWER)) if w]
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = list(range(len(sets)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a][1] & sets[b][1])
            if common and 100 * common >= 80 * len(sets[a][1] | sets[b][1]):
                root[top(a)] = top(b)
    least = {}
    for k, (i, _) in enumerate(sets):
        least[top(k)] = min(i, least.get(top(k), i))
    return sorted((i, len(s), least[top(k)]) for k, (i, s) in enumerate(sets))


def edited(words, n, rng, new):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = new(1)[0]
    return words


def test_groups_equal_all_pairs(spark, documents, prose, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUSY", 5)  # so that the second search has work
    rng, texts = random.Random(3), [None, "", " \n\t", "One", "one", "a b c d e f", "a b c d e f g", "É a\x00b"]
    passage = prose(60)
    for size in (4, 9, 30, 120, 400, 2000):
        base = prose(size)
        texts += [" ".join(edited(base, k * size // 60, rng, prose)) for k in (0, 0, 1, 1, 2, 3, 5)]
        texts += [" ".join(base[: -max(1, size // 6)]), " ".join(base).upper()]
    texts += [" ".join(prose(80) + passage + prose(40)) for _ in range(25)]
    rows = list(enumerate(texts))
    found = near_duplicates.link_similar(documents(*rows)).collect()
    assert sorted(map(tuple, found)) == brute_force(rows)


def test_one_of_each_group_stays(spark, documents, prose):
    text = " ".join(prose(50))
    docs = documents((3, text), (1, text), (1, text), (2, None), (4, ""), (None, "alone here"), (5, "other words"))
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "", r.size) for r in kept.collect()) == sorted(
        [(1, text, "own size"), (2, "", "own size"), (4, "", "own size"), (0, "alone here", "own size"), (5, "other words", "own size")]
    )
    assert near_duplicates.link_similar(docs.where("false")).count() == 0


def test_similar_sets_share_more_keys_than_they_can_spare():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 9, 10, 50, 333, 5000):
        for again in (False, True):
            values = np.unique(rng.integers(1, 2**63, 2 * size, dtype=np.uint64))
            a, b = np.sort(values[:size]), np.sort(np.append(values[: size - size // 10], values[size : size + size // 10]))
            assert near_duplicates.are_similar(a, b)
            keys = [{g: (s, set(k.tolist())) for g, s, k in near_duplicates.search_keys(x, again=again)} for x in (a, b)]
            shared = [(len(keys[0][g][1] & keys[1][g][1]), keys[0][g][0]) for g in keys[0].keys() & keys[1].keys()]
            assert any(n > spare for n, spare in shared)


def test_neither_of_two_similar_sets_can_spare_all_they_share():
    rng = np.random.default_rng(2)
    for size in [*range(5, 60), 300] * 20:
        whole = np.unique(rng.integers(1, 2**63, size, dtype=np.uint64))
        part = np.sort(rng.permutation(whole)[: -(-4 * size // 5)])
        assert near_duplicates.are_similar(whole, part)
        for again in (False, True):
            a, b = ({g: (s, k) for g, s, k in near_duplicates.search_keys(x, again=again)} for x in (whole, part))
            assert any(len(np.intersect1d(a[g][1], b[g][1])) > max(a[g][0], b[g][0]) for g in a.keys() & b.keys())


def test_components_of_chains_and_loops(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(60, 50), (50, 55), (70, 70)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {50: 50, 55: 50, 60: 50}
