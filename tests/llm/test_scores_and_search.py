"""The quality classifier, ranked search and hard negatives, on rows the tests make up."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from marketlake.llm import hard_negatives, language_id, quality_classifier, ranked_search


def test_quality_is_learned_from_signs_and_repeats(spark, documents, prose):
    """The bad texts are made up for the test: words with signs behind them, or one word over and over."""

    def text(k):
        words = prose(40)
        return " ".join(words), " ".join(f"{w}###" for w in words), " ".join(words[:1] * 40)

    rows = [(t, int(kind == 0)) for k in range(150) for kind, t in enumerate(text(k))]
    table = spark.createDataFrame(rows, "text string, quality int")
    weights = quality_classifier.learn_weights(table, shard_rows=200)
    docs = documents(*enumerate([*text(0), *text(1), None, ""]))
    found = {r.doc_id: r for r in quality_classifier.score_quality(docs, weights).collect()}
    assert [found[k].predicted for k in range(6)] == [1, 0, 0, 1, 0, 0]
    assert found[6].score == found[7].score and found[0].document == "own document"
    nothing = quality_classifier.learn_weights(table.where("false"))
    assert {r.score for r in quality_classifier.score_quality(docs, nothing).collect()} == {0.5}


def test_a_step_moves_only_the_features_of_its_text():
    leader = quality_classifier.Leader()
    leader.learn(np.array([0, 5]), np.array([1.0, 0.5]), 1)
    weights = leader.weights(slice(None))
    assert set(np.flatnonzero(weights)) == {0, 5} and (weights[[0, 5]] > 0).all()


def test_labels_for_quality_are_bounded(documents, spark):
    docs = documents(*((k, "text") for k in range(1000)), (3, "again"))
    labels = spark.createDataFrame([*((k, 0) for k in range(1000)), (4, 1), (5, None), (None, 1)], "doc_id long, quality int")
    every = quality_classifier.with_quality(docs, labels).select("doc_id", "quality").collect()
    assert sorted(map(tuple, every)) == sorted([*((k, int(k == 4)) for k in range(1000)), (3, 0)])
    assert 50 < quality_classifier.with_quality(docs, labels, 100).count() < 160


def ranked(rows, queries, k):
    """Every document scored for every query."""
    term = re.compile("[a-z0-9\x80-\U0010ffff]+")
    counted = [(i, Counter(term.findall((t or "").lower()))) for i, t in rows if i is not None]
    holders = Counter(w for _, c in counted for w in c)
    n_docs, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    out = []
    for query, texts in queries.items():
        scores = []
        for i, c in counted:
            relative = 10 + 90 * sum(c.values()) * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * relative))
                for w in {w for t in texts for w in term.findall((t or "").lower())} & c.keys()
            )
            scores += [(-score, i)] if score else []
        out += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return out


@pytest.mark.parametrize("block_terms", [60, 1_000_000])
def test_search_finds_what_scoring_every_document_finds(spark, documents, prose, tmp_path, monkeypatch, block_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    rows = [(k, " ".join(prose(1 + k * 7 % 40) + ["common"] * (k % 3))) for k in range(300)]
    rows += [(300 + k, "Equal, words!") for k in range(30)] + [(400, None), (401, ""), (402, "équal"), (None, "equal"), (5, "equal common")]
    rows += [(403, " ".join(prose(30_000)))]
    ranked_search.build_index(documents(*rows), str(tmp_path / "index"))
    queries = {"a": ["equal words", "common"], "b": [" ".join(prose(50))], "c": ["nowhere"], "d": [None], None: ["éQUAL"], "e": [rows[7][1]]}
    table = spark.createDataFrame([(q, t, 1) for q, texts in queries.items() for t in texts], "query string, text string, score int")
    for query_chars in (10_000, 40):
        found = ranked_search.search_index(spark, str(tmp_path / "index"), table, 7, query_chars)
        assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, ranked(rows, queries, 7)))


def test_search_in_an_empty_index(spark, documents, tmp_path):
    ranked_search.build_index(documents((1, "x")).where("false"), str(tmp_path / "index"))
    for texts in ([("a", "x")], [("a", None)]):
        queries = spark.createDataFrame(texts, "query string, text string")
        assert ranked_search.search_index(spark, str(tmp_path / "index"), queries).count() == 0


def mined(rows):
    """All pairs of the rows (id, label, whole-number vector), for anchors with an even id."""
    out = []
    for i, label, v in rows:
        scored = sorted((-int(np.dot(v, w)), j, other) for j, other, w in rows)
        positives = [(s, j) for s, j, other in scored if other == label and j != i][:2] if i % 2 == 0 else []
        for p, j in positives:
            near = [(s, k) for s, k, other in scored if other != label and 80 * -p <= 100 * -s <= 100 * -p][:3]
            out += [(i, j, rank + 1, k, -p, -s) for rank, (s, k) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("tree_rows", [100, 10_000])
def test_hard_negatives_are_those_of_all_pairs(spark, tree_rows):
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(5, 6))
    rows = [(k, int(rng.integers(3)), (middles[k % 5] * (1 + k % 2) + rng.normal(size=6) / 4).tolist()) for k in range(700)]
    rows += [(700 + k, k % 2, [0.5, 0.0, 0.25]) for k in range(300)]  # one vector many times, and shorter
    odd = [(2000, None, [1.0] * 6), (2002, 1, None), (2004, 1, [1.0, None]), (2006, 1, [float("nan")]), (None, 1, [1.0]), (2008, 9, [float("inf")])]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, label int, embedding array<double>")
    taken = hard_negatives.candidates(table, "vec_id", table.label, "embedding")
    found = hard_negatives.mine_hard_negatives(taken, taken.where("id % 2 = 0"), 2, 3, tree_rows=tree_rows)
    whole = [(i, label, np.floor(256 * np.array(v + [0.0] * (6 - len(v))))) for i, label, v in rows]
    assert sorted(map(tuple, found.collect())) == mined(whole)
    nothing = taken.where("false")
    assert hard_negatives.mine_hard_negatives(nothing, nothing).count() == 0


def test_empty_labelled_texts_teach_no_language(documents):
    labelled = documents((1, "the cat sat", "en"), (2, "", "en"), (3, "", "de"), (4, "der Hund", "de"), (5, "", "fr"))
    found = language_id.identify_languages(labelled, labelled).collect()
    assert [r.lang_pred for r in found] == ["en", "und", "und", "de", "und"]
