"""Corpus operators against plain Python versions, on rows the tests make up."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlake.llm import (
    decontamination,
    language_id,
    lm_scoring,
    mixing,
    passages,
    quality_rules,
    token_blocks,
    token_counts,
    toxicity,
)

WORD = re.compile("[^\x20\x09-\x0d]+")


def test_benchmark_words(spark, documents, prose):
    item, short = prose(30), ["tiny", "item"]
    bench = [(1, " ".join(item)), (10, " ".join(item[5:20])), (2, "Tiny, ITEM!"), (3, None), (4, "..."), (1, " ".join(item))]
    texts = {
        1: " ".join(prose(50) + item[3:18] + prose(50)).upper(),
        2: " ".join(item[:12]),
        3: "a tiny-item",
        4: None,
        5: "",
        6: " ".join(prose(2000) + short),
        7: " ".join(item),
    }
    docs = documents(*texts.items(), (7, texts[7]))
    table = spark.createDataFrame(bench, "item_id bigint, text string")
    for block_chars in (8_000_000, 100):
        found = decontamination.contamination(docs, table, block_chars=block_chars).collect()
        got = sorted((r.doc_id, r.n_words, r.n_hit, r.marks["items"], r.contaminated) for r in found)
        assert got == [
            (1, 115, 15, ["1", "10"], True),
            (2, 12, 0, [], False),
            (3, 3, 2, ["2"], True),
            (4, 0, 0, [], False),
            (5, 0, 0, [], False),
            (6, 2002, 2, ["2"], False),
            (7, 30, 30, ["1", "10"], True),
            (7, 30, 30, ["1", "10"], True),
        ]
    kept = decontamination.drop_contaminated(docs, table)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6]
    cut = {r.doc_id: r.text for r in decontamination.cut_benchmark_passages(docs, table).collect()}
    assert cut[3] == "a " and cut[4] is None and len(cut[1].split()) == 100


def test_signs_stand_for_letters_only_inside_words():
    # Made-up insults, disguised and not.
    for text in ("an oaf!", "an oaf!!", "an o4f.", "an \uff4f\uff41\uff46", "an \u00f3af", "an o@f?!"):
        assert toxicity.fold(text) == " an oaf "
    assert toxicity.fold("!diot, tw!t!") == " idiot twit "


def test_toxicity_learns_and_unmasks(spark, prose):
    """The insults are made up for the test."""
    rows = [(" ".join(prose(40) + (["blorgface"] if k % 4 == 0 else []) + prose(20)), int(k % 4 == 0)) for k in range(200)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert set(lexicon.weights) == {"blorgface"}
    texts = ["you BLORGFACE!", "you bl0rgf@ce", "you blоrgfаce", "plain words", "", None, "blorgface tree"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    scored = toxicity.score_toxicity(docs, lexicon, exceptions=("blorgface tree",)).collect()
    assert [r.predicted for r in scored] == [1, 1, 1, 0, 0, 0, 0]
    nothing = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int").where("toxic = 0"))
    assert {r.score for r in toxicity.score_toxicity(docs, nothing).collect()} == {0.0}


def test_rare_and_short_insults_are_learned(spark, prose):
    """The insults are made up for the test. Each is in one of 60 toxic documents."""
    insults = [f"q{a}{b}{'zug' * (a < 'f')}" for a in "abcdefghij" for b in "klmnop"]
    rows = [(" ".join(prose(5) + [insults[k % 60]] + prose(5)), 1) for k in range(600)] + [(" ".join(prose(10)), 0) for _ in range(2400)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert len(lexicon.weights) == 60
    scored = toxicity.score_toxicity(spark.createDataFrame([(f"you {w} there",) for w in [*insults, "qfkind"]], "text string"), lexicon)
    assert [r.predicted for r in scored.collect()] == [1] * 60 + [0]


def test_languages(spark, documents):
    rows = [(k, "the cat sat with the other cats on that mat", "en") for k in range(5)]
    rows += [(k, "der Hund läuft über die Straße und schläft", "de") for k in range(5, 10)]
    odd = [(20, None), (21, ""), (22, "123 !?"), (23, "the other mat"), (24, "die Straße und der Hund")]
    found = language_id.identify_languages(documents(*rows, *odd), documents(*rows, (11, None, "fr"), (12, "x", None)))
    named = {r.doc_id: r.lang_pred for r in found.collect()}
    assert [named[k] for k in (0, 5, 20, 21, 22, 23, 24)] == ["en", "de", "und", "und", "und", "en", "de"]
    kept = language_id.keep_identified(documents(*odd), documents(*rows))
    assert sorted(r.doc_id for r in kept.collect()) == [23, 24]
    assert {r.lang_pred for r in language_id.identify_languages(documents(*odd), documents(*odd)).collect()} == {"und"}


def test_code_lengths_follow_the_counts(spark, documents):
    tree = language_id.grow_tree(language_id.count_trigrams(documents((1, "abab", "x"))))
    # a twice in 4 symbols; b always follows a; after "ba" nothing but b was seen.
    assert 0 < language_id.code_lengths("ab", tree)[0] < language_id.code_lengths("ba", tree)[0]
    p = np.exp2(-tree.bits[: len(tree.bits) - language_id.N_SYMBOLS, :, 0]).sum(1)
    assert (p <= 1 + 1e-6).all()


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1000, dtype=np.uint64).astype(np.uint32)
    packed = token_blocks.pack(ids, bits)
    assert len(packed) == -(-1000 * bits // 8)
    for start, end in ((0, 1000), (13, 14), (500, 500), (999, 1000)):
        assert (token_blocks.unpack(packed, bits, start, end) == ids[start:end]).all()


def test_written_tokens_are_the_tokenizers(spark, documents, tmp_path):
    odd = ["It's  A\ttest\r\n42nd—ünḯ \x01 x\x01", None, "", " ", "<|endoftext|> a", "日本語 é z", "ΟΔΟΣ, ΟΔΟΣ"]
    rows = [(7 * k % 50, odd[k % len(odd)] if k % 3 else f"word{k} again") for k in range(50)]
    file = token_blocks.default_tokenizer_file()
    token_blocks.write_token_blocks(documents(*rows), f"{tmp_path}/blocks", file, block_tokens=20)
    tokenizer, start = Tokenizer.from_file(file), 0
    digests = sorted(map(tuple, token_blocks.token_digests(spark, f"{tmp_path}/blocks").collect()))
    read = {r.doc_id: r for r in token_blocks.read_token_blocks(spark, f"{tmp_path}/blocks").collect()}
    for (doc_id, text), digest in zip(sorted(rows, key=lambda r: r[0]), digests, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert digest == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert (read[doc_id].ids, read[doc_id].start) == (ids, start)
        start += len(ids)
    token_blocks.write_token_blocks(documents(*rows).where("false"), f"{tmp_path}/none", file)
    assert token_blocks.token_digests(spark, f"{tmp_path}/none").count() == 0


def test_repeated_passages(spark, documents, prose):
    def sentences(n):
        return " ".join(f"{' '.join(prose(8))}." for _ in range(n))

    passage, own = sentences(8), [sentences(6) for _ in range(8)]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]} {passage} {own[3]}", f"{own[4]}\n{passage}", own[5], None, "", "Yes. No. Yes."]
    docs = documents(*enumerate(texts), (3, own[5]))
    found = {r.doc_id: r for r in passages.drop_repeated_passages(docs).collect()}
    assert [found[k].n_removed for k in range(7)] == [0, 8, 8, 0, 0, 0, 0]
    assert found[1].text == f"{own[2]} {own[3]}" and found[2].text == f"{own[4]}\n"
    assert found[0].text == texts[0] and found[4].text is None and found[5].text == ""
    assert found[1].document == "own document"


def test_repeats_that_hold_few_whole_sentences(spark, documents, prose):
    inside, long, two = prose(49), f"{' '.join(prose(30))}.", f"{' '.join(prose(9))}. {' '.join(prose(9))}."
    own = [prose(60) for _ in range(6)]
    texts = [" ".join(own[k] + inside + own[k + 1]) for k in (0, 2)]
    texts += [f"{' '.join(own[4])}. {long} {two}", long, f"One more. {two} Another.", " ".join(inside[:24]), " ".join(["again"] * 90)]
    found = {r.doc_id: r for r in passages.drop_repeated_passages(documents(*enumerate(texts))).collect()}
    assert [found[k].n_removed for k in range(7)] == [0, 1, 0, 1, 2, 0, 1]
    left = found[1].text.split()
    assert left[:60] == own[2] and left[-60:] == own[3] and len(left) <= 60 + 24 + 60
    assert (found[3].text, found[4].text) == ("", "One more. Another.")
    assert found[6].text.split() == ["again"] * 25


def measured(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    places, inside = defaultdict(list), set()
    for k in range(len(words) - 7):
        places[tuple(words[k : k + 8])].append(k)
    for found in places.values():
        if len(found) > 1:
            inside.update(x for k in found for x in range(k, k + 8))
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_quality_measures(spark, documents, prose):
    run = prose(12)
    texts = [None, "", " ", "a" * 9, " ".join(run * 2), " ".join(run + prose(30) + run), "x y\n\nx y\n \nx  y\n# é|😀", " ".join("ab" * 30)]
    judged = quality_rules.judge(documents(*enumerate(texts))).collect()
    for r in judged:
        m = r.measures
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == measured(texts[r.doc_id])
        assert r.base_failed == (m.n_words < 20 or 100 * m.n_repeat_words > 30 * m.n_words)
        assert not (r.kept and r.base_failed)


def test_labels_for_learning_are_bounded(spark, documents):
    docs = documents(*((k, "text") for k in range(2000)), (None, "text"), (3, "again"))
    labels = spark.createDataFrame([*((k, k % 2) for k in range(2000)), (4, 1), (5, None), (None, 1)], "doc_id long, toxic int")
    every = toxicity.with_labels(docs, labels).select("doc_id", "toxic").collect()
    assert sorted(map(tuple, every)) == sorted([*((k, 1 if k == 4 else k % 2) for k in range(2000)), (3, 1)])
    assert 120 < toxicity.with_labels(docs, labels, 200).count() < 280
    assert toxicity.with_labels(docs, labels.limit(0)).count() == 0


def test_scores_prefer_target_texts(spark, documents, prose):
    target = [(k, " ".join(["alpha beta gamma"] * 5)) for k in range(10)]
    docs = documents(*target, *[(k, " ".join(prose(15))) for k in range(10, 40)], (50, None), (51, "?"))
    scored = {r.doc_id: r for r in lm_scoring.score_by_difference(docs, documents(*target)).collect()}
    assert min(scored[k].score for k in range(10)) > max(scored[k].score for k in range(10, 40))
    assert (scored[50].n_tokens, scored[50].score, scored[51].score) == (0, 0.0, 0.0)
    assert scored[0].corpus_loss - scored[0].target_loss == pytest.approx(scored[0].score)


@pytest.mark.parametrize("frequent", [0, 2, 1000])
def test_losses_are_those_of_plain_counts(spark, documents, frequent):
    texts = ["a b a c", "a b d", "a a e e f", "c b a", "c b a", None]
    target = texts[:2]
    scored = lm_scoring.score_by_difference(documents(*enumerate(texts)), documents(*enumerate(target)), frequent).collect()
    counts = Counter(" ".join(t or "" for t in texts).split())
    often = {"a", "b"} if frequent == 2 else set(counts) if frequent else set()

    def pairs(text):
        known = [w if w in often else None for w in (text or "").split()]
        return list(zip([None, *known], known, strict=False))

    def model(learned):
        """Bits of a text, by Witten-Bell smoothing from plain dictionaries."""
        seen = Counter(p for t in learned for p in pairs(t))
        alone = Counter()
        for (_, w), n in seen.items():
            alone[w] += n
        others = Counter(w for t in learned for w in (t or "").split() if w not in often)
        n_others = len(set(counts) - often)

        def chance(table, w, shorter):
            total, kinds = sum(table.values()), len(table)
            return table[w] / (total + kinds) if table.get(w) else (kinds / (total + kinds) if total else 1) * shorter

        def bits(text):
            total = 0.0
            for before, w in pairs(text):
                after = {b: n for (a, b), n in seen.items() if a == before}
                total -= np.log2(chance(after, w, chance(alone, w, 1 / (len(often) + 1))))
            for w in (text or "").split():
                if w not in often:
                    total -= np.log2((others[w] + len(others) / n_others) / (sum(others.values()) + len(others)))
            return total

        return bits

    target_bits, corpus_bits = model(target), model(texts)
    for r in scored:
        n = len((texts[r.doc_id] or "").split())
        assert r.n_tokens == n
        assert r.target_loss * n == pytest.approx(target_bits(texts[r.doc_id]), rel=1e-5)
        assert r.corpus_loss * n == pytest.approx(corpus_bits(texts[r.doc_id]), rel=1e-5)


def test_mix_meets_targets(spark, documents):
    rows = [(k, "w " * (k % 17), None, ["a", "b", "c", None][min(3, k * k % 7)]) for k in range(900)]
    rows += [(1000, None, None, "a"), (1001, "", None, "empty")]
    mixed = mixing.with_copies(documents(*rows)).select("doc_id", "size", "source", "source_size", "target", "copies")
    found = mixed.collect()
    assert sorted(map(str, found)) == sorted(map(str, mixed.collect()))
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert 0 <= r.copies <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
    free, rest = {"a": 5, "b": 2, "c": 1, "empty": 5, None: 2}, sum(sizes.values())
    assert rest == pytest.approx(sum(targets.values()))
    while over := [s for s in free if rest * free[s] / sum(free.values()) > 3 * sizes[s]]:
        for s in over:
            assert targets[s] == 3 * sizes[s]
            rest, free = rest - 3 * sizes[s], {k: w for k, w in free.items() if k != s}
    for s, weight in free.items():
        assert targets[s] == pytest.approx(rest * weight / sum(free.values()))
    assert all(abs(taken[s] - targets[s]) <= 34 for s in targets)
    docs = documents(*rows)
    mix = mixing.mix_documents(docs)
    assert mix.columns == docs.columns and mix.count() == sum(r.copies for r in found)
    assert mixing.mix_documents(docs.where("false")).count() == 0


def test_token_ledger_counts_once(spark, documents, tmp_path):
    docs = documents((1, "a b c", "en", "x"), (2, "d e", "en", "x"), (3, None, None, None))
    counted = token_counts.count_tokens(docs, token_blocks.default_tokenizer_file(), "v1")
    ledger = str(tmp_path / "ledger")
    for _ in range(2):
        token_counts.commit_batch(token_counts.signed(counted, 1), ledger, "first")
    assert sorted(map(str, token_counts.totals(spark, ledger).collect())) == sorted(
        map(str, spark.createDataFrame([("x", "en", "v1", 2, 5), (None, None, "v1", 1, 0)], token_counts.SUMS_DDL).collect())
    )
    token_counts.commit_batch(token_counts.revisions(counted.where("doc_id = 2"), counted.where("false")), ledger, "second")
    token_counts.commit_batch(token_counts.signed(counted.where("doc_id = 3"), -1), ledger, "third")
    assert [tuple(r) for r in token_counts.totals(spark, ledger).collect()] == [("x", "en", "v1", 1, 3)]



def test_encoder_gives_the_tokenizers_ids():
    """The texts are made up for the test."""
    file = token_blocks.default_tokenizer_file()
    texts = ["it's 'S \"'s'", "", " ", "ab1234-56", "É" * 9, "x" * 1_100_000, "ab Cd, " * 300_000, "a\x00b\x1cc\x85d�", "1² ½x", "<|endoftext|>a"]
    texts += [f"A{chr(c)}b{chr(c)} {chr(c)}" for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    others = file.replace("word_bpe_49k", "byte_bpe_50k")
    for name, known in ((file, 1_000_000), (file, 2_000), (others, 1_000_000)):
        encoder, plain = token_blocks.TextEncoder(name, known), Tokenizer.from_file(name)
        some = texts if name == file else texts[:400]
        for ids, true in zip(encoder.encode_all(some), plain.encode_batch_fast(some, add_special_tokens=False), strict=True):
            assert ids.tolist() == true.ids
