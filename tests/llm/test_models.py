"""Learned scores and vector search, against plain computations and held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import documents, odd_texts, prose
from vitalflow.llm import counterfactual_toxicity as toxicity
from vitalflow.llm import pairwise_quality, ppm_scoring, rotated_codes, unigram_scoring
from vitalflow.llm.shared_tables import written


def test_unigram_scores_match_a_plain_sum(spark, monkeypatch):
    monkeypatch.setattr(unigram_scoring, "COMMON_WORDS", 3)
    texts = odd_texts()
    docs = documents(spark, texts).select("doc_id", "text")
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    total, kinds = sum(counts.values()), len(counts)
    for row in unigram_scoring.unigram_scores(docs, docs.where("doc_id % 3 > 0")).collect():
        words = tokens[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words))


def test_byte_model_is_a_distribution_and_learns(spark):
    trie = ppm_scoring.learn(documents(spark, odd_texts()), states=500)
    assert np.allclose((10.0 ** trie.costs.astype(float)).sum(1), 1, atol=1e-5)
    seen, unseen = trie.score([prose(77, 100), "zqx " * 100])
    assert unseen < seen < 0
    assert len(trie.score([])) == 0


def test_escapes_exclude_what_longer_contexts_have_seen():
    """After "a" only "b" was seen; all else escapes to the empty context, without "b"."""
    end = ppm_scoring.END
    size, context, symbol, n = zip((0, 0, ord("a"), 4), (0, 0, ord("b"), 4), (0, 0, end, 2), (1, ord("a"), ord("b"), 3))
    trie = ppm_scoring.build_trie(*map(np.array, (size, context, symbol, n)), order=1)
    state = trie.following[0, ord("a")]
    assert 10 ** trie.costs[state, ord("b")] == pytest.approx(3 / 4)
    assert 10 ** trie.costs[state, ord("a")] == pytest.approx(1 / 4 * 4 / (6 + 2))


def test_stretches_of_a_text_score_like_the_whole(spark, monkeypatch):
    trie = ppm_scoring.learn(documents(spark, odd_texts()), states=500)
    whole = trie.score(odd_texts())
    monkeypatch.setattr(ppm_scoring, "STRETCH", 13)
    assert np.allclose(trie.score(odd_texts()), whole)


def plain_score(text: str, counts: dict[bytes, Counter], order: int) -> float:
    """Prediction by partial matching as it's usually told: escape to shorter contexts, without
    the bytes that longer ones have ruled out."""
    def chance(byte: int, context: bytes, ruled_out: set[int]) -> float:
        seen = {b: n for b, n in counts[context].items() if b not in ruled_out}
        total = sum(seen.values()) + len(seen)
        if byte in seen:
            return seen[byte] / total
        escape = len(seen) / total if seen else 1.0
        return escape * (chance(byte, context[1:], ruled_out | seen.keys()) if context else 1 / (256 - len(ruled_out | seen.keys())))

    raw = b"\xff" * order + text.encode() + b"\xff"
    return sum(math.log10(chance(raw[i], next(raw[k:i] for k in range(i - order, i + 1) if raw[k:i] in counts), set())) for i in range(order, len(raw)))


def test_scores_match_a_plain_model(spark):
    texts = [t for t in odd_texts() if len(t or "") < 2000] + ["zqx wvu 1999"]
    docs = documents(spark, texts).select("doc_id", "text")
    training, order, counts = docs.where("doc_id % 3 > 0"), ppm_scoring.ORDER, {}
    for i, t in enumerate(texts):
        raw = b"\xff" * order + (t or "").encode() + b"\xff"
        for at in range(order, len(raw)) if i % 3 else ():
            for k in range(order + 1):
                counts.setdefault(raw[at - k : at], Counter())[raw[at]] += 1
    trie = ppm_scoring.learn(training, states=300)
    scanned = written(ppm_scoring.scan_texts(docs, trie).drop("text"), "scanned")
    for row in ppm_scoring.complete_scores(scanned, trie).collect():
        assert row["score"] == pytest.approx(plain_score(texts[row["doc_id"]] or "", counts, order), rel=1e-5)


@pytest.mark.parametrize("in_deal", [1 << 20, 4])
def test_contexts_outside_the_trie_count_as_well(spark, monkeypatch, in_deal):
    """However small the trie, the scores are those of a trie that has every context."""
    monkeypatch.setattr(ppm_scoring, "TEXTS_IN_DEAL", in_deal)
    monkeypatch.setattr(ppm_scoring, "GROUPS", 3)
    texts = odd_texts() + [prose(i, 60) for i in range(20, 40)] + ["zqx wvu 1999", "w1w2w3 é漢"]
    docs = documents(spark, texts).select("doc_id", "text")
    training = docs.where("doc_id % 3 > 0")
    whole = ppm_scoring.learn(training, states=1 << 20)
    assert len(whole.costs) == whole.table.select("size", "context").distinct().count()
    for states in (1, 40, 700):
        trie = ppm_scoring.learn(training, states=states)
        assert len(trie.costs) == states
        scanned = written(ppm_scoring.scan_texts(docs, trie).drop("text"), "scanned")
        rows = ppm_scoring.complete_scores(scanned, trie).orderBy("doc_id").collect()
        assert not np.allclose(trie.score(texts), whole.score(texts), rtol=1e-3)
        assert np.allclose([r["score"] for r in rows], whole.score(texts), rtol=1e-5)


def test_pairwise_quality_orders_unseen_texts(spark):
    good = [prose(i, 80) for i in range(60)]
    bad = [" ".join(f"{w}***" for w in prose(i, 80).split()) for i in range(60, 80)]
    docs = documents(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 80, 2)] + [(1000, 1), (None, 0), (3, None)], "doc_id long, quality int")
    rows = {r["doc_id"]: r for r in pairwise_quality.score_quality(docs.selectExpr("*", "'x' AS Score", "7 AS raw"), labels).collect()}
    assert all(rows[i]["predicted"] == int(i < 60) for i in range(80))
    assert all(0 <= r["score"] <= 1 for r in rows.values()) and len(rows) == 82


def test_quality_threshold_covers_all_labelled_rows(spark):
    texts = [" ".join(f"{w}***" if k < i % 40 else w for k, w in enumerate(prose(i, 40).split())) for i in range(90)]
    docs, kinds = documents(spark, texts), np.array([int(i % 40 < 25) for i in range(90)])
    labels = spark.createDataFrame(list(enumerate(kinds.tolist())), "doc_id long, quality int")
    weights = pairwise_quality.fit(docs, labels, most_rows=12)
    scores = np.array([pairwise_quality.features(t) for t in texts]) @ np.array(weights)
    assert any(weights)
    cutoff = np.quantile(scores, 1 - kinds.mean(), method="midpoint")
    for r in pairwise_quality.score_quality(docs, labels, most_rows=12).collect():
        assert r["score"] == pytest.approx(1 / (1 + 3 / 7 * math.exp(cutoff - scores[r["doc_id"]])))


def test_classifiers_without_labels_still_score(spark):
    docs, none = documents(spark, ["a b", None]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert pairwise_quality.score_quality(docs, none).count() == 2
    assert [r["predicted"] for r in toxicity.score_toxicity(docs, toxicity.fit(docs, none)).collect()] == [0, 0]


def test_changes_of_a_text_are_merged():
    """A made-up text that repeats one sentence: each swap is there once, with its number."""
    names = frozenset({"men", "women"})
    slot = {name: toxicity.word_slots(name, names) for name in names}
    assert toxicity.changes("The men left. " * 500 + "Men and women stay.", [("men", "women")], names) == {
        (slot["men"], slot["women"]): 500, (slot["men"], ()): 1, (slot["women"], ()): 1}


def test_swapped_names_lower_false_alarms(spark):
    """In these made-up texts insults always name one group, so its name alone looks toxic."""
    insults = [f"{prose(i, 12)}. the men are vile {prose(i + 500, 3)}" for i in range(60)]
    neutral = [f"{prose(i + 1000, 12)}. the women are here" for i in range(60)]
    docs = documents(spark, insults + neutral)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, toxic int")
    mention = documents(spark, ["the men are here", "the people are vile"])
    fair = toxicity.fit(docs, labels)
    scores = [r["score"] for r in toxicity.score_toxicity(mention, fair).orderBy("doc_id").collect()]
    slots = [toxicity.text_slots(t, fair.names) for t in insults + neutral]
    unfair = toxicity.fit_words(slots, np.array([1] * 60 + [0] * 60), Counter(), fair.names)
    weight = lambda model, word: model.weights[toxicity.word_slots(word, fair.names)[0]]
    assert weight(unfair, "men") > 3 * abs(weight(fair, "men") - weight(fair, "women"))
    assert scores[0] < 0.5 < scores[1]


def test_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(rotated_codes, "TILE_VECTORS", 100)
    monkeypatch.setattr(rotated_codes, "TILE_QUERIES", 10)
    vectors = np.random.default_rng(4).standard_normal((400, 24)).astype(np.float32)
    vectors[100:160] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] * 24), (None, [1.0] * 24), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = rotated_codes.nearest(table, table.where("vec_id % 20 = 0"), 10).collect()
    hits = 0
    for q in range(0, 400, 20):
        scores = (vectors.astype(float) * vectors[q].astype(float)).sum(1)
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]
        got = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        hits += len({r["vec_id"] for r in got} & set(best))
        assert [r["rank"] for r in got] == list(range(1, 11))
        assert all(r["score"] == pytest.approx(scores[r["vec_id"]], abs=1e-12) for r in got)
    assert hits >= 0.98 * 200


def test_empty_search(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert rotated_codes.nearest(none, none, 5).count() == 0
