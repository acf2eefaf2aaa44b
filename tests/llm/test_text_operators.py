"""Operators on single texts and on pairs of texts, against brute-force versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, odd_texts, prose
from vitalflow.functions.evaluation import once
from vitalflow.llm import byte_bpe, quality_rules, shingle_join, source_mix, substring_dedup, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_quality_counts_match_a_plain_count(spark):
    texts = odd_texts()
    found = {r["doc_id"]: r for r in quality_rules.verdicts(documents(spark, texts, extra=True)).collect()}
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        covered = {k + j for k, w in enumerate(windows) if w in often for j in range(5)}
        row = found[i]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert (row["n_symbols"], row["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert row["n_repeat_words"] == len(covered)
        assert row["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_quality_limits_follow_the_group(spark):
    """One source is full of symbols by nature; only the other rejects them."""
    plain = [" ".join(f"a{i}b{k}" for k in range(20)) for i in range(250)]
    tables = [" | ".join(f"c{i}d{k}" for k in range(20)) for i in range(250)]
    docs = documents(spark, plain + tables + [tables[0] + " x"], ["prose"] * 250 + ["tables"] * 250 + ["prose"])
    kept = {r["doc_id"] for r in quality_rules.keep_good(docs).collect()}
    assert kept == set(range(500))


def test_merged_sketches_equal_one_over_all_rows(spark):
    rows = quality_rules.measured(documents(spark, odd_texts()))
    parts = [quality_rules.sketches(rows.where(F.col("doc_id") % 2 == k)) for k in (0, 1)]
    assert sorted(quality_rules.merged(*parts).collect()) == sorted(quality_rules.sketches(rows).collect())


def test_encoding_round_trip(spark):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    ids = once(documents(spark, odd_texts(), extra=True), byte_bpe.encode(spark, F.col("text"), path), "ids")
    for row in ids.withColumn("raw", byte_bpe.decode(spark, F.col("ids"), path)).collect():
        assert row["raw"] == (row["text"] or "").encode()


def test_one_worker_encodes_and_decodes(spark):
    """The stage of the corpus pipeline gives what both operators give, and a task has one Python worker."""
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    docs = documents(spark, odd_texts(), extra=True).select("doc_id", "text", F.lit("en").alias("lang"), F.lit("web").alias("source"))
    wanted = {r["doc_id"]: r["ids"] for r in docs.select("doc_id", byte_bpe.encode(spark, F.col("text"), path).alias("ids")).collect()}
    staged = corpus_pipeline.encode_tokens(spark, docs, "")
    assert staged._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython") == 1
    rows = staged.collect()
    assert {r["doc_id"]: r["token_ids"] for r in rows} == wanted
    assert all(r["round_trip"] and r["n_tokens"] == len(r["token_ids"]) // 4 for r in rows)


def test_cut_texts_encode_like_whole_ones(monkeypatch):
    """White space of any kind is cut out where it's long; here that's three characters."""
    monkeypatch.setattr(byte_bpe, "_LONG_SPACE", re.compile(byte_bpe._LONG_SPACE.pattern.replace("10000", "3")))
    ranks = byte_bpe.read_ranks(tokenizer("byte_bpe_multi_50k.tiktoken"))
    draw = random.Random(3)
    for _ in range(4000):
        text = "".join(draw.choice("ab1 '\n\t é漢_!.  \n\x1c\u3000\x85") for _ in range(draw.randrange(30)))
        whole = byte_bpe.encoding(ranks).encode_ordinary(text)
        assert np.frombuffer(byte_bpe.encode_text(ranks, text, 3), "<u4").tolist() == whole


@pytest.mark.parametrize("text", [" ", "\n", "a", " \n", "\u3000"])
def test_very_long_runs_encode_and_decode(text):
    ranks = byte_bpe.read_ranks(tokenizer("byte_bpe_multi_50k.tiktoken"))
    for long in (text * 1_500_000, f"a {text * 1_500_000}b"):
        ids = np.frombuffer(byte_bpe.encode_text(ranks, long), "<u4").tolist()
        assert byte_bpe.encoding(ranks).decode_bytes(ids) == long.encode()


def test_token_counts_match_the_library(spark):
    path = tokenizer("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = [*odd_texts(), "a<|endoftext|>b", "<|endoftext|>", "x" * 5000]
    counted = documents(spark, texts).select("doc_id", token_counts.count_tokens(spark, F.col("text"), path).alias("n"))
    for row in counted.collect():
        assert row["n"] == len(library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids)


def test_remembered_words_are_bounded(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 3)
    with open(tokenizer("byte_bpe_50k.json"), "rb") as file:
        counter = token_counts.MergeCounter(file.read())
    assert [counter.text("a bb ccc dddd eeeee " + "x" * 1000) for _ in range(2)] == [counter.text("a bb ccc dddd eeeee ") - 1 + counter.text(" " + "x" * 1000)] * 2
    assert len(counter.words) <= 3 and max(map(len, counter.words)) <= token_counts.REMEMBERED_CHARS


def plain_repeats(texts: list[str | None]) -> list[tuple[list[bytes], set[int]]]:
    """The words of each text, and the places of those that an earlier text has."""
    words = [(t or "").encode().split() for t in texts]
    first: dict[tuple, int] = {}
    for i, w in enumerate(words):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    return [(w, {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}) for i, w in enumerate(words)]


@pytest.mark.parametrize("block", [1, 5_000, 1 << 20])
def test_repeated_passages_match_a_plain_search(spark, monkeypatch, block):
    """Whether texts share a block or not; one 5-word phrase is in every second text among other words."""
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", block)
    phrase, shared = "of the people by the", prose(900, 30)
    texts = odd_texts() + [f"{prose(i, 20, 50)} {phrase if i % 2 else ''} {prose(i + 99, 20, 50)} {shared if i % 5 == 0 else ''}" for i in range(100, 160)]
    wanted = plain_repeats(texts)
    docs = documents(spark, texts, extra=True).selectExpr("*", "9 AS result", "8 AS n_words", "7 AS block").repartition(3)
    rows = substring_dedup.drop_repeats(docs).collect()
    assert len(rows) == len(texts) and rows[0]["result"] == 9 and rows[0]["block"] == 7
    for row in rows:
        w, gone = wanted[row["doc_id"]]
        assert row["kept_text"].encode() == b" ".join(x for k, x in enumerate(w) if k not in gone)
        assert (row["n_words"], row["n_removed"]) == (len(w), len(gone))
        assert all(r["stop"] - r["start"] >= 13 for r in row["repeats"])
        assert {k for r in row["repeats"] for k in range(r["start"], r["stop"])} == gone
        assert all(a["stop"] < b["start"] for a, b in zip(row["repeats"], row["repeats"][1:]))


def test_rows_without_or_with_equal_ids_repeat_nothing(spark):
    text = prose(1, 40)
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (None, text), (6, text)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in substring_dedup.drop_repeats(docs).collect()) == [(0, 0), (0, 0), (5, 0), (5, 0), (6, 40)]


def test_similar_groups_match_all_pairs(spark):
    texts = odd_texts()
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = shingle_join.similarity_classes(documents(spark, texts, extra=True)).collect()
    assert {tuple(r) for r in found} == {(i, len(sets[i]), group[i]) for i in range(len(texts))}


def test_large_group_of_near_copies_is_one_class(spark):
    """A chain in which only neighbours are similar, so that most pairs aren't."""
    words = [f"v{k}" for k in range(700)]
    texts = [" ".join(words[5 * i : 5 * i + 100]) for i in range(100)]
    assert {r["component_id"] for r in shingle_join.similarity_classes(documents(spark, texts)).collect()} == {0}


def test_groups_of_copies_edited_more_and_less_match_all_pairs(spark):
    """Copies on both sides of the limit, so that many meet their group without a link."""
    draw, texts = random.Random(4), []
    for base in (prose(20, 120), prose(21, 60)):
        for copy in range(70):
            words = base.split()
            for place in draw.sample(range(len(words)), copy % 8):
                words[place] = draw.choice(["x", "y", f"own{len(texts)}"])
            texts.append(" ".join(words[copy % 3 :]))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = shingle_join.similarity_classes(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_words(spark, texts):
    docs = documents(spark, texts)
    n = len(texts)
    assert quality_rules.verdicts(docs).count() == n
    assert substring_dedup.drop_repeats(docs).count() == n
    assert shingle_join.similarity_classes(docs).count() == n
    assert source_mix.document_copies(docs).count() == n


def test_mix_reaches_its_targets(spark):
    draw = random.Random(9)
    sources = [draw.choice(["a", "a", "a", "b", "c", None]) for _ in range(600)]
    texts = ["word " * draw.randrange(1, 60) for _ in sources]
    docs = documents(spark, texts, sources)
    rows = source_mix.document_copies(docs).collect()
    total = sum(r["size"] for r in rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        source = sources[r["doc_id"]]
        sizes[source] += r["size"]
        taken[source] += r["taken"]
        targets[source] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    want, open_ = dict.fromkeys(weights, 0.0), set(weights)
    while True:  # share by weight; who is above the limit stays there
        level = (total - sum(want[s] for s in weights if s not in open_)) / sum(weights[s] for s in open_)
        over = {s for s in open_ if level * weights[s] > 3 * sizes[s]}
        want |= {s: 3.0 * sizes[s] if s in over else level * weights[s] for s in open_}
        if not over:
            break
        open_ -= over
    for source in weights:
        assert targets[source] == pytest.approx(want[source])
        assert abs(taken[source] - want[source]) <= 60
    assert sorted(source_mix.document_copies(docs).collect()) == sorted(rows)
    assert source_mix.mix_documents(docs).count() == sum(r["copies"] for r in rows)
