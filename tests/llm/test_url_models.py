"""Verdicts on URLs: rules against a plain version, the models by accuracy."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from vitalflow.llm import url_models

ODD = [
    None, "", "example.org/es/", "https://", "http://ORG/x", "http://org", "http://Sub.Example.ORG/es/2?x=/de/#f", "http://a.com/fr/1",
    "http://a.com/de/1#://", "ftp://notorg/x", "http://example.org/en/1?", "http://example.org/en/2", "http://example.org:80/es/", "x://com?/fr/",
    "http://É.org/é\n/es/", "http://com/de/" + "long" * 50_000, "http://com/fr/\0", "http://com/fr/\0",
]


def plain(url: str | None) -> tuple[str, str, str | None]:
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = []
    for _, rule in url_models.RULES:
        of, start = rule[: rule.index("/")], rule[rule.index("/") :]
        if (host == of or host.endswith("." + of)) and path.startswith(start):
            fits.append(rule)
    return host, path, max(fits, key=len, default=None)


def test_rules_match_a_plain_version(spark):
    pages = spark.createDataFrame([(i, u, "a", "b") for i, u in enumerate(ODD)], "page_id long, url string, Host string, rule string")
    rows = url_models.judge(pages).collect()
    assert len(rows) == len(ODD) and rows[0].asDict().keys() == {"page_id", "url", "host", "path", "rule", "verdict"}
    verdicts = {rule: verdict for verdict, rule in url_models.RULES}
    for r in rows:
        assert (r["host"], r["path"], r["rule"]) == plain(ODD[r["page_id"]])
        assert r["verdict"] == verdicts[r["rule"]] if r["rule"] else r["verdict"] in ("allow", "block")


def test_urls_like_blocked_ones_are_blocked(spark):
    """Hosts of two made-up kinds; the rules know one path of each, and the models judge the rest."""
    draw = random.Random(4)
    good = [f"https://{draw.choice(['library', 'museum', 'school'])}{draw.randrange(99)}.net/{draw.choice('ab')}/{draw.randrange(999)}" for _ in range(600)]
    bad = [f"https://{draw.choice(['casino', 'jackpot', 'betting'])}{draw.randrange(99)}.net/{draw.choice('cd')}/{draw.randrange(999)}" for _ in range(600)]
    pages = spark.createDataFrame([(u,) for u in good + bad], "url string")
    judged = url_models.judge(pages, [("allow", "net/a/"), ("block", "net/c/")]).where("rule IS NULL").collect()
    right = [(r["verdict"] == "allow") == any(w in r["url"] for w in ("library", "museum", "school")) for r in judged]
    assert len(right) > 400 and sum(right) > 0.95 * len(right)


@pytest.mark.parametrize("urls", [[], [None], ["http://x.net/"], ["http://org/a", "http://org/b"]])
def test_without_examples_of_both_kinds_all_other_urls_pass(spark, urls):
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert all(r["verdict"] == "allow" for r in url_models.judge(pages).collect())


def test_smoothed_probabilities_sum_to_one():
    counts = np.zeros((url_models.KINDS,) * (url_models.ORDER + 1))
    counts[0, 0, 0, 5], counts[0, 0, 5, 6], counts[3, 4, 5, 6] = 3, 2, 7
    likely = url_models.smoothed(counts)
    assert np.allclose(likely.sum(-1), 1)
    assert likely[0, 0, 0, 5] > likely[1, 1, 1, 5] > 0
