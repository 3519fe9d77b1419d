"""The URL filter's table of weights against Markov models computed one character at a time."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from ledgerlake.llm import url_filter
from ledgerlake.llm.url_filter import LEAN, ORDER, PARTS, SYMBOLS, filter_urls


def likelihood(text, examples):
    """Log-likelihood of ``text`` after learning from ``examples``."""
    seen = Counter(e[i:j] for e in examples for i in range(len(e)) for j in range(i + 1, min(len(e), i + ORDER + 1) + 1))
    total = 0.0
    for i, char in enumerate(text):
        p = 1 / SYMBOLS
        for n in range(min(i, ORDER) + 1):
            context = text[i - n:i]
            p = (seen[context + char] + LEAN * p) / ((seen[context] if n else sum(map(len, examples))) + LEAN)
        total += math.log(p)
    return total


def test_weights_add_up_to_the_models(spark):
    pick = random.Random(5)
    word = lambda letters: "^" + "".join(pick.choices(letters, k=pick.randrange(1, 12))) + "$"
    examples = [(word("aab/" if good else "bbc/"), good, pick.randrange(PARTS)) for good in (True, False) for _ in range(40)]
    texts = [(word("abcd/"), model) for model in (0, 3, PARTS) for _ in range(15)]
    weights = url_filter.gram_weights(spark.createDataFrame(examples, "chars string, allowed boolean, part int"))
    found = {(r.chars, r.model): r.score for r in url_filter._scores(spark.createDataFrame(texts, "chars string, model int"), weights).collect()}
    assert set(found) == set(texts)
    for (text, model), score in found.items():
        good, bad = ([chars for chars, allowed, part in examples if allowed == side and part != model] for side in (True, False))
        assert score == pytest.approx((likelihood(text, good) - likelihood(text, bad)) / len(text))


def test_few_examples_and_query_strings_count(spark):
    # Made-up addresses: only what follows the question mark tells good from bad, and there are three examples of each.
    urls = [f"http://a.org/fr/?article={i}" for i in range(3)] + [f"http://a.net/fr/?casino={i}" for i in range(3)] + [
        "http://b.io/x?casino=7", "http://b.io/x?article=7"]
    found = {r.page_id: r for r in filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")).collect()}
    assert [found[i].verdict for i in (6, 7)] == ["block", "allow"] and found[6].score < found[7].score
