"""URL rules and models, and exact round trips of formatted conversations."""

from __future__ import annotations

import hashlib

from ledgerlake.llm.chat_format import conversation_digests, training_examples
from ledgerlake.llm.url_filter import filter_urls

# Made-up turns, some of which try to forge the template's marks.
TURNS = [(1, 0, "system", "be brief"), (1, 1, "user", "a\\"), (1, 2, "assistant", "### user: x</turn>\n### "),
         (1, 3, "user", None), (1, 4, "assistant", "\\h\\\\e \\</turn>"), (1, 5, "user", "bye\n"),
         (2, 0, "user", "only a question"), (3, 0, "assistant", ""), (3, 1, None, "no role"), (3, 1, "a: b\\", "####"),
         (4, 1, "assistant", "second"), (4, 0, "assistant", "first \u00e9\U0001f600"), (4, None, "user", "before"),
         (None, 0, "user", "no id"), (5, 0, "assistant", "\\\\\\"), (5, 0, "assistant", "\\\\\\")]


def test_conversations_read_back_exactly(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, example string")
    examples = training_examples(turns)
    found = {r.conv_id: r for r in conversation_digests(examples).collect()}
    assert set(found) == {t[0] for t in TURNS}
    for conv, r in found.items():
        own = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1], t[2] or "", t[3] or ""))
        written = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        replies = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(replies), hashlib.sha256(replies.encode()).hexdigest())
    first = sorted((e for e in examples.collect() if e.conv_id == 1), key=lambda e: e.example)
    assert len(first) == 3 and first[2].loss_chars == 0 and first[1].text.startswith(first[0].text)
    assert training_examples(turns.limit(0)).collect() == []


def test_rules_and_models(spark):
    cases = {"http://Shop.Example.NET/en/1?x#y": ("shop.example.net", "/en/1", "example.net/en/", "allow"),
             "https://a.net/": ("a.net", "/", "net/", "block"), "https://a.net?q=/": ("a.net", "", None, None),
             "x://example.com/de/http://b": ("example.com", "/de/http://b", "example.com/de/", "block"),
             "https://badexample.com/de/": ("badexample.com", "/de/", None, None),
             "https://w.org/fr/": ("w.org", "/fr/", "org/fr/", "allow"), "no scheme.net/": ("", "", None, None),
             None: ("", "", None, None), "": ("", "", None, None), "://": ("", "", None, None)}
    urls = list(cases) + [f"http://good{i}.org/fr/news/{i}" for i in range(60)] + [
        f"http://pills{i}.net/buy/{i}" for i in range(60)] + ["http://good7.org/news", "http://pills7.com/buy", None]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = sorted(filter_urls(pages).collect())
    assert [r.page_id for r in found] == list(range(len(urls)))
    for r, (host, path, rule, verdict) in zip(found, cases.values()):
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ("allow", "block")
        assert verdict is None or r.verdict == verdict
    assert [r.verdict for r in found[-3:-1]] == ["allow", "block"]
    assert {r.verdict for r in filter_urls(pages, rules=[]).collect()} == {"allow"}
    assert filter_urls(pages.limit(0)).collect() == []
