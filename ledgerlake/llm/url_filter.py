"""Allows or blocks URLs by host and path rules and, where no rule fits, by two character language models.

URLs that a rule decides are the examples: one model learns the allowed, one
the blocked. Both are variable-order Markov models over the whole URL, in which
the estimate after a longer context leans on that after the next shorter one.
The difference of a URL's two log-likelihoods is a sum of one weight for each
of its substrings, so the models become a single table of weights. A URL is
blocked if its mean difference per character lies below a threshold. The
threshold is calibrated by cross-validation: the examples are dealt into parts,
and those of each part are scored by models that learned from the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.operators.joins import broadcast_if_small

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# (verdict, host and its subdomains, start of the path)
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
         ("allow", "org", "/fr/")]
ORDER = 3  # characters of context at most
LEAN = 2.0  # weight of the shorter context's estimate, in observations
# Characters that a URL is reduced to, with marks for its start, its end and all other characters.
ALPHABET = LOWER + "0123456789" + "./_%?#=&:-" + "^$~"
SYMBOLS = len(ALPHABET)
PARTS = 5  # parts of the examples in cross-validation


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as (rule, verdict); null if none fits."""
    tests = [F.when(((host == h) | F.endswith(host, F.lit("." + h))) & F.startswith(path, F.lit(p)),
                    F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
             for verdict, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*tests, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _symbols(url: Column) -> Column:
    """What follows ``://`` in a small alphabet between a start and an end mark; empty for null URLs and those without it."""
    at = F.instr(url, "://")
    text = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    return F.concat(F.lit("^"), F.regexp_replace(F.lower(text), "[^a-z0-9./_%?#=&:-]", "~"), F.lit("$"))


def _grams(chars: str) -> Column:
    """All substrings of 1 to ORDER + 1 characters."""
    return F.explode(F.flatten(F.transform(F.sequence(F.lit(1), F.length(chars)), lambda i: F.array(*[
        F.when(i > n, F.substring(chars, i - n, F.lit(n + 1))) for n in range(ORDER + 1)]))))


def gram_weights(examples: DataFrame, parts: int = PARTS) -> DataFrame:
    """(model, gram, weight) from examples (chars, allowed, part): what each substring adds to the log-likelihood difference.

    Model ``m`` learns from all examples but those of part ``m``, and the model
    numbered ``parts`` from all. Where a context was seen without the character
    that follows, both estimates fall by a factor that depends on the context
    alone. That factor is booked on the context, and a seen character adds its
    difference to it.
    """
    by_part = examples.select("allowed", "part", _grams("chars").alias("gram")).where("gram is not null").groupBy("gram", "part").agg(
        F.count_if("allowed").alias("a"), F.count_if(~F.col("allowed")).alias("b"))
    learn = F.explode(F.filter(F.sequence(F.lit(0), F.lit(parts)), lambda m: m != F.col("part")))
    # Every character has a weight, seen or not, as all characters follow the empty context.
    unseen_too = examples.sparkSession.range(parts + 1).select(
        F.explode(F.split(F.lit(ALPHABET), "")).alias("gram"), F.lit(0).alias("a"), F.lit(0).alias("b"), F.col("id").cast("int").alias("model"))
    counts = stored(by_part.select("gram", "a", "b", learn.alias("model")).unionByName(unseen_too).groupBy("model", "gram").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b")), "url_grams")
    # One row for each model.
    totals = {r.model: r for r in counts.where("length(gram) = 1").groupBy("model").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).collect()}
    every = lambda side: F.coalesce(*[F.when(F.col("model") == m, float(t[side])) for m, t in totals.items()], F.lit(0.0))
    # Each gram's suffixes, shortest first, with the context that each follows.
    lookups = F.explode(F.flatten(F.transform(F.sequence(F.lit(1), F.length("gram")), lambda n: F.array(
        F.struct(n.alias("n"), F.lit(1).alias("whole"), F.expr("gram").substr(F.length("gram") - n + 1, n).alias("key")),
        F.struct(n.alias("n"), F.lit(0).alias("whole"),
                 F.expr("gram").substr(F.length("gram") - n + 1, n - 1).alias("key"))))))
    found = (counts.select("model", "gram", lookups.alias("l")).select("model", "gram", "l.*")
             .join(counts.withColumnRenamed("gram", "key"), ["model", "key"], "left")
             .select("model", "gram", "n", "whole", *[F.coalesce(F.when(F.col("key") == "", every(c)), c, F.lit(0)).alias(c) for c in "ab"]))
    chains = found.groupBy("model", "gram").agg(F.array_sort(F.collect_list(F.struct("n", "whole", "a", "b"))).alias("s"))

    def chance(side: str, longest: Column) -> Column:
        """Estimate of the last character after the context that the ``longest`` suffix gives it."""
        return F.aggregate(F.sequence(F.lit(1), longest), F.lit(1 / SYMBOLS), lambda p, n: (
            F.get("s", 2 * n - 1)[side] + LEAN * p) / (F.greatest(F.get("s", 2 * n - 1)[side], F.get("s", 2 * n - 2)[side]) + LEAN))

    size = F.length("gram")
    shorter = lambda side: F.when(size > 1, chance(side, F.greatest(size - 1, F.lit(1)))).otherwise(F.lit(1 / SYMBOLS))
    unseen = lambda n: F.log((F.get("s", n)["b"] + LEAN) / (F.get("s", n)["a"] + LEAN))
    gain = F.log(chance("a", size) / shorter("a")) - F.log(chance("b", size) / shorter("b")) - F.when(size > 1, unseen(2 * size - 2)).otherwise(0.0)
    as_context = F.when((size <= ORDER) & ~F.endswith("gram", F.lit("$")), unseen(2 * size - 1)).otherwise(0.0)
    return chains.select("model", "gram", (gain + as_context).alias("weight"))


def _scores(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """(chars, model, score): mean log-likelihood difference per character, allowed minus blocked, of distinct texts."""
    return (texts.select("chars", "model").distinct().select("chars", "model", _grams("chars").alias("gram"))
            .join(broadcast_if_small(weights), ["model", "gram"], "left")
            .groupBy("chars", "model").agg((F.coalesce(F.sum("weight"), F.lit(0.0)) / F.length("chars")).alias("score")))


def filter_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every page.

    The longest fitting rule decides; else ``verdict`` is ``block`` if the
    models score the URL below the calibrated threshold. Unless rules both allow
    and block some of the URLs there is nothing to learn, and every other URL is
    allowed. Null URLs, and those without ``://``, have an empty host and path
    and are judged like others.
    Repeated rows give repeated results; other columns are ignored.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"),
                        _symbols(F.col(url_col)).alias("chars")).withColumn(
        "r", _rule(F.col("host"), F.col("path"), RULES if rules is None else rules))
    # Examples are scored by the model that has not seen them.
    part = F.pmod(F.xxhash64("chars"), F.lit(PARTS)).cast("int")
    rows = rows.withColumn("model", F.when(F.col("r").isNotNull(), part).otherwise(PARTS))
    known = rows.where("r is not null").select("chars", "model", F.col("model").alias("part"), (F.col("r.verdict") == "allow").alias("allowed"))
    weights = stored(gram_weights(known), "url_weights")
    scores = stored(_scores(rows, weights), "url_scores")
    shares = [i / 100 for i in range(1, 100)]
    allowed, blocked = known.join(scores, ["chars", "model"]).agg(
        F.percentile_approx(F.when(F.col("allowed"), F.col("score")), shares, 1000),
        F.percentile_approx(F.when(~F.col("allowed"), F.col("score")), shares[::-1], 1000)).first()
    # Where as many allowed examples lie below as blocked ones above; halfway between them if they don't overlap.
    threshold = next(((a + b) / 2 for a, b in zip(allowed, blocked) if a >= b), 0.0) if allowed and blocked else None
    judged = F.lit("allow") if threshold is None else F.when(F.col("score") < threshold, "block").otherwise("allow")
    return rows.join(scores, ["chars", "model"]).select(
        "page_id", "host", "path", F.col("r.rule").alias("rule"),
        F.coalesce("r.verdict", judged).alias("verdict"), "score")
