"""Judging web addresses by a list of rules and by rules mined from labelled pages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lunchlens.llm.text import ascii_lower
from lunchlens.sources.storage import new_run_dir
from lunchlens.sources.tables import store_and_reload


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host, all its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """The part between ``://`` and the path, A-Z in lower case; empty if there is none."""
    return ascii_lower(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """The part from the host's end up to ``?`` or ``#``; empty if there is none."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def tokens_of(host: Column, path: Column) -> Column:
    """What tells about an address: its host, all domains above it, and the words of its path, each once."""
    labels = F.split(host, r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.lit("host:"), F.array_join(F.slice(labels, -n, n), ".")))
    words = F.array_remove(F.split(ascii_lower(path), r"[^a-z\x80-\x{10FFFF}]+"), "")
    tokens = F.concat(above, F.transform(words, lambda w: F.concat(F.lit("path:"), w)))
    return F.array_remove(F.array_distinct(tokens), "host:")


def mine_rules(pages: DataFrame, min_bad: int = 20, min_confidence: float = 0.5) -> DataFrame:
    """Tokens that mark bad pages, and all combinations of other tokens that do, of any length.

    ``pages`` has ``url`` and ``bad`` (boolean); rows missing either are left out. A rule's tokens
    occur together on at least ``min_bad`` bad pages, however many pages there are, and at least
    ``min_confidence`` of the pages that have the tokens are bad. A token that is a rule by itself is
    in no combination, as that would fit no further page; nor is a combination that holds a smaller one.

    Returns ``rule`` (its tokens, joined), ``tokens``, ``rarest`` (the one on the fewest pages) and ``confidence``.
    """
    folder = new_run_dir(pages.sparkSession, "url-rules")
    tokens = tokens_of(host_of(F.col("url")), path_of(F.col("url")))
    known = pages.where("url IS NOT NULL AND bad IS NOT NULL").select(F.monotonically_increasing_id().alias("page"), "bad", tokens.alias("tokens"))
    known = store_and_reload(known, f"{folder}/pages")
    token_rows = known.select("page", "bad", F.explode("tokens").alias("token"))
    counts = token_rows.groupBy("token").agg(F.count_if("bad").alias("n_bad"), F.count(F.lit(1)).alias("n")).where(F.col("n_bad") >= min_bad)
    counts = store_and_reload(counts.withColumn("confidence", F.col("n_bad") / F.col("n")), f"{folder}/tokens")
    alone = F.col("confidence") >= min_confidence
    rules = counts.where(alone).select(F.col("token").alias("rule"), F.array("token").alias("tokens"), F.col("token").alias("rarest"), "confidence")

    # tokens that are rarer on bad pages can't be part of a rule
    items = F.sort_array(F.collect_list(F.struct("n", "token")))["token"].alias("rest")
    baskets = token_rows.join(counts.where(~alone), "token").groupBy("page", "bad").agg(items).select("bad", "rest")
    return rules.unionByName(_combinations(baskets, known.where("NOT bad").count(), min_bad, min_confidence, folder))


def _combinations(baskets: DataFrame, n_good: int, min_bad: int, min_confidence: float, folder: str) -> DataFrame:
    """The smallest combinations of tokens that are rules, where no single one is.

    ``baskets`` has ``bad`` and the tokens of a page in ``rest``, rarest first. Combinations grow by one token
    at a time. One grows on only if it may still become part of a rule: its last token has to rule out a good page,
    and if all other tokens that do so came along, no more good pages may be left than a rule can have.
    """
    spark = baskets.sparkSession
    mined = spark.createDataFrame([], "tokens array<string>, confidence double")
    held = store_and_reload(baskets.select("bad", F.array().cast("array<string>").alias("tokens"), F.lit(n_good).cast("long").alias("good"), "rest"), f"{folder}/held-0")
    size = 0
    while not held.isEmpty():
        size += 1
        longer = F.transform("rest", lambda t, i: F.struct(t.alias("token"), F.slice("rest", i + 2, F.size("rest")).alias("rest")))
        grown = held.select("bad", "tokens", "good", F.explode(longer).alias("next")).select("bad", "tokens", "good", "next.*")
        counts = grown.groupBy("tokens", "token", "good").agg(F.count_if("bad").alias("n_bad"), F.count_if(~F.col("bad")).alias("left")).where(F.col("n_bad") >= min_bad)
        counts = store_and_reload(counts.withColumn("confidence", F.col("n_bad") / (F.col("n_bad") + F.col("left"))), f"{folder}/counts-{size}")
        is_rule = F.col("confidence") >= min_confidence
        mined = mined.unionByName(counts.where(is_rule).select(F.array_append("tokens", F.col("token")).alias("tokens"), "confidence"))
        useful = counts.where(~is_rule & (F.col("left") < F.col("good")))
        least = F.col("left") - (F.col("ruled_out") - (F.col("good") - F.col("left")))
        useful = useful.join(useful.groupBy("tokens").agg(F.sum(F.col("good") - F.col("left")).alias("ruled_out")), "tokens")
        useful = useful.where(F.col("n_bad") >= min_confidence * (F.col("n_bad") + F.greatest(least, F.lit(0)))).select("tokens", "token", "left")
        held = grown.where(F.size("rest") > 0).join(useful, ["tokens", "token"])
        held = store_and_reload(held.select("bad", F.array_append("tokens", F.col("token")).alias("tokens"), F.col("left").alias("good"), "rest"), f"{folder}/held-{size}")
    mined = mined.select(F.array_join(F.sort_array("tokens"), " ").alias("rule"), F.sort_array("tokens").alias("tokens"), F.col("tokens")[0].alias("rarest"), "confidence")
    mined = store_and_reload(mined, f"{folder}/mined")
    larger = _meet(mined.select(F.col("rule").alias("larger"), "tokens"), mined).where("rule != larger")
    return mined.join(larger.select(F.col("larger").alias("rule")), "rule", "left_anti")


def _meet(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Pages with each rule whose tokens they all have. The rules form an inverted index by their rarest token."""
    index = rules.withColumnRenamed("tokens", "rule_tokens")
    met = pages.withColumn("token", F.explode("tokens")).join(index, F.col("token") == F.col("rarest"))
    return met.where(F.size(F.array_except("rule_tokens", "tokens")) == 0)


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The surest rule for each distinct ``url`` that has all tokens of one: ``url``, ``mined_rule``."""
    address = urls.where("url IS NOT NULL").select("url").distinct()
    met = _meet(address.select("url", tokens_of(host_of(F.col("url")), path_of(F.col("url"))).alias("tokens")), rules)
    return met.groupBy("url").agg(F.max(F.struct("confidence", "rule"))["rule"].alias("mined_rule"))


def judge_urls(pages: DataFrame, listed: Sequence[UrlRule], mined: DataFrame) -> DataFrame:
    """Judge every page by the longest listed rule that fits, else by the mined ones.

    Returns the columns of ``pages`` and, in place of columns of these names, ``host``, ``path``,
    ``rule`` (the listed rule as host and path, else null), ``verdict`` (``allow`` or ``block``) and
    ``mined_rule`` (the tokens that blocked a page without a listed rule, else null). A missing
    url, or one without ``://``, has an empty host and path, fits no rule and is allowed.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "mined_rule")]
    # the table's own columns travel in one, so that none can clash with those made here
    rows = pages.select(F.struct(*own).alias("own"), "url")
    rows = rows.join(match_rules(pages, mined), "url", "left")
    url = F.coalesce("url", F.lit(""))
    rows = rows.select("own", "mined_rule", host_of(url).alias("host"), path_of(url).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("mined_rule").isNull(), "allow").otherwise("block")
    for r in sorted(listed, key=lambda r: len(r.host + r.path)):  # the longest is asked first
        rule = F.when(r.fits(F.col("host"), F.col("path")), r.host + r.path).otherwise(rule)
        verdict = F.when(r.fits(F.col("host"), F.col("path")), r.verdict).otherwise(verdict)
    mined_rule = F.when(rule.isNull(), F.col("mined_rule")).alias("mined_rule")
    return rows.select("own.*", "host", "path", rule.alias("rule"), verdict.alias("verdict"), mined_rule)
