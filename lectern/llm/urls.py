"""URL filter: listed rules, and for all other addresses a character language model.

Two Markov models of variable order, one of accepted and one of rejected addresses,
are counted from the addresses that the rules decide. Each character is predicted
from the longest context seen, smoothed by its shorter ones (Witten-Bell). The
verdict compares the log-likelihood ratio per character with a threshold that lies
equally many standard deviations from both classes. Everything is DataFrame work."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.common import stored

ORDER = 5               # characters in the longest window: four of context and the next
PAD, END = "\x02", "\x03"


class Rule(NamedTuple):
    action: str         # allow or block
    host: str           # this host and all its subdomains
    path: str           # what the address's path starts with


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) after the first ``://`` and the path behind it, without
    query and fragment; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")),
            F.coalesce(path, F.lit("")))


def _deciding(rules: tuple[Rule, ...], value) -> Column:
    """``value(rule)`` of the longest rule that fits columns host and path, else null."""
    found = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (F.concat(F.lit("."), F.col("host")).endswith("." + r.host)
                & F.col("path").startswith(r.path))
        found = F.when(fits, F.lit(value(r))).otherwise(found)
    return found


def _windows(address: Column) -> Column:
    """Every character of an address, and its end, with the characters before it."""
    chars = F.concat(F.array_repeat(F.lit(PAD), ORDER - 1), F.split(address, ""), F.array(F.lit(END)))
    return F.transform(F.sequence(F.lit(1), F.size(chars) - (ORDER - 1)),
                       lambda i: F.array_join(F.slice(chars, i, ORDER), ""))


def _log_ratios(counts: DataFrame) -> DataFrame:
    """gram, ratio: log of the next character's probability among accepted addresses
    over that among rejected ones. ``counts`` has gram, allow, block, for every window
    that occurs anywhere, so each address finds all of its windows."""
    alphabet = counts.select(F.substring("gram", -1, 1)).distinct().count()
    lower = None
    for k in range(1, ORDER + 1):
        gram = F.substring("gram", -k, k)
        level = (counts.groupBy(gram.alias("gram"))
                 .agg(*[F.sum(c).cast("double").alias(c) for c in ("allow", "block")]))
        # all continuations of a context: at most one row per character of the alphabet
        same = Window.partitionBy(F.substring("gram", 1, k - 1))
        for c in ("allow", "block"):
            level = (level.withColumn(f"{c}_all", F.sum(c).over(same))
                     .withColumn(f"{c}_kinds", F.count_if(F.col(c) > 0).over(same)))
        if lower is None:
            level = level.withColumns({f"p_{c}": F.lit(1.0 / max(1, alphabet)) for c in ("allow", "block")})
        else:
            level = (level.withColumn("tail", F.substring("gram", -(k - 1), k - 1))
                     .join(lower.withColumnRenamed("gram", "tail"), "tail"))
        p = {c: F.when(F.col(f"{c}_all") > 0,
                       (F.col(c) + F.col(f"{c}_kinds") * F.col(f"p_{c}"))
                       / (F.col(f"{c}_all") + F.col(f"{c}_kinds"))).otherwise(F.col(f"p_{c}"))
             for c in ("allow", "block")}
        lower = level.select("gram", p["allow"].alias("p_allow"), p["block"].alias("p_block"))
    return lower.select("gram", (F.log("p_allow") - F.log("p_block")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Allow or block every page by its address.

    Reads ``page_id`` and ``url``; other columns are ignored. A null url, or one
    without ``://``, has an empty host and path and is judged like any other. Rows
    that repeat are judged each; an empty table gives no rows. If the rules decide no
    address, or only ever one way, the model has nothing to compare and allows the
    rest. Returns page_id, host, path, rule (host and path of the deciding rule, or
    null), verdict (allow or block), score (log-likelihood ratio per character, above
    0 for addresses like the accepted ones)."""
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.select("*", _deciding(rules, lambda r: r.host + r.path).alias("rule"),
                       _deciding(rules, lambda r: r.action).alias("action"))
    # an address counts as often as it occurs, but its windows are made once
    sites = stored(rows.groupBy("host", "path", "action").agg(F.count(F.lit(1)).alias("n")), "urls")
    grams = sites.select("host", "path", "action", "n",
                         F.explode(_windows(F.concat("host", "path"))).alias("gram"))
    counts = grams.groupBy("gram").agg(*[
        F.sum(F.when(F.col("action") == c, F.col("n")).otherwise(0)).alias(c) for c in ("allow", "block")])
    ratios = stored(_log_ratios(stored(counts, "url-windows")), "url-model")
    scores = stored(grams.join(ratios, "gram").groupBy("host", "path", "action", "n")
                    .agg(F.avg("ratio").alias("score")), "url-scores")

    known = {r.action: r for r in scores.where("action is not null").groupBy("action").agg(
        (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("mean"),
        F.stddev_pop("score").alias("spread")).collect()}
    bar = float("-inf")
    if len(known) == 2:
        a, b = known["allow"], known["block"]
        wide = a.spread + b.spread
        bar = (a.mean * b.spread + b.mean * a.spread) / wide if wide else (a.mean + b.mean) / 2
    verdict = F.coalesce("action", F.when(F.col("score") >= bar, "allow").otherwise("block"))
    return (rows.drop("action").join(scores.drop("n"), ["host", "path"])
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score"))
