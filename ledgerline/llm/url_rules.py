"""URL filters: fixed host and path rules, then association rules mined from labels.

URLs are sets of tokens (words of the host and the path). FP-growth finds the
combinations that labelled pages share; those that go with bad pages often
enough become rules. A rule is filed under its rarest token, so a URL is
compared only with the rules that its own tokens name.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.shared import stored

BAD = "label=bad"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path up to ``?`` or ``#``; both empty without ``://``."""
    rest = F.when(url.contains("://"), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null.

    A rule is a host and the start of a path, like ``example.com/en/``. It fits
    this host and all subdomains when the URL's path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: the host's labels, marked as such, and the path's words without plain numbers."""
    labels = F.transform(F.filter(F.split(host, r"\."), lambda t: t != ""), lambda t: F.concat(F.lit("host="), t))
    words = F.filter(F.split(F.lower(path), r"[^0-9a-z]+"), lambda t: (t != "") & ~F.regexp_like(t, F.lit("^[0-9]+$")))
    return F.array_distinct(F.concat(labels, F.transform(words, lambda t: F.concat(F.lit("path="), t))))


def token_twins(tokens: DataFrame) -> DataFrame:
    """Tokens that occur in exactly the same rows: (twin, members), ``twin`` being the first member.

    Which rows a token occurs in is told by 128 hash bits of their different contents.
    """
    contents = tokens.select(F.array_sort(F.array_distinct("tokens")).alias("tokens")).distinct()
    found = contents.select(F.explode("tokens").alias("token"), F.xxhash64("tokens").alias("a"), F.xxhash64(F.lit("second"), "tokens").alias("b"))
    places = found.groupBy("token").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    return places.groupBy("a", "b").agg(F.array_sort(F.collect_list("token")).alias("members")).select(F.element_at("members", 1).alias("twin"), "members")


def each_member(rules: DataFrame, twins: DataFrame) -> DataFrame:
    """Each rule once per choice of one member for every twin in it."""
    parts = rules.select("*", F.explode("antecedent").alias("twin")).join(twins, "twin")
    rows = parts.groupBy("antecedent", "confidence", "support").agg(F.collect_list("members").alias("choices"))
    add = lambda chosen, members: F.flatten(F.transform(chosen, lambda c: F.transform(members, lambda m: F.concat(c, F.array(m)))))
    every = F.aggregate("choices", F.array(F.array()).cast("array<array<string>>"), add)
    return rows.select(F.explode(every).alias("antecedent"), "confidence", "support").withColumn("antecedent", F.array_sort("antecedent"))


def mine_rules(tokens: DataFrame, min_pages: int = 10, min_support: float = 0.01, min_confidence: float = 0.6) -> DataFrame:
    """Token combinations that go with bad pages, from rows (tokens, bad).

    A rule's combination and a bad label occur together in ``min_pages`` rows
    or more, or in small inputs in a share of ``min_support`` if that is less,
    and in ``min_confidence`` of the combination's rows. So more rows never
    cost a rule its support. A rule is dropped when one of its parts is a rule as sure as it. Returns
    (antecedent, confidence, support), none for an empty input.

    Tokens that always occur together are mined as one, or the combinations
    would double with each word of a path. None is lost by that: two of them
    in a rule are no surer than one.
    """
    rows = stored(tokens.select("tokens", "bad").withColumn("row", F.monotonically_increasing_id()), "labelled-tokens")
    twins = stored(token_twins(rows), "token-twins")
    others = twins.where("size(members) > 1").select(F.explode(F.slice("members", 2, F.size("members"))).alias("token"))
    kept = rows.select("row", F.explode("tokens").alias("token")).join(others, "token", "left_anti").groupBy("row").agg(F.collect_set("token").alias("kept"))
    merged = rows.join(kept, "row", "left").select(F.coalesce("kept", F.array().cast("array<string>")).alias("tokens"), "bad")
    baskets = merged.select(F.when(F.col("bad"), F.concat("tokens", F.array(F.lit(BAD)))).otherwise(F.col("tokens")).alias("items")).where("size(items) > 0")
    baskets = stored(baskets, "labelled-urls")
    # Half a page less, so that rounding doesn't ask for one more.
    support = min(min_support, (min_pages - 0.5) / max(1, baskets.count()))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD))).select(F.array_sort("antecedent").alias("antecedent"), "confidence", "support")
    parts = rules.select(F.explode(F.transform(F.sequence(F.lit(1), F.size("antecedent")), lambda i: F.array_remove(F.col("antecedent"), F.element_at("antecedent", i)))).alias("part"), "antecedent", "confidence")
    surer = parts.join(rules.select(F.col("antecedent").alias("part"), F.col("confidence").alias("part_confidence")), "part").where("part_confidence >= confidence")
    return each_member(rules.join(surer.select("antecedent").distinct(), "antecedent", "left_anti"), twins)


def match_rules(urls: DataFrame, rules: DataFrame, keys: list[str]) -> DataFrame:
    """Best confidence of the rules that each URL fulfils, from rows (``keys``, tokens); URLs without a rule are left out.

    The index files each rule under its rarest token, by the number of rules'
    rows that token has, and only that token's URLs are checked for the rest.
    """
    commonness = rules.select(F.explode("antecedent").alias("token"), "support").groupBy("token").agg(F.max("support").alias("most"))
    filed = rules.select("antecedent", "confidence", F.explode("antecedent").alias("token")).join(commonness, "token")
    rarest = Window.partitionBy("antecedent").orderBy("most", "token")
    index = filed.withColumn("nth", F.row_number().over(rarest)).where("nth = 1").groupBy("token").agg(F.collect_list(F.struct("confidence", "antecedent")).alias("rules"))
    hits = urls.select(*keys, "tokens", F.explode("tokens").alias("token")).join(index, "token")
    best = F.array_max(F.transform(F.filter("rules", lambda r: F.size(F.array_except(r["antecedent"], F.col("tokens"))) == 0), lambda r: r["confidence"]))
    return hits.select(*keys, best.alias("confidence")).where("confidence is not null").groupBy(*keys).agg(F.max("confidence").alias("confidence"))


def judge_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: list[tuple[str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    min_pages: int = 10,
    min_support: float = 0.01,
    min_confidence: float = 0.6,
) -> DataFrame:
    """A verdict on every URL: (``id_col``, ``host``, ``path``, ``rule``, ``verdict``, ``confidence``).

    ``rules`` are (verdict, rule) pairs and go first; the longest that fits
    decides. Other URLs are blocked when they fulfil a mined rule, and allowed
    otherwise. ``labels(id, bad)`` marks pages by id; pages without a label or
    with a null one aren't learned from. A null URL has an empty host and path
    and is allowed. Other columns are ignored.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path")).withColumn("fixed", longest_rule(F.col("host"), F.col("path"), rules))
    tokens = urls.withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    known = labels.where(F.col("bad").isNotNull()).groupBy("id").agg(F.max("bad").alias("bad"))
    mined = mine_rules(tokens.join(known, F.col(id_col) == F.col("id")).select("tokens", "bad"), min_pages, min_support, min_confidence)
    hit = match_rules(tokens.where("fixed is null").select("host", "path", "tokens").distinct(), mined, ["host", "path"])
    return urls.join(hit, ["host", "path"], "left").select(
        id_col,
        "host",
        "path",
        F.col("fixed.rule").alias("rule"),
        F.coalesce("fixed.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        "confidence",
    )
