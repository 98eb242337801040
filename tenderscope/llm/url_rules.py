"""Judging URLs by a list of hosts and paths, and by association rules learnt from what the list decides.

The list allows or blocks hosts and paths outright. The URLs that it decides are labelled examples: FP-growth finds
combinations of their tokens (host labels, words of path and query) that go with one verdict, and URLs that the list
does not know are judged by the surest combination that they hold. Everything runs as SQL expressions where the URLs
are read; only the learnt rules, whose number is bounded, are sent around.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.llm.rows import ascii_lower, packed, unpacked
from tenderscope.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

#: Host, path and verdict of listed places. A host stands for its subdomains too.
LISTED = (("com", "/", ALLOW), ("example.com", "/en/", BLOCK), ("www.example.com", "/en/", ALLOW),
          ("net", "/es/", BLOCK), ("net", "/fr/", BLOCK))

MAX_EXAMPLES = 1_000_000
MAX_ITEMS = 10
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.8


def url_host(url: Column) -> Column:
    """What stands between the first :// and the path, without ASCII case; empty if there is none."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment; empty if there is no ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """The distinct labels of the host, each with a dot before it, and words of all that follows, with a slash."""
    after = ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)", 1), F.lit("")))
    marked = lambda parts, mark: F.transform(F.filter(parts, lambda t: t != ""), lambda t: F.concat(F.lit(mark), t))
    return F.array_distinct(F.concat(marked(F.split(url_host(url), r"\."), "."), marked(F.split(after, r"[^\p{L}\p{N}]+"), "/")))


def listed_rule(host: Column, path: Column, listed: Sequence[tuple[str, str, str]] = LISTED) -> Column:
    """`rule` and `verdict` of the longest listed place that holds the URL, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for at, below, verdict in sorted(listed, key=lambda r: len(r[0] + r[1])):
        holds = ((host == at) | host.endswith("." + at)) & path.startswith(below)
        found = F.when(holds, F.struct(F.lit(at + below).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def mine_rules(examples: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
               max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Rules that tell a verdict from tokens: `tokens`, `verdict`, `confidence`, `support`, and `key`, the rarest token.

    `examples` has url and verdict; equal rows are examples of their own. Of more than `max_examples`, an even part is
    mined, chosen by hash of the URL and a running number. A URL takes part with the ten of its frequent tokens that
    tell most about the verdict, so there are at most 2**11 / `min_support` combinations, whatever the URLs look like.
    A rule is dropped if leaving out one of its tokens makes it no less sure. No examples give no rules.
    """
    numbered = examples.select("url", "verdict", F.monotonically_increasing_id().alias("number"))
    parts = -(-numbered.count() // max_examples)
    chosen = numbered.where(F.pmod(F.xxhash64("url", "number"), F.lit(max(parts, 1))) == 0).select(
        "number", "verdict", url_tokens(F.col("url")).alias("tokens")).checkpoint()
    total, blocked = chosen.agg(F.count(F.lit(1)), F.avg((F.col("verdict") == BLOCK).cast("int"))).first()
    schema = "tokens array<string>, verdict string, confidence double, support double, key string"
    if not total:
        return examples.sparkSession.createDataFrame([], schema)
    held = chosen.select("number", "verdict", F.explode("tokens").alias("token"))
    counts = held.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("verdict") == BLOCK).cast("int")).alias("share"))
    telling = counts.where(F.col("n") >= min_support * total).select(
        "token", "n", (-F.col("n") * F.pow(F.col("share") - blocked, 2)).alias("order"))
    items = F.slice(F.transform(F.array_sort(F.collect_list(F.struct("order", "token"))), lambda t: t["token"]), 1, MAX_ITEMS)
    baskets = held.join(telling, "token").groupBy("number", "verdict").agg(items.alias("items")).select(
        F.concat("items", F.array("verdict")).alias("items"))

    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=0.0).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0].isin(ALLOW, BLOCK)).select(
        F.array_sort("antecedent").alias("tokens"), F.col("consequent")[0].alias("verdict"), "confidence", "support").checkpoint()
    share = F.when(F.col("verdict") == BLOCK, F.lit(blocked)).otherwise(F.lit(1 - blocked))
    shorter = rules.select(F.col("tokens").alias("rest"), F.col("verdict").alias("v"), F.col("confidence").alias("c"))
    wider = (
        rules.where(F.col("confidence") >= min_confidence).withColumn("left_out", F.explode("tokens"))
        .withColumn("rest", F.array_remove("tokens", F.col("left_out")))
        .join(shorter, (F.col("verdict") == F.col("v")) & shorter["rest"].eqNullSafe(F.array_remove("tokens", F.col("left_out"))), "left")
    )
    kept = wider.groupBy("tokens", "verdict", "confidence", "support").agg(F.max("c").alias("c")).where(
        F.col("confidence") > F.coalesce("c", share))
    rare = (kept.withColumn("token", F.explode("tokens")).join(telling, "token")
            .groupBy("tokens", "verdict", "confidence", "support").agg(F.min_by("token", F.struct("n", "token")).alias("key")))
    return rare.select("tokens", "verdict", "confidence", "support", "key").checkpoint()


def judge_urls(pages: DataFrame, listed: Sequence[tuple[str, str, str]] = LISTED) -> DataFrame:
    """`pages` with `host`, `path`, `rule` (the listed place that decides, or null) and `verdict`.

    URLs that the list does not know get the verdict of the surest learnt rule whose tokens they all hold; the wider
    supported one, then the shorter one, decides between equals. Without such a rule they are allowed, as are URLs
    that are null or have no ://. Repeated rows stay; an empty table gives no rows; input columns named like an
    added one are replaced. Equal URLs get equal verdicts.

    The rules lie in an index by their rarest token. It is looked up where the pages are read, so pages are not
    shuffled, and a host that holds any share of them costs no more than others.
    """
    places = pages.select(packed(pages).alias("row"), "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    places = places.withColumn("known", listed_rule(F.col("host"), F.col("path"), listed))
    rules = mine_rules(places.where("known is not null").select("url", F.col("known.verdict").alias("verdict")))
    rule = F.struct("confidence", "support", (-F.size("tokens")).alias("length"), "verdict", "tokens")
    index = rules.groupBy("key").agg(F.collect_list(rule).alias("rules")).agg(
        F.map_from_entries(F.collect_list(F.struct("key", "rules")))).scalar()

    tokens = F.when(F.col("known").isNull(), url_tokens(F.col("url")))
    looked = places.withColumn("tokens", tokens).withColumn("index", index).withColumn(
        "rules", F.flatten(F.filter(F.transform("tokens", lambda t: F.try_element_at("index", t)), lambda r: r.isNotNull())))
    fitting = F.filter("rules", lambda r: F.size(F.array_except(r["tokens"], F.col("tokens"))) == 0)
    return unpacked(looked.withColumn("best", F.array_max(fitting)), "row", pages.columns, host=F.col("host"), path=F.col("path"),
                    rule=F.col("known.rule"), verdict=F.coalesce("known.verdict", "best.verdict", F.lit(ALLOW)))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"))
