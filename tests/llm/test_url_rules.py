"""Listed places and learnt rules against plain versions. All URLs are made up for the tests."""

import itertools
import random
import re

import pytest
from corpus_rows import odd_frame
from pyspark.sql import functions as F

from tenderscope.llm import url_rules

URLS = [None, "", "example.com/en/", "http://WWW.Example.com/en/1", "https://m.www.example.com/en/?q=1", "http://wwwexample.com/en/x",
        "http://example.com/en", "http://shop.example.com/en/#top", "ftp://a.net/es/", "http://a.net/de/", "http://net/fr/", "http://net",
        "http://a.com?x://b.net/es/", "x\n://a.net/fr/\n?", "://a.net/es/", "http:///es/", "http://a.org/en/ü", "http://É.NET/fr/1"]


def places(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    return (lower(found[1]), found[2]) if found else ("", "")


def listed(url):
    host, path = places(url)
    fitting = [(len(h + p), h + p, v) for h, p, v in url_rules.LISTED if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fitting)[1:] if fitting else None


def tokens(url):
    host, _ = places(url)
    after = re.sub(r"(?s)^.*?://[^/?#]*", "", url).lower()
    return {"." + t for t in host.split(".") if t} | {"/" + t for t in re.split(r"[\W_]+", after) if t}


def some_urls():
    r = random.Random(8)
    return [f"http://{r.choice(['www', 'blog', 'm'])}.{r.choice(['a', 'b', 'example'])}.{r.choice(['com', 'net', 'org'])}"
            f"/{r.choice(['en', 'es', 'fr', 'de'])}/{r.randint(1, 3)}" for _ in range(600)]


def plain_rules(examples, min_support, min_confidence):
    """All rules, by counting every combination of tokens of every URL."""
    held, verdicts = {}, {}
    for url, verdict in examples:
        own = sorted(tokens(url))
        for n in range(len(own) + 1):
            for some in itertools.combinations(own, n):
                held[some] = held.get(some, 0) + 1
                verdicts[some, verdict] = verdicts.get((some, verdict), 0) + 1
    sure = {k: n / held[k[0]] for k, n in verdicts.items() if n >= min_support * len(examples) or not k[0]}
    return {(some, verdict): (c, verdicts[some, verdict] / len(examples)) for (some, verdict), c in sure.items()
            if some and c >= min_confidence and all(c > sure.get((tuple(t for t in some if t != gone), verdict), 0) for gone in some)}


def test_hosts_paths_and_listed_places(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    for row in url_rules.judge_urls(pages).collect():
        url = URLS[row.page_id]
        assert (row.host, row.path) == places(url)
        assert row.rule == (listed(url) or (None,))[0]
        assert row.verdict == listed(url)[1] if listed(url) else row.verdict in ("allow", "block")
        assert row.verdict == "allow" or url and "://" in url


def test_rules_and_verdicts_match_plain_counting(spark):
    urls = some_urls()
    examples = [(url, listed(url)[1]) for url in urls if listed(url)]
    expected = plain_rules(examples, url_rules.MIN_SUPPORT, url_rules.MIN_CONFIDENCE)
    rules = {(tuple(r.tokens), r.verdict): (r.confidence, r.support)
             for r in url_rules.mine_rules(spark.createDataFrame(examples, "url string, verdict string")).collect()}
    assert len(expected) > 5 and set(rules) == set(expected)
    assert all(rules[k] == pytest.approx(expected[k]) for k in rules)

    judged = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    for row in judged:
        fitting = [(c, s, -len(some), v) for (some, v), (c, s) in rules.items() if set(some) <= tokens(row.url)]
        assert row.verdict == (listed(row.url)[1] if listed(row.url) else max(fitting)[3] if fitting else "allow")
    assert {"allow", "block"} == {r.verdict for r in judged if r.rule is None}


def test_long_urls_stay_bounded(spark):
    """Equal URLs of very many tokens would give 2**200 combinations if all took part."""
    url = "http://a.net/es/" + "/".join(f"part{i}" for i in range(200))
    pages = spark.createDataFrame([(i, url) for i in range(50)] + [(50, url.replace("/es/", "/de/")), (51, "http://a.com/")], "page_id long, url string")
    assert {r.page_id for r in url_rules.judge_urls(pages).where("verdict = 'block'").collect()} == set(range(51))


def test_odd_rows(spark):
    pages = odd_frame(spark).withColumn("url", F.concat(F.lit("http://a.net/es/"), F.col("doc_id"))).withColumn("tokens", F.lit(1))
    found = url_rules.judge_urls(pages).collect()
    assert len(found) == pages.count() and all(r["doc"] == "kept" and r["tokens"] == 1 for r in found)
    assert url_rules.judge_urls(pages.limit(0)).collect() == []
