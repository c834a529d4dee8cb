"""URL verdicts against a plain rebuild of the rules."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm.url_filter import bloom_filter, judge_urls, may_hold

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"),
         ("Shop.example.com/De/a", "block"), ("b.org", "block"), ("b.org", "allow"), ("com/de/abcdefghijk", "allow"), (None, "block")]
# Addresses made up for the test.
ODD = [None, "", "no address", "://", "http://", "HTTP://A.NET", "http://a.net/", "http://a.net?x=/", "http://anet/", "http://x.example.net/en/1",
       "http://x.example.net/en", "http://example.com/de/?q#f", "http://notexample.com/de/", "http://shop.example.com/De/abc",
       "http://shop.example.com/de/abcdefghijkl", "a\nb://x.b.org/a\nb?c", "x://y://z.net/", "http://.net/", "http://net./", "http://é.ORG/fr/É"]


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = []
    for rule, verdict in RULES:
        if rule:
            own, slash, rest = rule.partition("/")
            if f".{host}".endswith(f".{own.lower()}") and path.startswith(slash + rest):
                fits.append((len(rule), len(own), own.lower() + slash + rest, verdict == "allow"))
    best = max(fits, default=None)
    return host, path, best and best[2], "allow" if best is None or best[3] else "block"


@pytest.mark.parametrize("filter_bytes", [1_000_000, 64])
def test_verdicts_equal_a_plain_rebuild(spark, filter_bytes):
    rng = random.Random(3)
    urls = ODD + [f"http://{rng.choice(['', 'x.', 'shop.'])}{rng.choice(['example', 'b', 'c'])}.{rng.choice(['net', 'com', 'org'])}"
                  f"{rng.choice(['/', '/en/', '/de/', '/fr/', ''])}{rng.choice(['', '7', '?a=b'])}" for _ in range(300)]
    pages = spark.createDataFrame([*enumerate(urls), (None, ODD[9]), (6, ODD[6])], "page_id long, url string").withColumn("rule", F.lit(1))
    rules = spark.createDataFrame([*RULES, *((f"h{i}.example.org/", "block") for i in range(500))], "rule string, verdict string")
    found = judge_urls(pages.repartition(4), rules, filter_bytes=filter_bytes)
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    rows = found.collect()
    assert len(rows) == len(urls) + 2
    for r in rows:
        assert tuple(r)[1:] == plain(ODD[9] if r.page_id is None else urls[r.page_id])


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages, rules.limit(0), otherwise="block").collect() == [(1, "a.net", "/", None, "block")]


def test_filter_holds_every_key_and_few_others(spark):
    blocks = bloom_filter(spark.range(20_000).select(F.xxhash64("id").alias("hash")))
    hashes = np.array([r[0] for r in spark.range(60_000).select(F.xxhash64("id")).collect()])
    passed = may_hold(blocks, hashes)
    assert passed[:20_000].all() and passed[20_000:].mean() < 0.01
