import random

from shopflow.llm import queries, url_rules
from shopflow.llm.url_rules import Rule


def plain_judge(url, rules):
    """The rules read one by one."""
    if url is None or "://" not in url:
        host = path = ""
    else:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best.verdict if best else "allow"


def test_same_as_reading_rules_one_by_one(spark):
    random.seed(3)
    rules = [*queries.URL_RULES, Rule("block", "very-long-host-name-that-fills-a-word.example.net", "/a/long/path/"),
             Rule("block", "é.fr", "/ü")]
    hosts = ["org", "Example.org", "a.example.ORG", "notorg", "x.com", "com", "é.fr", "", "evil.net/x.org",
             "m.very-long-host-name-that-fills-a-word.example.net"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12", "/fr/x?/de/", "/de/#f", "/a/long/path/x", "/üb", "?q=/es/", "//"]
    urls = [f"http://{random.choice(hosts)}{random.choice(paths)}" for _ in range(400)]
    urls += [None, "", "no scheme", "://", "a://b://example.org/es/", "http://x.org/\n/es/"]
    df = spark.createDataFrame([(u, "x") for u in urls], "url string, rule string")
    found = url_rules.judge(df, rules).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [plain_judge(r.url, rules) for r in found]


def test_no_rules_and_empty_table(spark):
    df = spark.createDataFrame([("http://a.org/",)], "url string")
    assert [r.verdict for r in url_rules.judge(df, []).collect()] == ["allow"]
    assert url_rules.judge(df.limit(0), queries.URL_RULES).count() == 0
