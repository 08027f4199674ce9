"""URL verdicts against a plain search over all word combinations."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

from geofleet.llm import url_rules

SCHEMA = "page_id long, url string, word string, rules string"


def split(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    return "".join(c.lower() if c < "\x80" else c for c in host), path


def words(url):
    host, path = split(url)
    return {f"host {n}" for n in host.split(".") if n} | {f"path {w}" for w in re.split(r"[\W_]+", path) if w}


def given(url):
    host, path = split(url)
    fits = [r for r in url_rules.GIVEN_RULES for name, _, start in [r.partition("/")]
            if (host == name or host.endswith("." + name)) and path.startswith("/" + start)]
    return max(fits, key=len, default=None)


def test_verdicts_equal_a_search_over_all_combinations(spark):
    pick = random.Random(1)
    urls = [
        f"http{pick.choice(['', 's'])}://{pick.choice(['', 'www.', 'm.', 'Shop.'])}{pick.choice(['example.com', 'other.net', 'third.org', 'EXAMPLE.net'])}"
        f"/{pick.choice(['en', 'fr', 'es', 'de'])}/{pick.choice(['', 'ads/', 'news-'])}{i % 7}{pick.choice(['', '?q=/en/', '#top'])}"
        for i in range(900)
    ]
    odd = [None, "", "no scheme", "://", "http://com", "http://com/", "a://b://c/d", "http://notexample.com/en/", "HTTP://É.COM/en/x?y", urls[0], urls[0]]
    rows = [(i, u, "own", "own") for i, u in enumerate([*urls, *odd])] + [(None, urls[1], None, None)]
    labelled = [(words(u), url_rules.GIVEN_RULES[given(u)]) for _, u, *_ in rows if given(u)]
    least = max(url_rules.LEAST_SHARE * len(labelled), url_rules.LEAST_PAGES)
    sets, right = Counter(), Counter()
    for has, verdict in labelled:
        for size in range(1, len(has) + 1):
            for some in combinations(sorted(has), size):
                sets[some] += 1
                right[some, verdict] += 1
    learned = [(n / sets[s], n, set(s), v) for (s, v), n in right.items() if n >= least and n >= url_rules.LEAST_CONFIDENCE * sets[s]]
    want = Counter()
    for page, url, *_ in rows:
        rule = given(url)
        fits = [r for r in learned if r[2] <= words(url)]
        best = max((r[:2] for r in fits), default=None)
        verdicts = {url_rules.GIVEN_RULES[rule]} if rule else {r[3] for r in fits if r[:2] == best} or {"allow"}
        assert len(verdicts) == 1  # no ties between verdicts in these rows
        want[page, *split(url), rule, verdicts.pop()] += 1
    got = url_rules.judge_urls(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert Counter(map(tuple, got.collect())) == want
    assert {v for (*_, rule, v) in want if rule is None} == {"allow", "block"}


def test_long_urls_in_many_rows(spark):
    path = "/".join(f"part{i}" for i in range(5000))
    rows = [(i, f"http://a.example.com/en/{path}", "", "") for i in range(30)] + [(99, f"http://a.b.org/x/{path}", "", "")]
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 31 and set(got.values()) == {"block"}


def test_tables_without_examples(spark):
    assert url_rules.judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0
    only = url_rules.judge_urls(spark.createDataFrame([(1, "http://x.org/", "", "")], SCHEMA)).first()
    assert tuple(only) == (1, "x.org", "/", None, "allow")
