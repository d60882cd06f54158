"""Tests for URL rule matching and for n-gram scoring against a reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from statistics import fmean, pvariance

import pytest

from tests.llm.corpus import (
    random_words,
    runs_without_python_udfs,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, read_table_rows
from vitrine.llm import jobs
from vitrine.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls


def make_pages_df(spark, urls: list):
    rows = [
        url if isinstance(url, tuple) else (page_id, url)
        for page_id, url in enumerate(urls)
    ]
    return spark.createDataFrame(rows, "page_id long, url string")


def grams(url: str) -> list[str]:
    padded = "\x02" * 4 + url + "\x03"
    return [padded[i : i + 5] for i in range(len(url) + 1)]


def fit_witten_bell(urls: list[str]):
    counts_by_context = defaultdict(Counter)
    for gram in (gram for url in urls for gram in grams(url)):
        for start in range(5):
            counts_by_context[gram[start:4]][gram[4]] += 1

    def log_probability(gram: str) -> float:
        probability = 1 / 256
        for start in reversed(range(5)):
            if counts := counts_by_context[gram[start:4]]:
                probability = (counts[gram[4]] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        return math.log(probability)

    return lambda url: fmean(map(log_probability, grams(url)))


def test_scores_and_calibration_match_reference(spark, small_tables):
    urls = {row[0]: row[1].lower() for row in read_table_rows(small_tables, "pages")}
    results = jobs.url_verdicts(spark, small_tables).collect()
    labeled_urls = [
        [urls[r.page_id] for r in results if r.rule and r.verdict == v]
        for v in (ALLOW, BLOCK)
    ]
    held_out = {url for url in urls.values() if zlib.crc32(url.encode()) % 5 == 0}
    allow_model, block_model = (
        fit_witten_bell([u for u in group if u not in held_out])
        for group in labeled_urls
    )
    allow_scores, block_scores = (
        [allow_model(u) - block_model(u) for u in group if u in held_out]
        for group in labeled_urls
    )
    slope = (fmean(allow_scores) - fmean(block_scores)) / fmean(
        [pvariance(allow_scores), pvariance(block_scores)]
    )
    assert len(results) == len(urls)
    for row in results:
        score = allow_model(urls[row.page_id]) - block_model(urls[row.page_id])
        odds = math.exp(
            slope * (score - fmean([fmean(allow_scores), fmean(block_scores)]))
        )
        assert row.score == pytest.approx(score, abs=1e-6)
        assert row.allow_probability == pytest.approx(odds / (1 + odds), abs=1e-6)
        assert row.rule or row.verdict == (ALLOW if odds >= 1 else BLOCK)
    assert runs_without_python_udfs(
        spark, lambda: jobs.url_verdicts(spark, small_tables)
    )


def test_models_generalize_to_hosts_without_a_rule(spark):
    def generate_urls(host: str, topic: str, seed: int) -> list[str]:
        return [
            f"http://{word}.{host}/{topic}-{word}" for word in random_words(60, seed)
        ]

    urls = generate_urls("c.test", "lecture-notes", 0) + generate_urls(
        "c.test", "casino-bonus", 1
    )
    urls += generate_urls("a.test", "lecture-notes", 2) + generate_urls(
        "b.test", "casino-bonus", 3
    )
    classified_df = classify_urls(
        make_pages_df(spark, urls),
        [Rule(ALLOW, "a.test", ""), Rule(BLOCK, "b.test", "")],
    )
    expected = list(enumerate([ALLOW] * 60 + [BLOCK] * 60))
    assert (
        collect_sorted_rows(classified_df.filter("rule IS NULL"), "page_id", "verdict")
        == expected
    )


def test_parses_edge_case_urls_and_matches_rules(spark):
    long_path = "/de/" + "x" * 100_000
    cases = {
        None: ("", "", None),
        "": ("", "", None),
        "example.net/en/": ("", "", None),
        "HTTP://WWW.Example.NET/en/A?x=/1#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "http://net/": ("net", "/", "net/"),
        "http://a.net?to=http://b.org/fr/": ("a.net", "", None),
        "http://a.net:80/": ("a.net:80", "/", None),
        "://É.org/fr/茶\n🙂#": ("É.org", "/fr/茶\n🙂", "org/fr/"),
        "http://example.com" + long_path: ("example.com", long_path, "example.com/de/"),
    }
    rows = [*enumerate(cases), (0, None), (None, "")]
    results = classify_urls(
        with_conflicting_columns(make_pages_df(spark, rows)), jobs.URL_RULES
    ).collect()
    assert Counter(row[:4] for row in results) == Counter(
        (page_id, *cases[url]) for page_id, url in rows
    )
    verdicts_by_rule = {
        rule.host + rule.path: [rule.verdict] for rule in jobs.URL_RULES
    }
    assert all(
        row.verdict in verdicts_by_rule.get(row.rule, [ALLOW, BLOCK]) for row in results
    )


def test_defaults_to_allow_without_examples_of_both_classes(spark):
    classified_df = classify_urls(make_pages_df(spark, ["http://a.test/"]), [])
    assert collect_sorted_rows(classified_df, "verdict", "allow_probability") == [
        (ALLOW, 0.5)
    ]
    assert (
        collect_sorted_rows(classify_urls(make_pages_df(spark, []), jobs.URL_RULES))
        == []
    )
