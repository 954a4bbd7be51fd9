"""Tests that the Bloom filter cascade is exact on its key universe and URL verdicts match a full rule scan."""

import random
import re
from collections import Counter
from hashlib import md5

import pyarrow as pa
import pytest

from pledgebook.llm import bloom_cascade
from pledgebook.llm.url_filter import RULE_SCHEMA, SITE_RULES, apply_url_rules
from tests.llm.corpora import make_df, collect_records, with_clashing_columns
from tests.plans import plan_text

# These URLs are synthetic test data.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "x://net",
        "x://net/",
        "x://cabinet/",
        "x://net?/en/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/x",
        "http://example.net/EN/",
        "http://É.example.com/de/#a/b",
    ),
    *(
        "http://example.net:80/en/",
        "a://b://example.net/",
        "http://.org/fr/\nz",
        "x://net./",
    ),
    "https://" + "a." * 20_000 + "org/fr/" + "b/" * 50_000,
]


def reference_verdict(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return url, host, path, rule, verdict


def run_url_filter(spark, urls, rules, **options):
    pages_df = with_clashing_columns(
        make_df(spark, [(url, "old") for url in urls], "url string, host string")
    )
    return apply_url_rules(pages_df, make_df(spark, rules, RULE_SCHEMA), **options)


def assert_verdicts_match_reference(result_df, urls, rules):
    columns = "url", "host", "path", "rule", "verdict"
    actual = Counter(
        tuple(row[name] for name in columns) for row in collect_records(result_df)
    )
    assert actual == Counter(reference_verdict(url, rules) for url in urls)


def test_multi_level_cascade_is_exact(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "BITS_PER_KEY", 6)
    keys = [md5(str(n).encode()).digest() for n in range(20_000)]
    members_df, universe_df = (
        make_df(spark, zip(key_list), "key binary")
        for key_list in (keys[:2000], keys * 2)
    )
    cascade = bloom_cascade.build_cascade(members_df, universe_df)
    assert len(cascade.levels) >= 4
    assert cascade.contains(pa.array(keys)).tolist() == [True] * 2000 + [False] * 18_000
    with pytest.raises(ValueError, match="over 100 bytes"):
        bloom_cascade.build_cascade(members_df, universe_df, max_bytes=100)


def test_edge_case_and_duplicate_urls_match_reference_without_join(spark):
    invalid_rules = [
        (None, "org", "/"),
        ("block", None, "/"),
        ("block", "", ""),
        ("block", "ne", "t/"),
    ]
    result_df = run_url_filter(spark, EDGE_CASE_URLS * 2, [*SITE_RULES, *invalid_rules])
    assert_verdicts_match_reference(result_df, EDGE_CASE_URLS * 2, SITE_RULES)
    assert "Join" not in plan_text(result_df)


@pytest.mark.parametrize("part_bytes", [10_000, 700], ids=["one cascade", "two parts"])
def test_many_nested_and_conflicting_rules_match_reference(spark, part_bytes):
    rng = random.Random(2)

    def sample_host_and_path(min_labels):
        host = ".".join(
            rng.choices(["a", "bb", "c", "dd"], k=rng.randint(min_labels, 4))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *sample_host_and_path(2)) for _ in range(700)
    ]
    urls = ["http://" + "".join(sample_host_and_path(1)) for _ in range(3000)]
    assert_verdicts_match_reference(
        run_url_filter(spark, urls, rules, part_bytes=part_bytes), urls, rules
    )


@pytest.mark.parametrize(("urls", "rules"), [([], SITE_RULES), (["x://net/"], [])])
def test_handles_empty_pages_or_rules(spark, urls, rules):
    assert_verdicts_match_reference(run_url_filter(spark, urls, rules), urls, rules)
