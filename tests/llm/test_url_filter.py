"""Tests for URL filtering rules. All URLs are synthetic."""

import hashlib
import random
import re
from itertools import count
from unittest import mock

import pytest

from lakeloom.llm import url_filter
from lakeloom.llm.jobs import CRAWL_RULES, page_url_verdicts
from lakeloom.llm.sql import URL_VERDICTS_SQL
from lakeloom.llm.url_filter import apply_url_rules, create_url_rules
from tests.llm.support import query_row_multiset, with_clashing_columns
from tests.support import row_multiset, final_plan, make_df


def make_urls_df(spark, urls):
    return make_df(spark, "url string", [(url,) for url in urls])


def test_page_verdicts_match_sql_without_python_udfs(spark, sample_dir):
    verdicts_df = page_url_verdicts(spark, sample_dir)
    assert row_multiset(verdicts_df) == query_row_multiset(sample_dir, URL_VERDICTS_SQL)
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian|html", final_plan(verdicts_df)
    )


def test_handles_edge_case_urls(spark):
    long_url_parts = "a." * 5000 + "example.net", "/en" + "/x" * 5000
    expected = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?/", "example.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        (
            "HTTP://É.Example.NET/en/a\nb#://x/",
            "É.example.net",
            "/en/a\nb",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("://example.com/de/?q", "example.com", "/de/", "example.com/de/", "block"),
        (
            "http://" + "".join(long_url_parts),
            *long_url_parts,
            "example.net/en/",
            "allow",
        ),
    ]
    assert row_multiset(
        apply_url_rules(
            make_urls_df(spark, [row[0] for row in expected]),
            create_url_rules(spark, CRAWL_RULES),
        )
    ) == row_multiset(expected)


@pytest.mark.parametrize("broadcast_rules", [0, 1000])
def test_random_rules_match_brute_force_reference(spark, broadcast_rules):
    rng = random.Random(1)

    def random_address():
        host = ".".join(rng.choices("ab", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/", k=rng.randrange(5)))

    rules = [(rng.choice(["allow", "block"]), *random_address()) for _ in range(40)] + [
        ("allow", "a.a", "")
    ]
    addresses = [random_address() for _ in range(300)] + [("b.a.a", "")]
    expected = []
    for host, path in addresses:
        matching_rules = [
            (len(domain + path_prefix), verdict, len(domain), domain + path_prefix)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "block", 0, None))
        expected.append((f"x://{host}{path}", host, path, rule, verdict))
    with mock.patch.object(url_filter, "_BROADCAST_RULES", broadcast_rules):
        verdicts_df = apply_url_rules(
            make_urls_df(spark, [row[0] for row in expected]),
            create_url_rules(spark, rules),
            default="block",
        )
    assert row_multiset(verdicts_df) == row_multiset(expected)


def test_hash_prefix_collision_does_not_match_rule(spark):
    seen = {}
    for number in count():
        prefix = hashlib.sha256(f"h{number}/".encode()).digest()[:4]
        if seen.setdefault(prefix, number) != number:
            break
    blocked_host = f"h{seen[prefix]}"
    colliding_host = f"h{number}"
    rules = create_url_rules(spark, [("block", blocked_host, "/")])
    verdicts_df = apply_url_rules(
        make_urls_df(spark, [f"x://{blocked_host}/", f"x://{colliding_host}/"]), rules
    )
    assert row_multiset(verdicts_df.select("host", "verdict")) == row_multiset(
        [(blocked_host, "block"), (colliding_host, "allow")]
    )


def test_handles_column_collisions_empty_inputs_and_invalid_rules(spark):
    urls_df = with_clashing_columns(
        make_urls_df(spark, ["http://a.net/"]), "host", "rule", "hash_prefix"
    )
    rules = create_url_rules(
        spark, [("block", "NET", None), (None, "a.net", "/"), ("allow", None, "/")]
    )
    (row,) = apply_url_rules(urls_df, rules).collect()
    assert (row.host, row.rule, row.verdict, row.digest, row["a.b"]) == (
        "a.net",
        "net",
        "block",
        "mine",
        "mine",
    )
    assert apply_url_rules(urls_df.limit(0), rules).isEmpty()
    assert apply_url_rules(urls_df, rules.limit(0)).first().verdict == "allow"
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(urls_df, create_url_rules(spark, [("deny", "net", "/")]))
