"""URL rules take precedence, and host reputation is shrunk toward domain and suffix priors."""

import random
import re

import numpy as np
from pyspark.sql.functions import col

from lotline.llm import jobs
from lotline.llm.url_reputation import (
    ALLOW,
    BLOCK,
    Rule,
    compute_host_reputation,
    classify_urls,
)
from lotline.operators.reshape import create_local_dataframe
from tests.llm.samples import sort_rows, read_rows, add_conflicting_columns
from tests.support.datasets import sorted_values, values


def pages(spark, host_counts):
    """Build a pages DataFrame from (bad, good) counts, adding one unlabelled page per host."""
    rows = [
        (f"https://{host}/page", label)
        for host, (num_bad, num_good) in host_counts.items()
        for label in [True] * num_bad + [False] * num_good + [None]
    ]
    return create_local_dataframe(spark, rows, "url string, bad boolean")


def test_job_parses_urls_and_applies_longest_matching_rule(spark, corpus_dir):
    expected = []
    for page_id, url in read_rows(corpus_dir, "pages", "page_id", "url"):
        parts = re.search("://([^/?#]*)([^?#]*)", url or "")
        host, path = (
            (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
        )
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in jobs.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        }
        rule = max(matching_rules, key=len, default=None)
        expected.append((page_id, host, path, rule, matching_rules.get(rule, ALLOW)))
    result_df = jobs.url_verdicts(spark, corpus_dir)
    assert sorted_values(
        result_df, "page_id", "host", "path", "rule", "verdict"
    ) == sort_rows(expected)


def test_labels_are_pooled_by_domain_and_suffix(spark):
    hosts = {
        f"{sub}.site{i}.org": (i % 3, 20) for i in range(15) for sub in ("www", "m")
    }
    hosts |= {f"h{i}.farm.org": (19, 1) for i in range(8)}
    hosts |= {f"shop{i}.zip": (19, i % 2) for i in range(20)}
    hosts |= {f"user{i}.blogs.org": (1, 20) for i in range(10)}
    blocked = {
        "young.farm.org": (2, 0),
        "huge.blogs.org": (3000, 10),
        "few.zip": (2, 0),
    }
    allowed = {
        "new.blogs.org": (0, 0),
        "young.site1.org": (2, 0),
        "honest.farm.org": (0, 200),
    }
    allowed |= {"unknown.example": (0, 0), "pardoned.farm.org": (50, 0)}
    pages_df = add_conflicting_columns(
        pages(spark, hosts | blocked | allowed), "site", "verdict", "_slice"
    )
    result_df = classify_urls(
        pages_df, col("bad"), [Rule(ALLOW, "pardoned.farm.org", "/")]
    )
    rows = values(result_df, "host", "verdict", "site", "_slice")
    assert len(rows) == pages_df.count() and {row[2:] for row in rows} == {
        ("site", "_slice")
    }
    verdicts = dict(row[:2] for row in rows)
    expected = dict.fromkeys(blocked, BLOCK) | dict.fromkeys(allowed, ALLOW)
    assert {host: verdicts[host] for host in expected} == expected


def test_shrinkage_reduces_error_and_bounds_have_expected_coverage(spark):
    rng, true_rates, hosts = random.Random(1), {}, {}
    for domain in range(60):
        mean = rng.betavariate(2, 4)
        for host in (f"h{i}.d{domain}.com" for i in range(8)):
            true_rates[host] = rng.betavariate(20 * mean, 20 * (1 - mean))
            num_bad = sum(rng.random() < true_rates[host] for _ in range(6))
            hosts[host] = num_bad, 6 - num_bad
    rows = compute_host_reputation(pages(spark, hosts), col("bad")).collect()
    shrinkage_mse = np.mean(
        [(row.bad_share - true_rates[row.site]) ** 2 for row in rows]
    )
    raw_mse = np.mean(
        [(row.bad / row.labelled - true_rates[row.site]) ** 2 for row in rows]
    )
    assert shrinkage_mse < raw_mse / 2
    assert (
        0.9
        < np.mean([row.bad_share_bound <= true_rates[row.site] for row in rows])
        < 0.99
    )


def test_hosts_map_to_registered_domain(spark):
    hosts = [
        "me:made-up@A.b.Shop.co.uk.:8080",
        "10.0.0.1",
        "[::1]:80",
        "localhost",
        "x.y.com",
        "",
    ]
    result_df = compute_host_reputation(
        pages(spark, dict.fromkeys(hosts, (0, 0))), col("bad")
    )
    assert sorted_values(result_df, "site", "domain", "suffix") == [
        ("10.0.0.1", "10.0.0.1", ""),
        ("[::1]", "[::1]", ""),
        ("a.b.shop.co.uk", "shop.co.uk", "co.uk"),
        ("localhost", "localhost", "localhost"),
        ("x.y.com", "y.com", "com"),
    ]
