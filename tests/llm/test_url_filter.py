"""Tests for URL filter rules and host reputation scoring on synthetic URLs."""

import pytest

from catalytics.llm.queries import URL_RULES, url_verdicts
from catalytics.llm.url_filter import evaluate_urls
from tests.llm.support import (
    collect_by_id,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import make_df

EXPECTED_URL_OUTCOMES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.net/x": ("", "", None, "allow"),
    "http://Example.NET": ("example.net", "", None, "allow"),
    "http://example.net?a=/en/": ("example.net", "", None, "allow"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://a.b.example.net/en/1#x?y": (
        "a.b.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://internet/": ("internet", "/", None, "allow"),
    "x://É.example.com/de/a://b\n": (
        "É.example.com",
        "/de/a://b\n",
        "example.com/de/",
        "block",
    ),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "://x.org/fr/"
    + "p" * 100_000: ("x.org", "/fr/" + "p" * 100_000, "org/fr/", "allow"),
}


def run_url_filter(spark, rows, rules=URL_RULES):
    schema = {"page_id": "bigint", "url": "string", "is_bad": "boolean"}
    return evaluate_urls(with_conflicting_columns(make_df(spark, rows, schema)), rules)


def test_longest_matching_rule_applies_without_labels(spark):
    rows = [(page_id, url, None) for page_id, url in enumerate(EXPECTED_URL_OUTCOMES)]
    verdicts = run_url_filter(
        spark, [*rows, rows[5], (None, rows[5][1], None)]
    ).collect()
    assert len(verdicts) == len(rows) + 2
    for row in verdicts:
        assert (
            row[1:5]
            == EXPECTED_URL_OUTCOMES[rows[5 if row.page_id is None else row.page_id][1]]
        )


def test_host_reputation_is_smoothed_toward_parent_domain(spark, without_broadcasts):
    label_counts = {
        **{f"h{host}.fine{n}.org": (n % 3, 20) for n in range(12) for host in range(2)},
        **{f"h{host}.junk.org": (19, 20) for host in range(4)},
        "new.junk.org": (0, 0),
        "user@new.junk.org.:8080": (0, 0),
        "reformed.other.org": (2, 300),
        "spam.other.org": (60, 60),
        "unlucky.fine1.org": (1, 1),
        "stranger.info": (0, 0),
        "a.junk.co.uk": (40, 40),
        "a.fine.co.uk": (0, 40),
        "b.junk.co.uk": (0, 0),
        "b.fine.co.uk": (0, 0),
        "10.0.0.1": (40, 40),
    }
    pages = [
        (f"http://{host}/", i < n_bad)
        for host, (n_bad, n_labelled) in label_counts.items()
        for i in range(n_labelled)
    ]
    pages += [(f"http://{host}/", None) for host in label_counts] + [
        ("http://h0.junk.org/fr/", None)
    ]
    verdicts = run_url_filter(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)]
    ).collect()
    by_host = {row.host: row for row in verdicts if row.path == "/"}

    blocked_hosts = {host for host, row in by_host.items() if row.verdict == "block"}
    assert blocked_hosts >= {
        "h0.junk.org",
        "spam.other.org",
        "a.junk.co.uk",
        "10.0.0.1",
    }
    assert not [host for host in blocked_hosts if "fine" in host]
    assert blocked_hosts.isdisjoint({"reformed.other.org", "stranger.info"})
    assert (
        by_host["unlucky.fine1.org"].bad_share
        < 0.5
        < 0.9
        < by_host["new.junk.org"].bad_share
    )
    assert by_host["user@new.junk.org.:8080"][4:] == by_host["new.junk.org"][4:]
    assert (
        by_host["b.fine.co.uk"].bad_share
        < 0.1
        < 0.9
        < by_host["b.junk.co.uk"].bad_share
    )
    assert all(0 <= row.bad_share_low <= row.bad_share <= 1 for row in verdicts)
    assert [row.verdict for row in verdicts if row.path == "/fr/"] == ["allow"]


def test_url_verdicts_cover_every_page_without_python_workers(spark, sample):
    verdicts_df = url_verdicts(spark, sample)
    verdicts = collect_by_id(verdicts_df, "page_id")
    assert len(verdicts) == spark.read.parquet(f"{sample}/pages.parquet").count()
    mean_bad_share = sum(row["bad_share"] for row in verdicts.values()) / len(verdicts)
    assert mean_bad_share == pytest.approx(0.25, abs=0.15)
    assert not uses_python_workers(verdicts_df)
