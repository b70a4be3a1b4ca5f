"""URL verdicts against trying every rule. All hosts are made up for the tests."""

import random

import pytest

from rulescope.llm import queries
from rulescope.llm.definitions import get_query_sql
from rulescope.llm.url_filter import UrlFilter
from rulescope.storage.scratch import create_local_dataframe
from tests.llm.support import collect_values, with_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan, run_sql


def make_rules_df(spark, rules):
    return create_local_dataframe(
        spark, "host string, path string, verdict string", rules
    )


def make_urls_df(spark, urls):
    return create_local_dataframe(
        spark, "doc_id int, url string", list(enumerate(urls))
    )


def collect_verdicts(verdicts_df) -> list[tuple]:
    rows = verdicts_df.select("doc_id", "host", "path", "rule", "verdict").collect()
    return [row[1:] for row in sorted(rows)]


def test_crawl_policy_handles_edge_case_urls(spark):
    long_host = "a." * 50_000 + "net"
    expected = {
        "HTTP://A.Example.NET/en/x?q": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "x://example.net/EN/#/en/": ("example.net", "/EN/", "net/", "block"),
        "x://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://example.net?/en/": ("example.net", "", None, "allow"),
        "x://internet/": ("internet", "/", None, "allow"),
        "x://É.org/fr/\n://net/": ("É.org", "/fr/\n://net/", "org/fr/", "allow"),
        "x://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        f"://{long_host}/": (long_host, "/", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    url_filter = UrlFilter.build(make_rules_df(spark, queries.URL_RULES))
    verdicts_df = url_filter.judge(
        with_conflicting_columns(
            make_urls_df(spark, [*expected] * 2), "host", "verdict"
        )
    )
    assert collect_verdicts(verdicts_df) == [*expected.values()] * 2
    assert "Exchange" not in get_physical_plan(verdicts_df)
    assert url_filter.judge(make_urls_df(spark, [])).isEmpty()


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_sharded_index_matches_brute_force_despite_hash_collisions(spark, digest_bits):
    rng = random.Random(digest_bits)

    def generate_location() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(2, 4)))
        segments = rng.choices(["x", "", "ü"], k=rng.randrange(4))
        return host, "".join(f"/{segment}" for segment in segments)

    rules = {generate_location(): rng.choice(["allow", "block"]) for _ in range(150)}
    locations = [generate_location() for _ in range(600)]

    def find_longest_match(host: str, path: str) -> tuple:
        matches = [
            (
                len(host_suffix + path_prefix),
                len(host_suffix),
                host_suffix + path_prefix,
                verdict,
            )
            for (host_suffix, path_prefix), verdict in rules.items()
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        return host, path, *max(matches, default=(0, 0, None, "block"))[2:]

    rules_df = make_rules_df(
        spark, [(*location, verdict) for location, verdict in rules.items()]
    )
    url_filter = UrlFilter.build(rules_df, shard_bytes=3_000, digest_bits=digest_bits)
    verdicts_df = url_filter.judge(
        make_urls_df(spark, [f"x://{host}{path}" for host, path in locations]), "block"
    )
    assert len(url_filter.shard_files) > 1
    assert collect_verdicts(verdicts_df) == [
        find_longest_match(*location) for location in locations
    ]


def test_url_filter_handles_edge_case_rules(spark):
    rules = [
        ("A", None, "allow"),
        ("a", "", "block"),
        ("b", "/", None),
        (None, "/", "block"),
    ]
    rules += [("b", "c/", "block"), ("b/", "", "block")]
    urls_df = make_urls_df(spark, ["x://a", "x://b/", "x://bc/", "x:///"])
    verdicts_df = UrlFilter.build(make_rules_df(spark, rules)).judge(urls_df)
    assert collect_values(verdicts_df, "verdict") == [
        "block",
        "allow",
        "allow",
        "allow",
    ]
    assert (
        collect_values(UrlFilter.build(make_rules_df(spark, [])).judge(urls_df), "rule")
        == [None] * 4
    )
    with pytest.raises(ValueError, match="over 10"):
        UrlFilter.build(make_rules_df(spark, rules), max_index_bytes=10)


def test_url_verdicts_query_matches_sql(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    assert_rows_equal(
        queries.url_verdicts(spark, input_dir),
        run_sql(input_dir, get_query_sql("url_verdicts")),
    )
