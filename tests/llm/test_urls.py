from random import Random

import pytest

from feescope.llm.urls import RULE_SCHEMA, apply_url_rules
from feescope.workspace import create_small_dataframe
from tests.llm import corpus


def run_url_filter(spark, urls, rules, **options):
    pages_df = create_small_dataframe(
        spark, list(enumerate(urls)), "page_id long, url string"
    )
    result_df = apply_url_rules(
        pages_df, create_small_dataframe(spark, rules, RULE_SCHEMA), **options
    )
    return [row[2:] for row in sorted(result_df.collect())]


def test_matches_rules_by_host_and_path_and_handles_edge_case_urls(spark):
    rules = [
        ("NET", "/", "block"),
        ("example.net", "/en/", "allow"),
        ("org", None, None),
        (None, "", None),
    ]
    cases = {
        "HTTP://WWW.Example.NET/en/A?b=/c#d": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://a.org/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "://ÉA.org#x\ny": ("Éa.org", "", "org", "block"),
        f"a://{'b.' * 50_000}net{'/c' * 50_000}": (
            f"{'b.' * 50_000}net",
            "/c" * 50_000,
            "net/",
            "block",
        ),
        **dict.fromkeys([None, "", "example.net/en/"], ("", "", None, "allow")),
    }
    assert run_url_filter(spark, cases, rules) == list(cases.values())


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_verdicts_match_brute_force_despite_prefix_collisions(
    either_size, spark, prefix_bytes
):
    rng = Random(7)

    def make_host_and_path(min_labels: int) -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "c"], k=rng.randint(min_labels, 4))
        return ".".join(labels), "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))

    def get_expected_row(host: str, path: str) -> tuple:
        matching_rules = [
            (len(h + p), len(h), h + p, v)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}")
            if path.startswith(p)
        ]
        return host, path, *max(matching_rules, default=(0, 0, None, "review"))[2:]

    rules = [
        (*make_host_and_path(2), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    locations = [make_host_and_path(1) for _ in range(300)] + [("a.b", "/x")] * 150
    urls = [f"https://{host}{path}" for host, path in locations]
    actual = run_url_filter(
        spark, urls, rules, default="review", prefix_bytes=prefix_bytes
    )
    assert actual == [get_expected_row(*location) for location in locations]


def test_preserves_duplicates_and_other_columns_and_handles_empty_input(spark):
    pages_df = create_small_dataframe(
        spark, [(None, "http://a.net/")] * 2, "page_id long, url string"
    )
    result_df = apply_url_rules(
        corpus.with_clashing_columns(pages_df),
        create_small_dataframe(spark, [], RULE_SCHEMA),
    )
    assert [row.verdict for row in result_df.collect()] == ["allow"] * 2
    corpus.assert_other_columns_kept(result_df, "host", "path", "rule", "verdict")
    assert run_url_filter(spark, [], [("net", "/", "block")]) == []
