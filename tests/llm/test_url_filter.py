"""Test the Bloom filter cascade and the URL rule matching built on it."""

from random import Random

import pytest
from pyspark.sql import functions as F

from courtside.llm.bloom import MAX_CASCADE_BITS, CascadeTooLargeError, build_cascade
from courtside.llm.queries import URL_RULES, url_verdicts
from courtside.llm.url_filter import apply_url_rules
from tests.llm.support import PAGES_SCHEMA, with_colliding_columns
from tests.support import get_executed_plan, make_dataframe, values

RULES_SCHEMA = {"verdict": "string", "host": "string", "path": "string"}


def run_url_filter(spark, pages, rules, **options):
    return values(
        apply_url_rules(
            with_colliding_columns(make_dataframe(spark, PAGES_SCHEMA, pages)),
            make_dataframe(spark, RULES_SCHEMA, rules),
            **options,
        )
    )


def test_cascade_eliminates_first_level_false_positives(spark):
    universe = spark.range(100_000).selectExpr(
        "string(id) AS key", "id < 2000 AS listed"
    )
    cascade = build_cascade(universe.filter("listed"), universe)
    key = F.col("key")
    assert len(cascade.levels) > 2
    assert universe.filter(cascade.levels[0].might_contain(key)).count() > 2500
    assert universe.filter(cascade.contains(key) != F.col("listed")).count() == 0
    with pytest.raises(CascadeTooLargeError):
        build_cascade(universe.filter("listed"), universe, max_bits=1000)


def test_handles_edge_case_urls(spark):
    long_path = "/en/" + "x" * 200_000
    expected = {
        "HTTP://WWW.Example.COM/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?next=/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://É.net/fr/\n://a.com/": ("É.net", "/fr/\n://a.com/", "net/fr/", "block"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        f"http://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(None, None), (None, None), *enumerate(expected)]
    assert run_url_filter(spark, pages, URL_RULES) == [
        (page_id, *expected[url]) for page_id, url in pages
    ]


@pytest.mark.parametrize(
    "max_bits", [MAX_CASCADE_BITS, 768], ids=["one cascade", "shards"]
)
def test_random_rules_with_ties_and_conflicts_match_linear_search(spark, max_bits):
    random = Random(1)

    def generate_host_and_path():
        return ".".join(random.choices("abc", k=random.randint(1, 4))), "/".join(
            ["", *random.choices("xy", k=3)]
        )

    rules = [
        (random.choice(["allow", "block"]), *generate_host_and_path())
        for _ in range(150)
    ]
    rules = [
        (verdict, host, path[: random.randrange(6)]) for verdict, host, path in rules
    ]
    host_paths = [generate_host_and_path() for _ in range(400)]

    def match_best_rule(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
            default=None,
        )
        return (best[1] + best[2], best[0]) if best else (None, "block")

    pages = [
        (page_id, f"http://{host}{path}")
        for page_id, (host, path) in enumerate(host_paths)
    ]
    invalid_rules = [(None, "a", "/x/x/x"), ("allow", None, None)]
    actual = run_url_filter(
        spark, pages, rules + invalid_rules, default="block", max_bits=max_bits
    )
    assert actual == [
        (page_id, *host_path, *match_best_rule(*host_path))
        for page_id, host_path in enumerate(host_paths)
    ]


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, [], URL_RULES) == []
    assert run_url_filter(spark, [(1, "http://a.com/")], []) == [
        (1, "a.com", "/", None, "allow")
    ]


def test_plan_has_no_join_shuffle_or_python_udf(spark, tiny_dir):
    plan = get_executed_plan(url_verdicts(spark, tiny_dir))
    assert not [
        operator
        for operator in ("Join", "Exchange", "Python", "Arrow")
        if operator in plan
    ]
