"""Tests for URL filter rules and the URL classifier. All URLs are synthetic."""

from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_key, query_corpus, prose, table
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples
from tillwise.llm import queries, queries_sql
from tillwise.llm.url_filter import UrlRule, apply_rules, filter_urls, train_url_model

EXPECTED_URL_PARTS = {
    "HTTP://Blog.EXAMPLE.org/es/1?q=/x#y": (
        "blog.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://a.org?next=/es/": ("a.org", "", None, None),
    "http://a.com/DE/": ("a.com", "/DE/", None, None),
    "x://ÄB.com/de/#/fr/": ("Äb.com", "/de/", "com/de/", "block"),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, None),
    "http://a.net/go/http://b.org/": ("a.net", "/go/http://b.org/", None, None),
    "http://a.org/line\nbreak": ("a.org", "/line\nbreak", "org/", "allow"),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_labelled_urls(seeds: range) -> list[tuple[str, str]]:
    templates = {
        "https://{}-casino.example/{}": "block",
        "https://{}.example/cheap-pills/{}": "block",
        "https://{}.example/history/casino-{}": "allow",
        "https://news.{}.example/story/{}": "allow",
    }
    word_pairs = [prose(seed, 2).split() for seed in seeds]
    return [
        (template.format(*words), verdict)
        for words in word_pairs
        for template, verdict in templates.items()
    ]


def test_parses_edge_case_urls_and_matches_rules(spark):
    result_df = apply_rules(
        table(spark, [(url,) for url in EXPECTED_URL_PARTS], url="string"),
        queries.URL_RULES,
    )
    assert {
        url: tuple(parts) for url, *parts in result_df.collect()
    } == EXPECTED_URL_PARTS


def test_equal_length_rules_prefer_longer_host_then_block(spark):
    rules = [UrlRule("block", "org", "/abc"), UrlRule("allow", "x.org", "/a")]
    rules += [UrlRule("allow", "net"), UrlRule("block", "net")]
    urls_df = table(spark, [("http://x.org/abc",), ("http://x.net/",)], url="string")
    assert collect_sorted_tuples(apply_rules(urls_df, rules), "rule", "verdict") == [
        ("net/", "block"),
        ("x.org/a", "allow"),
    ]


def test_model_learns_from_host_and_path_and_rules_take_precedence(spark):
    invalid_rows = [
        (None, "block"),
        ("https://a.example/", None),
        ("https://a.example/", "unsure"),
    ]
    model = train_url_model(
        table(
            spark,
            make_labelled_urls(range(40)) * 2 + invalid_rows,
            url="string",
            verdict="string",
        )
    )

    unseen = make_labelled_urls(range(40, 70)) + [
        ("https://big-casino.example/", "allow")
    ]
    pages_df = table(spark, unseen, url="string", features="string").withColumn(
        "Verdict", F.lit(7)
    )
    verdicts_df = filter_urls(pages_df, [UrlRule("allow", "big-casino.example")], model)
    assert (
        collect_by_key(verdicts_df, "url", "verdict")
        == collect_by_key(verdicts_df, "url", "features")
        == dict(unseen)
    )
    assert "Exchange" not in get_physical_plan(verdicts_df)
    assert "Python" not in get_physical_plan(verdicts_df)

    edge_cases_df = table(
        spark,
        [(None,), (None,), ("",), ("http://a.example/" + "é/" * 100_000,)],
        url="string",
    )
    assert [
        0 < prob < 1
        for (prob,) in collect_sorted_tuples(
            filter_urls(edge_cases_df, [], model), "block_probability"
        )
    ] == [True] * 4


def test_single_class_or_empty_training_set_gives_constant_verdict(spark):
    urls_df = table(
        spark, [("http://a.example/", "block")], url="string", verdict="string"
    )
    for train_df, verdict in ((urls_df, "block"), (urls_df.limit(0), "allow")):
        assert collect_sorted_tuples(
            filter_urls(urls_df, [], train_url_model(train_df)), "rule", "verdict"
        ) == [(None, verdict)]


def test_job_matches_reference_sql_where_a_rule_applies(spark, medium_data):
    verdicts_df = queries.url_verdicts(spark, medium_data)
    assert {
        verdict
        for (verdict,) in collect_sorted_tuples(
            verdicts_df.where("rule IS NULL"), "verdict"
        )
    } == {"allow", "block"}
    rule_verdicts_df = verdicts_df.drop("block_probability").withColumn(
        "verdict", F.when(F.col("rule").isNotNull(), F.col("verdict"))
    )
    assert_same_rows(
        rule_verdicts_df, query_corpus(medium_data, queries_sql.MATCHING_URL_RULES)
    )
