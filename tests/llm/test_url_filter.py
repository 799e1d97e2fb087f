from random import Random

import pytest

from reelwire.llm import queries
from reelwire.llm.url_filter import (
    Rule,
    UrlModel,
    UrlSettings,
    apply_rules,
    classify_urls,
)
from tests.llm.support import generate_words, with_conflicting_columns
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    get_executed_plan,
    records,
    collect_rows,
)

LABELLED_URLS_SCHEMA = "url string, verdict string"

URL_RULE_CASES = [
    (
        "https://A.Example.ORG/es/x?y#z",
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("http://example.org/en/27", "example.org", "/en/27", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("x://com/de/\n", "com", "/de/\n", "com/de/", "block"),
    ("http://É.com/fr/?u=http://b.com/de/", "É.com", "/fr/", "com/fr/", "allow"),
    ("http://example.org", "example.org", "", None, None),
    ("http://example.org?/es/", "example.org", "", None, None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, None),
    ("example.org/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def make_labelled_urls(seed: int) -> list[tuple[str, str]]:
    """Generate labelled URLs, blocking only those with "casino" in the host or "promo" in the path."""
    rng, rows = Random(seed), []
    for _ in range(1500):
        host, directory, page = generate_words(rng, 3)
        host_keyword, path_keyword = rng.choices(["", "", "casino", "promo"], k=2)
        is_blocked = host_keyword == "casino" or path_keyword == "promo"
        url = f"https://{host}{host_keyword}.example/{directory}/{path_keyword}{page}"
        rows.append((url, "block" if is_blocked else "allow"))
    return rows


def test_longest_matching_rule_takes_precedence(spark):
    pages = create_df(spark, "url string", *[row[:1] for row in URL_RULE_CASES])
    assert_rows_equal(apply_rules(pages, queries.URL_RULES), URL_RULE_CASES)


def test_ties_resolve_to_block_and_invalid_verdicts_are_rejected(spark):
    pages = create_df(spark, "url string", ("http://a.net/",))
    rules = [Rule("allow", "net", "/"), Rule("block", "NET", "/")]
    assert_rows_equal(
        apply_rules(pages, rules).select("rule", "verdict"), [("net/", "block")]
    )
    with pytest.raises(ValueError):
        Rule("deny", "net")


def test_model_is_accurate_on_held_out_urls(spark):
    model = UrlModel.fit(
        create_df(spark, LABELLED_URLS_SCHEMA, *make_labelled_urls(1)),
        UrlSettings(max_examples=800),
    )
    held_out = make_labelled_urls(2)
    classified_df = classify_urls(
        create_df(spark, LABELLED_URLS_SCHEMA, *held_out), [], model
    ).select("url", "verdict")
    assert sum(map(tuple.__eq__, collect_rows(classified_df), held_out)) >= 0.98 * len(
        held_out
    )


def test_handles_edge_case_rows(spark):
    model = UrlModel.fit(
        create_df(spark, LABELLED_URLS_SCHEMA, ("http://a/", None), (None, "maybe"))
    )
    urls = [None, "", "http://a.com/de/" + "x" * 500_000, "http://b/", "http://b/"]
    pages = with_conflicting_columns(
        create_df(spark, "url string", *zip(urls)), "host", "rule", "address"
    )
    classified_df = classify_urls(pages, queries.URL_RULES, model)
    expected = [("allow", 0.5, "address")] * 4 + [("block", 0.5, "address")]
    assert_rows_equal(
        classified_df.select("verdict", "block_chance", "address"), expected
    )
    assert_rows_equal(classify_urls(pages.limit(0), queries.URL_RULES, model), [])


def test_query_generalizes_rules_to_unmatched_hosts(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir)
    assert get_executed_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result)
    rows = result.collect()
    assert len(rows) == len(records(sample_dir, "pages"))
    assert {row.verdict for row in rows if row.rule is None} == {"allow", "block"}
    assert all((row.block_chance > 0.5) == (row.verdict == "block") for row in rows)
