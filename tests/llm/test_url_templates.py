"""All addresses here are made up for the tests."""

import pytest

from landfall.llm import queries, reference_sql
from landfall.llm.url_templates import ALLOW, Rule, classify_urls
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.corpus import (
    assert_rows_match_sql,
    table,
    add_conflicting_columns,
    write_tables,
)

LABELLED_URLS_SCHEMA = "url string, bad boolean"


def test_templates_propagate_labels_to_unseen_urls(spark):
    def make_labelled_urls(pattern, is_bad):
        return [
            (f"https://{pattern}".format(n=n, name="x" * n), is_bad)
            for n in range(1, 21)
        ]

    labelled_urls = [("https://a.test/ads/x", None), ("https://c.test/only", True)]
    labelled_urls += make_labelled_urls("a.test/ads/{name}", True) + make_labelled_urls(
        "b.test/ads/{name}", False
    )
    for section in ("news", "sport", "arts", "food"):
        labelled_urls += make_labelled_urls(f"a.test/{section}/{{n}}.html", False)
    # Both top-level paths on this host have the same bad-URL rate; only their subpaths differ.
    for prefix, bad_segment, good_segment in (
        ("left", "up", "down"),
        ("right", "down", "up"),
    ):
        labelled_urls += make_labelled_urls(
            f"d.test/{prefix}/{bad_segment}/{{n}}", True
        )
        labelled_urls += make_labelled_urls(
            f"d.test/{prefix}/{good_segment}/{{n}}", False
        )

    expected = {
        "https://A.test/ads/unseen?n=1": ("/ads/*", "block"),
        "https://a.test/ads/permitted": ("/ads/*", "allow"),
        "https://b.test/ads/unseen": ("/ads/*", "allow"),
        "https://c.test/only": ("/*", "allow"),
        "https://d.test/left/up/99": ("/left/up/{n}", "block"),
        "https://d.test/right/up/99/": ("/right/up/{n}", "allow"),
        **{f"https://e.test/{n}f3a9c0d41be77aa": ("/{id}", "allow") for n in range(3)},
        **{
            f"https://f.test/{x}/{n}": ("/*/{n}", "allow")
            for x in "xy"
            for n in range(3)
        },
    }
    pages = add_conflicting_columns(
        table(spark, "pages", enumerate(expected)), "shape", "host", "bad"
    )
    rules = [Rule(ALLOW, "a.test", "/ads/permitted")]
    rows = classify_urls(
        pages, spark.createDataFrame(labelled_urls, LABELLED_URLS_SCHEMA), rules
    ).collect()
    assert {row.url: (row.template, row.verdict) for row in rows} == expected
    assert (
        min(rows).purity == pytest.approx((20 + 5 * 61 / 201) / 25)
        and min(rows).shape == "mine"
    )


def test_rule_matching_and_edge_case_urls(spark, tmp_path):
    deep_path = "/x" * 3000
    cases = [
        (None, "", "", None, "allow"),
        ("example.org/es/1", "", "", None, "allow"),
        (
            "http://WWW.Example.ORG/es/1?a=/b#c",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://É.com/de/\nx://y", "É.com", "/de/\nx://y", "com/de/", "block"),
        ("://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        (f"http://a.net{deep_path}", "a.net", deep_path, None, "allow"),
    ]
    input_dir = write_tables(tmp_path, pages=[(None, case[0]) for case in cases * 2])
    result = queries.url_verdicts(spark, input_dir).select(
        "host", "path", "rule", "verdict"
    )
    assert_same_rows(result.collect(), [case[1:] for case in cases * 2])


def test_empty_input(spark, tmp_path):
    assert queries.url_verdicts(spark, write_tables(tmp_path)).collect() == []


def test_query_matches_reference_sql(spark, sample_dir, as_if_large):
    result = queries.url_verdicts(spark, sample_dir)
    assert_rows_match_sql(result, sample_dir, reference_sql.URL_RULE_MATCHES_SQL)
    assert "Python" not in get_query_plan(result)
