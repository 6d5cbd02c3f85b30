"""Tests for URL rules and their propagation to aliases. All sites are made up."""

from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col, lit, nvl2

from shelfwise.llm import queries, queries_sql
from shelfwise.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from shelfwise.llm.urls import alias_references, normalize_url, resolve_url
from shelfwise.session import create_local_df
from tests.llm.corpus import table
from tests.support import assert_matches_sql, physical_plan, rows

RULES = [
    UrlRule(BLOCK, "bad.test"),
    UrlRule(ALLOW, "good.test"),
    UrlRule(ALLOW, "bad.test", "/ok"),
]


def canonical_link_html(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


def refresh(target):
    return f"<META content='0; URL={target}' HTTP-EQUIV=Refresh>"


def evaluate(spark, column_fn, values):
    df = create_local_df(spark, [(value,) for value in values], "value string")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_rules_match_sql(spark, corpus_dir):
    verdicts = queries.url_verdicts(spark, corpus_dir)
    rule_verdicts = verdicts.withColumn("verdict", nvl2("rule", "verdict", lit(None)))

    assert_matches_sql(
        rule_verdicts.drop("blocked_alias"), queries_sql.MATCHING_URL_RULES, corpus_dir
    )
    assert "Python" not in physical_plan(verdicts)


def test_job_reads_blocklist_and_redirect_log(spark, tmp_path):
    pages = [
        (i, f"http://{name}.test/", None)
        for i, name in enumerate(["spam", "short", "fine"])
    ]
    table(spark, "pages", pages).write.parquet(f"{tmp_path}/pages.parquet")
    redirects = create_local_df(
        spark, [(pages[1][1], pages[0][1])], "url string, location string"
    )
    redirects.write.parquet(f"{tmp_path}/log")
    (tmp_path / "domains").write_text("# fine.test\n\nspam.test\n")

    verdicts = queries.url_verdicts(
        spark,
        str(tmp_path),
        redirect_log=f"{tmp_path}/log",
        blocklist=f"{tmp_path}/domains",
    )

    actual = rows(verdicts.select("page_id", "verdict", "listed_domain"))
    assert actual == [(0, BLOCK, "spam.test"), (1, BLOCK, None), (2, ALLOW, None)]


def test_allow_takes_precedence_for_equal_length_rules(spark):
    rules = [UrlRule(BLOCK, "a.test", "/"), UrlRule(ALLOW, "test", "/xy")]
    pages = table(spark, "pages", [(1, "http://a.test/xyz", None)])

    assert rows(filter_urls(pages, rules).select("rule", "verdict")) == [
        ("test/xy", ALLOW)
    ]
    assert rows(filter_urls(pages, []).select("rule", "verdict")) == [(None, ALLOW)]
    with pytest.raises(ValueError):
        UrlRule("maybe", "a.test")


def test_url_resolution_matches_urljoin(spark):
    base = "http://a.test/b/c/d?q"
    references = (
        "g ./g g/ /g //g.test/ ?y g?y . .. ../g ../../../g /./g g. ..g g/../h".split()
    )

    actual = evaluate(
        spark, lambda ref: normalize_url(resolve_url(lit(base), ref)), references
    )

    assert actual == [urljoin(base, reference) for reference in references]
    ignored_refs = ["", "#top", "mailto:x@a.test", "javascript:go()", None]
    assert (
        evaluate(spark, lambda ref: resolve_url(lit(base), ref), ignored_refs)
        == [None] * 5
    )


def test_extracts_aliases_only_from_valid_canonical_and_refresh_tags(spark):
    cases = {
        "<link href=/a?x=1&amp;y=2 rel='alternate canonical'>": ["/a?x=1&y=2"],
        '<meta http-equiv="refresh" content="5;url=\'/b\'">'
        + canonical_link_html("/c"): ["/b", "/c"],
        '<link rel="stylesheet" href="/s"><meta name="refresh" content="0;url=/d">': [],
        f"<script>write('{canonical_link_html('/e')}')</script>": [],
        "<p>" * 300_000 + canonical_link_html("/f") + "<!--" * 50_000: ["/f"],
    }

    assert evaluate(spark, alias_references, cases) == list(cases.values())
