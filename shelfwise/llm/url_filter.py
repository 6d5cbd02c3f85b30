"""Allow or block pages by URL rules, and propagate blocks to every alias of a blocked URL.

Two URLs are aliases if their normalized forms are connected by redirects and canonical links,
followed in either direction. Uncrawled URLs are included, so a shortened link is blocked when its
target is. Only DataFrame functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from shelfwise.llm.components import connected_components
from shelfwise.llm.rows import join_on_computed_keys
from shelfwise.llm.urls import (
    alias_references,
    domain_suffixes,
    normalize_url,
    resolve_url,
    url_domain,
    url_host,
    url_path,
)
from shelfwise.operators.joins import join_lookup, semi_join
from shelfwise.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, with a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(
                f"a rule needs a host and must say {ALLOW} or {BLOCK}: {self}"
            )

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    redirects: DataFrame | None = None,
    blocklist: DataFrame | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``verdict`` and three reason columns, based on ``url`` and ``html``.

    ``rule`` names the longest rule matching the URL, with ties going to allow. A page's own rule
    takes precedence, so an explicit allow overrides any inherited block. Allows do not propagate: a
    site cannot unblock itself by linking to an allowed URL. If no rule matches, the normalized URL
    is tried. Failing that, the page is blocked if it falls under a ``domain`` in ``blocklist``
    (``listed_domain`` is the longest match) or has a blocked alias (``blocked_alias`` is the
    smallest). ``redirects`` is an optional redirect log with ``url`` and ``location`` columns.

    A null or hostless URL has no aliases and is allowed; null or empty HTML has no links. Each
    input row is returned once, duplicates get the same result, and existing columns with the same
    names are overwritten. The rules compile to one expression, which suits up to a few thousand
    rules. The blocklist can be any size; its null, empty and duplicate entries are ignored.
    """
    references = pages.select(
        "url", explode(alias_references(col("html"))).alias("location")
    )
    if redirects is not None:
        references = references.union(redirects.select("url", "location"))
    url = col("url")
    alias_classes = find_alias_classes(references)
    listed_sites = None
    if blocklist is not None:
        listed_sites = _find_blocklisted_sites(
            pages.select(url).union(alias_classes.select("node")), blocklist
        )
    blocked_aliases = materialize(
        _find_blocked_aliases(alias_classes, rules, listed_sites)
    )
    verdict = coalesce(
        _matching_rule_attribute(url, rules, "verdict"),
        _direct_verdict(normalize_url(url), rules),
        when(col("blocked_alias").isNull(), ALLOW).otherwise(BLOCK),
    )
    enriched = join_on_computed_keys(
        _with_listed_domain(pages, url, listed_sites),
        {"node": normalize_url(url)},
        blocked_aliases,
    )
    return enriched.withColumns(
        {
            "host": url_host(url),
            "path": url_path(url),
            "rule": _matching_rule_attribute(url, rules, "name"),
            "verdict": verdict,
        }
    )


def find_alias_classes(references: DataFrame) -> DataFrame:
    """Map each normalized URL with an alias (``node``) to its class's smallest URL (``component``).

    Each row of ``references`` is a link from ``url`` to ``location``, which may be relative.
    """
    targets = references.select(
        "url", resolve_url(col("url"), col("location")).alias("target")
    )
    edges = targets.select(normalize_url(col("url")), normalize_url(col("target")))
    components = connected_components(edges)
    return components.union(components.select("component", "component").distinct())


def _find_blocklisted_sites(urls: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return each blocklisted ``site`` among the URLs, with its ``listed_domain``.

    Sites are deduplicated before the join, so each is looked up once regardless of its page count.
    """
    entry = btrim("domain", lit(". \t\r\n"))
    domains = blocklist.select(url_domain(concat(lit("://"), entry)).alias("domain"))
    sites = materialize(urls.select(url_domain(col("url")).alias("site")).distinct())
    suffixes = sites.withColumn("domain", explode(domain_suffixes(col("site"))))
    longest_match = max_by("domain", length("domain")).alias("listed_domain")
    return materialize(
        semi_join(suffixes, domains, "domain").groupBy("site").agg(longest_match)
    )


def _with_listed_domain(
    df: DataFrame, url: Column, listed_sites: DataFrame | None
) -> DataFrame:
    if listed_sites is None:
        return df.withColumn("listed_domain", lit(None).cast("string"))
    return join_on_computed_keys(df, {"site": url_domain(url)}, listed_sites)


def _direct_verdict(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the matching rule's verdict, else block if ``listed_domain`` is set, else null."""
    blocklist_verdict = when(col("listed_domain").isNotNull(), BLOCK)
    return coalesce(_matching_rule_attribute(url, rules, "verdict"), blocklist_verdict)


def _find_blocked_aliases(
    alias_classes: DataFrame, rules: Sequence[UrlRule], listed_sites: DataFrame | None
) -> DataFrame:
    node = col("node")
    blocked = _with_listed_domain(alias_classes, node, listed_sites).filter(
        _direct_verdict(node, rules) == BLOCK
    )
    blocked_classes = materialize(
        blocked.groupBy("component").agg(F.min("node").alias("blocked_alias"))
    )
    return join_lookup(alias_classes, blocked_classes, "component").select(
        "node", "blocked_alias"
    )


def _matching_rule_attribute(
    url: Column, rules: Sequence[UrlRule], attribute: str
) -> Column:
    """Return an attribute of the highest-priority rule matching the URL, or null if none does."""
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != ALLOW, rule.name)
    )

    def match_rules(parts: Column) -> Column:
        cases = (
            when(
                parts["host"].endswith("." + rule.host)
                & parts["path"].startswith(rule.path),
                getattr(rule, attribute),
            )
            for rule in ranked
        )
        return coalesce(*cases, lit(None).cast("string"))

    # Pass the parts as a lambda argument so the URL is parsed once rather than once per rule.
    parts = struct(
        concat(lit("."), url_host(url)).alias("host"), url_path(url).alias("path")
    )
    return transform(array(parts), match_rules)[0]
