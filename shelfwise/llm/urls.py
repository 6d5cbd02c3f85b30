"""Column expressions to parse URLs, resolve references and extract alias links from HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    transform,
    translate,
    trim,
    when,
)

# In characters, per RFC 1035.
_MAX_DOMAIN_LENGTH = 253
_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)([^#]*+)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)(?<=[?&])(?:utm_[a-z]+|gclid|fbclid|msclkid)=[^&]*+&?"
# Comments and scripts are matched only to skip the tags inside them.
_LINK_OR_META_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*+>)"
)


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z.

    Returns an empty string if the input is null or has no ``://``.
    """
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``, or an empty string if absent."""
    return _extract_url_part(url, 2)


def url_domain(url: Column) -> Column:
    """Extract the host without credentials, port or trailing dot, or an empty string if absent."""
    return regexp_replace(url_host(url), r"(?s)\A.*@|\.?(?::\d*+)?\z", "")


def domain_suffixes(domain: Column) -> Column:
    """Return the domain and its parent domains, excluding any over the maximum domain length."""
    tail = right(concat(lit("."), domain), lit(_MAX_DOMAIN_LENGTH + 1))
    return regexp_extract_all(tail, lit(r"(?s)\.(?=(.+))"), 1)


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal. Returns null if it has no host.

    Sets the scheme to ``http`` and removes credentials, default ports, the host's trailing dot, dot
    segments, tracking parameters and the fragment.
    """
    host = regexp_replace(url_host(url), r"(?s)\A.*@|\.?(?::(?:80|443)?)?\z", "")
    query = regexp_replace(
        regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAM_PATTERN, ""),
        r"[?&]\z",
        "",
    )
    return when(
        host != "",
        concat(lit("http://"), host, _remove_dot_segments(url_path(url)), query),
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a reference against the ``base`` URL.

    Returns null for an empty reference, a bare fragment or a scheme other than HTTP or HTTPS.
    """
    origin = concat(lit("http://"), _extract_url_part(base, 1))
    path = url_path(base)
    base_dir = concat(regexp_extract(path, r"(?s)\A(.*)/", 1), lit("/"))
    return (
        when(reference.rlike(r"(?i)\Ahttps?://"), reference)
        .when(reference.rlike(r"(?i)\A(?:[a-z][a-z0-9+.-]*+:|#|\z)"), None)
        .when(reference.startswith("//"), concat(lit("http:"), reference))
        .when(reference.startswith("/"), concat(origin, reference))
        .when(reference.startswith("?"), concat(origin, path, reference))
        .otherwise(concat(origin, base_dir, reference))
    )


def alias_references(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and ``meta`` refresh tags."""

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(?<!\S)canonical(?!\S)"
        )
        is_refresh = lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        refresh_pattern = (
            r"""(?i)\A[\d.]*+\s*+[;,]\s*+(?:url\s*+=\s*+)?["']?([^"']*+)"""
        )
        return when(
            tag.ilike("<link%") & is_canonical, _extract_attribute(tag, "href")
        ).when(
            is_refresh,
            trim(
                regexp_extract(_extract_attribute(tag, "content"), refresh_pattern, 1)
            ),
        )

    tags = array_remove(regexp_extract_all(html, lit(_LINK_OR_META_PATTERN), 1), "")
    return array_compact(transform(tags, extract_target))


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(
        tag, rf"""(?i)\s{name}\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+)""", 1
    )
    return replace(btrim(value, lit("\"' \t\r\n")), lit("&amp;"), lit("&"))


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments of a path. An empty path becomes ``/``."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "/..", regexp_replace(acc, r"/[^/]*+\z", ""))
            .when(segment == "/.", acc)
            .otherwise(concat(acc, segment))
        )

    terminated = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    resolved = aggregate(
        regexp_extract_all(terminated, lit("/[^/]*+"), 0), lit(""), apply_segment
    )
    return when(path == "", "/").when(path.contains("/."), resolved).otherwise(path)
