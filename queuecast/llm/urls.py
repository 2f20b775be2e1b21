"""Rule-based blocking of URLs and their aliases. Uses only DataFrame operations that run in the JVM."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.components import connected_components
from queuecast.llm.frames import (
    join_skewed_aggregate,
    quoted,
    scratch_work,
    unused_name,
)
from queuecast.operators.joins import lookup_join
from queuecast.storage.folders import stage

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TRACKING_PARAMETER = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*&?"
_CANONICAL_TAG = r"""(?i)<link\s[^<>]*?\brel\s*=\s*["']?canonical\b[^<>]*>"""
_REFRESH_TAG = r"""(?i)<meta\s[^<>]*?\bhttp-equiv\s*=\s*["']?refresh\b[^<>]*>"""
#: HTML comments and elements whose content is not treated as markup. If unclosed, they extend to the end of the page.
_IGNORED_HTML = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|textarea|template)\b.*?(?:</\1|\z)"
)
_HREF = r"""(?i)\bhref\s*=\s*["']?\s*([^"'\s>]+)"""
_REFRESH_TARGET = r"""(?i)[;,]\s*url\s*=\s*["']?\s*([^"'\s>]+)"""
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "blocked_by")


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build a table of ``verdict``, ``host`` and ``path`` from pairs such as ``("block", "example.org/es/")``."""
    rows = [
        [verdict, rule.partition("/")[0], "/" + rule.partition("/")[2]]
        for verdict, rule in rules
    ]
    exploded = spark.range(1).select(
        F.explode(F.lit(rows).cast("array<array<string>>")).alias("rule")
    )
    return exploded.select(
        *(
            F.col("rule")[i].alias(name)
            for i, name in enumerate(("verdict", "host", "path"))
        )
    )


def extract_page_links(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Extract a ``(source, target)`` row for each page's canonical link and meta refresh redirect.

    Relative targets are resolved per RFC 3986. Tags inside comments and scripts are ignored. The entire page is
    searched, and null HTML yields no links.
    """
    pages = pages.select(
        F.col(url_column).alias("source"),
        F.regexp_replace(html_column, _IGNORED_HTML, "").alias("markup"),
    )
    targets = [
        F.regexp_extract(F.regexp_extract("markup", tag_pattern, 0), target_pattern, 1)
        for tag_pattern, target_pattern in (
            (_CANONICAL_TAG, _HREF),
            (_REFRESH_TAG, _REFRESH_TARGET),
        )
    ]
    links = pages.select("source", F.explode(F.array(*targets)).alias("target"))
    target = F.replace(F.col("target"), F.lit("&amp;"), F.lit("&"))
    resolved = links.where(F.col("target") != "").withColumn(
        "target", _resolve_url(F.col("source"), target)
    )
    return resolved.withColumn("target", _remove_dot_segments(F.col("target")))


def filter_urls(
    pages: DataFrame, rules: DataFrame, links: DataFrame, url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the ``verdict`` and, if blocked via an alias, ``blocked_by``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule wins, and
    allow wins ties. A URL with no matching rule is blocked if a rule blocks any of its aliases, and allowed otherwise.
    An explicit allow is never overridden, but does not extend to aliases. A URL that is null or has no ``://`` has an
    empty host and path, no rule and no aliases. Every input row is returned, including duplicates, so an empty input
    returns no rows. URLs may be any length: host suffix lookups are capped at the label count of the deepest rule.

    Args:
        rules: ``verdict``, ``host`` and ``path``, as returned by ``build_rule_table``.
        links: Redirects and canonical links as ``(source, target)``. URLs are aliases if they are transitively linked,
            or if they differ only in scheme, ``www.``, tracking parameters, fragment or a trailing slash.
    """
    url = F.col(url_column)
    join_key = unused_name("url")
    with scratch_work(pages.sparkSession):
        links = stage(links.select("source", "target"))
        link_urls = links.select(F.explode(F.array("source", "target")).alias("url"))
        distinct_urls = (
            pages.select(url.alias("url"))
            .union(link_urls)
            .where(F.col("url").contains("://"))
            .distinct()
        )
        aliases = connected_components(
            links.select(_address(links.source), _address(links.target)).toDF("a", "b")
        )
        rule_matches = (
            _match_rules(distinct_urls, rules)
            .withColumn("node", _address(F.col("url")))
            .join(aliases, "node", "left")
        )
        rule_matches = stage(
            rule_matches.withColumn("component", F.coalesce("component", "node")).drop(
                "node"
            )
        )
        blocked_components = (
            rule_matches.where(F.col("verdict") == BLOCK)
            .groupBy("component")
            .agg(F.min("url").alias("blocked_by"))
        )
        url_verdicts = join_skewed_aggregate(
            rule_matches, blocked_components, "component", "left"
        ).select(
            F.col("url").alias(join_key),
            "rule",
            F.coalesce("verdict", F.when(F.col("blocked_by").isNotNull(), BLOCK)).alias(
                "verdict"
            ),
            F.when(F.col("rule").isNull(), F.col("blocked_by")).alias("blocked_by"),
        )
        url_verdicts = stage(
            url_verdicts.where(F.col("verdict").isNotNull()), lasting=True
        )
    passthrough_columns = [
        quoted(name) for name in pages.columns if name.lower() not in _OUTPUT_COLUMNS
    ]
    parsed = pages.select(
        *passthrough_columns,
        url.alias(join_key),
        _extract_host(url).alias("host"),
        _path(url).alias("path"),
    )
    verdict = F.coalesce("verdict", F.lit(ALLOW)).alias("verdict")
    return parsed.join(url_verdicts, join_key, "left").select(
        *passthrough_columns, "host", "path", "rule", verdict, "blocked_by"
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with its best matching rule, found by joining on its host suffixes."""
    normalised_rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"), "path", "verdict"
    ).dropna()
    max_labels = (
        normalised_rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    )
    parsed = urls.select(
        "url",
        _path(F.col("url")).alias("url_path"),
        _extract_host(F.col("url")).alias("host"),
    )
    suffixes = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -n_labels)
                for n_labels in range(1, max_labels + 1)
            )
        )
    )
    candidates = parsed.withColumn("host", F.explode(suffixes))
    rule = F.concat("host", "path")
    ranked_rule = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_match = F.max(
        F.when(F.col("url_path").startswith(F.col("path")), ranked_rule)
    ).alias("best")
    return (
        lookup_join(candidates, normalised_rules, ["host"])
        .groupBy("url")
        .agg(best_match)
        .select("url", "best.rule", "best.verdict")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_host(url: Column) -> Column:
    return F.coalesce(_ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)), F.lit(""))


def _path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def _address(url: Column) -> Column:
    """Normalise a URL so that common redirect variants compare equal. Return null if it has no ``://``."""
    query = F.regexp_replace(
        F.regexp_extract(url, r"://[^?#]*(\?[^#]*)?", 1), _TRACKING_PARAMETER, ""
    )
    parts = (
        F.regexp_replace(_extract_host(url), r"^www\.", ""),
        F.regexp_replace(_path(url), "/$", ""),
    )
    return F.when(
        url.contains("://"), F.concat(*parts, F.regexp_replace(query, "[?&]$", ""))
    )


def _resolve_url(base: Column, target: Column) -> Column:
    def extract_prefix(pattern: str) -> Column:
        return F.regexp_extract(base, pattern, 0)

    origin = extract_prefix(r"^.*?://[^/?#]*")
    directory = F.regexp_replace(_path(base), "/?[^/]*$", "")
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(extract_prefix("^[^:]*:"), target))
        .when(target.startswith("/"), F.concat(origin, target))
        .when(target.startswith("?"), F.concat(extract_prefix("^[^?#]*"), target))
        .when(target.startswith("#"), base)
        .otherwise(F.concat(origin, directory, F.lit("/"), target))
    )


def _remove_dot_segments(url: Column) -> Column:
    """Remove each ``.`` from the path, and each ``..`` with its preceding segment. A final one leaves a trailing slash."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    origin, path, suffix = (
        F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)([^?#]*)(.*)", group)
        for group in (1, 2, 3)
    )
    segments = F.split(F.regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    normalised_path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return F.when(
        path.contains("/."), F.concat(origin, normalised_path, suffix)
    ).otherwise(url)
