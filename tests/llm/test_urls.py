"""Test URL filtering rules and their propagation to aliases. All URLs are synthetic."""

import random
from urllib.parse import urljoin, urlsplit

from pyspark.sql import functions as F

from queuecast.llm.queries import URL_RULES_SQL, classify_page_urls
from queuecast.llm.urls import filter_urls, extract_page_links, build_rule_table
from tests.llm.support import reference_connected_components
from tests.support import (
    simulate_large_tables,
    assert_matches_sql,
    get_executed_plan,
    collect_row_counts,
)

RULES = [
    ("block", "bad.test/"),
    ("allow", "bad.test/fine/"),
    ("allow", "tie.test/"),
    ("block", "tie.test/"),
]


def canonical(target):
    return f'<head><LINK href="{target}" rel="canonical"></head>'


def refresh(target):
    return f"<meta http-equiv='refresh' content='0; URL={target}'>"


def test_rules_match_reference_sql(spark, corpus_dir):
    classified_df = classify_page_urls(spark, corpus_dir)
    assert not any(
        keyword in get_executed_plan(classified_df)
        for keyword in ("Python", "Arrow", "RDD")
    )
    assert_matches_sql(
        classified_df.select("page_id", "host", "path", "rule"),
        corpus_dir,
        URL_RULES_SQL,
    )


def test_resolves_link_targets_to_absolute_urls(spark):
    targets = {
        "//b.test/x": "https://b.test/x",
        "/x": "https://a.test/x",
        "./x?a&amp;b": "https://a.test/d/x?a&b",
    }
    targets |= {"?p=2": "https://a.test/d/e?p=2", "ftp://c.test": "ftp://c.test"}
    pages = spark.createDataFrame(
        [("https://a.test/d/e?p=1", canonical(target)) for target in targets],
        "url string, html string",
    )
    assert {row.target for row in extract_page_links(pages).collect()} == set(
        targets.values()
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    expected = {
        ("http://short.test/1", refresh("http://hop.test/2?utm_source=x")): "block",
        (
            "https://www.hop.test/2/",
            canonical("http://m.bad.test/not-crawled"),
        ): "block",
        ("http://hop.test/2#part", None): "block",
        ("http://hop.test/2?page=3", None): "allow",
        ("http://bad.test/fine/3", canonical("http://short.test/1")): "allow",
        ("http://behind.test/4", refresh("http://bad.test/fine/3")): "block",
        ("http://loop.test/a", canonical("b")): "allow",
        ("http://loop.test/b", canonical("a")): "allow",
        ("http://tie.test/", None): "allow",
        ("http://notbad.test/", None): "allow",
        (None, canonical("http://bad.test/")): "allow",
    }
    pages = spark.createDataFrame(
        [*expected] * 2, "url string, html string"
    ).withColumns({"verdict": F.lit(1), "node": F.lit(2)})
    with simulate_large_tables(spark, leg_rows=10):
        classified_df = filter_urls(
            pages, build_rule_table(spark, RULES), extract_page_links(pages)
        )
        assert collect_row_counts(classified_df.select("url", "html", "verdict")) == {
            (*page, verdict): 2 for page, verdict in expected.items()
        }
    assert (
        classified_df.where("url = 'http://short.test/1'").first().blocked_by
        == "http://m.bad.test/not-crawled"
    )


def test_random_link_graphs_match_urljoin_and_union_find(spark):
    rng = random.Random(1)
    hosts = ["a.test", "b.test", "c.test", "d.test", "e.test", "bad.test"]

    def generate_path(segments):
        return "/".join(rng.choices(segments, k=rng.randint(1, 3)))

    pages, links = [], []
    for url in sorted(
        {
            f"http://{rng.choice(hosts)}/{generate_path(['fine', 'x', 'y', '.z'])}"
            for _ in range(400)
        }
    ):
        prefix = rng.choice(
            [
                "",
                "",
                "",
                "/",
                f"//{rng.choice(hosts)}/",
                f"https://{rng.choice(hosts)}/",
            ]
        )
        target = prefix + generate_path(["fine", "x", "y", ".z", ".", "..", ".."])
        ignored_link = canonical("http://bad.test/")
        ignored_html = rng.choice(
            [f"<!--\n{ignored_link}\n-->", f"<SCRIPT>s = '{ignored_link}'</script>"]
        )
        pages.append(
            (
                url,
                f"{ignored_html}{rng.choice([canonical, refresh])(target)}<!-- {ignored_link}",
            )
        )
        # urljoin does not normalize dot segments when the target includes a host, so resolve it in two steps.
        links.append((url, urljoin(urljoin(url, prefix), target.removeprefix(prefix))))
    pages_df = spark.createDataFrame(pages, "url string, html string").coalesce(2)
    assert sorted(extract_page_links(pages_df).collect()) == links

    def normalize_url(url):
        return "".join(urlsplit(url)[1:3]).removesuffix("/")

    def match_rule(url):
        return (
            "allow"
            if "//bad.test/fine/" in url
            else "block" if "//bad.test/" in url else None
        )

    urls = {url for link in links for url in link}
    components = reference_connected_components(
        set(map(normalize_url, urls)), [map(normalize_url, link) for link in links]
    )
    blocked_components = {
        components[normalize_url(url)] for url in urls if match_rule(url) == "block"
    }
    expected = {
        url: match_rule(url)
        or (
            "block" if components[normalize_url(url)] in blocked_components else "allow"
        )
        for url, _ in pages
    }
    assert (
        dict(
            filter_urls(
                pages_df, build_rule_table(spark, RULES), extract_page_links(pages_df)
            )
            .select("url", "verdict")
            .collect()
        )
        == expected
    )
    assert {verdict for url, verdict in expected.items() if not match_rule(url)} == {
        "allow",
        "block",
    }


def test_handles_very_long_host_and_page(spark):
    long_host = f"http://{'a.' * 200_000}bad.test/"
    long_page = "<p><!-- -->" * 200_000 + canonical("//bad.test/" + "x/../" * 9000)
    pages = spark.createDataFrame(
        [(long_host, None), ("http://a.test/", long_page)], "url string, html string"
    )
    assert collect_row_counts(
        filter_urls(
            pages, build_rule_table(spark, RULES), extract_page_links(pages)
        ).select("verdict")
    ) == {("block",): 2}


def test_handles_empty_input(spark):
    pages = spark.createDataFrame([("http://bad.test/", "")], "url string, html string")
    assert (
        filter_urls(
            pages.limit(0),
            build_rule_table(spark, RULES),
            extract_page_links(pages.limit(0)),
        ).count()
        == 0
    )
    assert (
        filter_urls(pages, build_rule_table(spark, []), extract_page_links(pages))
        .first()
        .verdict
        == "allow"
    )
