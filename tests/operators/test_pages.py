"""Tests for section extraction and link traversal on crawled pages. All sites are fictional."""

import random

import pytest

from feedloom.operators.crawl import find_reachable_urls, extract_start_sections
from tests.helpers import assert_rows, create_df

SITE = "https://news.example"
PAGES_SCHEMA = "page_id bigint, url string, status int, html string"
RULES = [
    ("headline", "<h1>", "</h1>", None, None, None),
    ("content", "[p+]", "[/p]", None, None, None),
    ("authors", "<by>", "</by>", "|", ":", "By"),
    ("next_link", 'next="', '"', None, None, None),
    ("article_link", 'story="', '"', None, None, None),
]


@pytest.fixture
def site_rules(spark):
    columns = (
        "domain",
        "field",
        "open_mark",
        "close_mark",
        "keep_before",
        "keep_after",
        "erase",
    )
    rules = [
        ("sport.news.example", *RULES[0]),
        *[("news.example", *rule) for rule in RULES],
    ]
    return create_df(spark, ", ".join(f"{name} string" for name in columns), rules)


def test_extracts_section_from_start_url(spark):
    pages_df = create_df(
        spark,
        "url string, is_start boolean",
        [(f"{SITE}/world/", True), ("bare", True), (SITE, False)],
    )
    assert_rows(
        extract_start_sections(pages_df), [(f"{SITE}/world/", "world"), ("bare", "")]
    )


def breadth_first_search(seeds, links):
    paths, visited, frontier, depth = {}, set(), set(seeds), 0
    while frontier:
        visited |= frontier
        outlinks = [
            (field, target, section)
            for url, section in frontier
            for field, source, target in links
            if source == url
        ]
        for url, distance, section in [
            *((u, depth, s) for u, s in frontier),
            *((u, depth + 1, s) for _, u, s in outlinks),
        ]:
            paths.setdefault(url, []).append((distance, section))
        frontier, depth = {
            link[1:] for link in outlinks if link[0] == "next_link"
        } - visited, depth + 1
    return [(url, *min(candidates)) for url, candidates in paths.items()]


def test_reachable_urls_match_breadth_first_search(spark):
    rng = random.Random(3)
    cycle_links = [
        ("next_link", f"list {i}", f"list {(i + 1) % 100}") for i in range(100)
    ]
    fields = ["next_link", "article_link"]
    random_links = [
        (rng.choice(fields), f"page {rng.randrange(30)}", f"page {rng.randrange(30)}")
        for _ in range(120)
    ]
    seeds = [
        ("list 0", "long"),
        ("page 0", "world"),
        ("page 1", "sport"),
        ("page 1", "sport"),
        ("alone", ""),
    ]
    links_df = create_df(
        spark, "field string, url string, target string", cycle_links + random_links
    )
    reachable_df = find_reachable_urls(
        create_df(spark, "url string, section string", seeds), links_df
    )
    assert_rows(reachable_df, breadth_first_search(seeds, cycle_links + random_links))
