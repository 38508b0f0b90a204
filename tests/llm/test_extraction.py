"""Test site template detection against reference counts, and main text extraction against the source articles."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdfast.llm import queries
from holdfast.llm.extraction import (
    TemplateThresholds,
    extract_main_text,
    profile_pages,
    detect_site_templates,
    detect_templates_from_profiles,
)
from holdfast.llm.markup import read_page
from tests.comparison import rows
from tests.fleet import create_df
from tests.llm.corpus import (
    assert_agrees_with_sql,
    generate_prose,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def create_pages(spark, urls_and_pages):
    return create_df(
        spark,
        "page_id bigint, url string, html string",
        [(n, *row) for n, row in enumerate(urls_and_pages)],
    )


def extract_texts(pages_df, templates_df=None):
    return [
        text
        for _, text in rows(
            extract_main_text(pages_df, templates_df), "page_id", "text"
        )
    ]


def make_article(seed):
    return [f"Title {seed}", *generate_prose(seed, 100).splitlines()]


def make_non_semantic_page(page_index, blocks, site="one"):
    """Build a page without semantic markup that has a menu, rotating ads, an in-article promo and a footer."""
    first, *others = (f"<p>{block}</p>" for block in blocks)
    return (
        f"<div class=x{page_index}><div>Home of {site}</div> <div>News</div></div><div><p>Buy product {page_index % 3}</div>"
        f"<div>{first}<div><p>Offer {page_index % 4}<p>Ends on day {page_index % 4}</div>{''.join(others)}<p>Pass it on</div>"
        f"<div>{generate_prose(-1, 300)}</div>"
    )


def test_extracts_articles_from_non_semantic_pages_by_frequency_alone(spark):
    articles = [
        make_article(seed) + ["A phrase that several authors use."] * (seed % 4 == 0)
        for seed in range(2, 22)
    ]
    pages_df = create_pages(
        spark,
        [
            (f"https://One.example/{n}", make_non_semantic_page(n, text))
            for n, text in enumerate(articles)
        ],
    )
    assert extract_texts(pages_df) == list(map("\n".join, articles))
    assert rows(extract_main_text(pages_df).select("furniture_chars").distinct()) == [
        (0,)
    ]

    new_pages_df = create_pages(
        spark,
        [
            (f"http://{host}.example", make_non_semantic_page(0, make_article(99)))
            for host in ("one", "other")
        ],
    )
    known_host_text, unknown_host_text = extract_texts(
        new_pages_df, detect_site_templates(pages_df)
    )
    assert (
        known_host_text == "\n".join(make_article(99))
        and "Home of one" in unknown_host_text
    )


def test_templates_match_reference_counts_over_distinct_pages_per_host(spark):
    host_pages = [
        (
            f"h{n % 7 % 3}",
            make_non_semantic_page(n % 40, make_article(n % 40 + 2), n % 2),
        )
        for n in range(90)
    ]
    pages_per_host = Counter(host for host, _ in set(host_pages))
    subtrees = {
        (host, page, node.digest)
        for host, page in host_pages
        for node in read_page(page)
        if node.chars
    }
    subtree_counts = Counter((host, digest) for host, _, digest in subtrees)
    expected = [
        (host, digest, count, count >= 5 and count / pages_per_host[host] >= 0.6)
        for (host, digest), count in subtree_counts.items()
        if count >= 3 and count / pages_per_host[host] >= 0.25
    ]
    pages_df = create_pages(
        spark, [(f"x://{host}/", page) for host, page in host_pages]
    )
    templates_df = detect_site_templates(pages_df, TemplateThresholds(min_share=0.25))
    assert rows(templates_df, "host", "subtree", "pages", "ubiquitous") == sorted(
        expected
    )


def test_incremental_crawls_produce_same_templates_as_full_crawl(spark, out):
    articles = [make_article(seed) for seed in range(2, 22)]
    pages_df = create_pages(
        spark,
        [
            ("http://one", make_non_semantic_page(n, text))
            for n, text in enumerate(articles)
        ],
    )
    latest_df = pages_df.where("page_id >= 18")
    for crawl_df in (
        pages_df.where("page_id < 12"),
        pages_df.where("page_id BETWEEN 6 AND 17"),
        latest_df,
    ):
        profile_pages(crawl_df).write.parquet(out.location, mode="append")
    templates_df = detect_templates_from_profiles(spark.read.parquet(out.location))
    assert (
        rows(templates_df) == rows(detect_site_templates(pages_df))
        and detect_site_templates(latest_df).isEmpty()
    )
    assert extract_texts(latest_df, templates_df) == list(map("\n".join, articles[18:]))


def test_large_unsorted_template_removes_only_matching_subtrees(spark):
    articles = [make_article(seed) for seed in range(2, 22)]
    pages_df = create_pages(
        spark,
        [
            ("http://one", make_non_semantic_page(n, text))
            for n, text in enumerate(articles)
        ],
    )
    unrelated_df = spark.range(100_000).selectExpr(
        "'one' AS host", "xxhash64(id) AS subtree", "id % 2 = 0 AS ubiquitous"
    )
    templates_df = unrelated_df.unionByName(
        detect_site_templates(pages_df).select(*unrelated_df.columns)
    )
    assert extract_texts(pages_df, templates_df) == list(map("\n".join, articles))


def test_duplicate_and_revised_articles_are_not_treated_as_templates(spark):
    versions = [[*make_article(2), f"Revision {revision}"] for revision in range(10)]
    semantic_pages = [
        ("http://a", f"<nav>Home</nav><article><p>{'<p>'.join(blocks)}</article>")
        for blocks in versions
    ]
    articles_with_duplicates = [
        make_article(seed if seed % 2 else 2) for seed in range(2, 26)
    ]
    non_semantic_pages = [
        ("http://b", make_non_semantic_page(n // 2, blocks))
        for n, blocks in enumerate(articles_with_duplicates)
    ]
    assert extract_texts(
        create_pages(spark, semantic_pages + non_semantic_pages)
    ) == list(map("\n".join, versions + articles_with_duplicates))


MARKUP_CASES = {
    "<p>a &amp;amp; b&nbsp;&#x1F600;&eacute\n\t c<br>d<br> <br>e</p>": "a &amp; b 😀é c d\ne",
    "<h1>T<b>it</i>le<p>one<p><b>two<ul><li>x<li>y</ul>tail": "Title\none\ntwo\nx\ny\ntail",
    "<title>t</title><style>p{}</style><script>var p='</p>'</script><!-- c --><![odd]>a<svg><g>s</svg>b": "ab",
    "<p hidden>x<p>a<span style='display: none'>x</span><noscript><p>x</p></noscript> b<button>x</button>": "a b",
    "<header>x</header><article><header><h1>T</h1></header><p>a<aside>x</aside><footer>x</footer></article>x": "T\na",
    "<main><h1>T</h1><article><p>text</article><div id=comments><article><p>a long comment</article></div>": "T\ntext",
    "<body class=sidebar><form><div class='has-sidebar'><h1>T</h1><h2 id=cookies>text</h2></div></form>": "T\ntext",
    "<div class=cookieBanner>x</div><div><p>some text<p>more</div><form>x</form><div><a href=/>next</a></div>": (
        "some text\nmore"
    ),
    "<article>tease</article><div><p>a text that is far longer than the teaser<p>beside it</div>": (
        "tease\na text that is far longer than the teaser\nbeside it"
    ),
    "<table><tr><td>a<td>b<tr><td>c</table>1 < 2": "a\nb\nc\n1 < 2",
    "<nav>only a menu</nav>": "",
    "<b><p>one</b> block</p>": "one block",
    "<span><article><h1>T</h1><p>a stray</span> tag<p>cuts nothing</article>": "T\na stray tag\ncuts nothing",
    "<font><nav>menu</font> and more menu</nav><p>text": "text",
}


def test_extraction_falls_back_to_markup_without_template(spark):
    assert extract_texts(
        create_pages(spark, [(None, page) for page in MARKUP_CASES])
    ) == list(MARKUP_CASES.values())


@pytest.mark.parametrize(
    "page",
    [
        "<a href=/><div>link</a></div>text",
        "<a href=/>li<a href=/>nk</a><p>text",
        "<p><a href=/>link<p>text",
    ],
)
def test_misplaced_or_missing_end_tag_does_not_extend_link_text(page):
    assert [(node.text, node.link_chars) for node in read_page(page) if node.text] == [
        ("link", 4),
        ("text", 0),
    ]


def test_handles_edge_case_pages_duplicate_rows_and_conflicting_columns(spark):
    long_text = " ".join(["word"] * 300_000)
    cases = [
        (None, ""),
        ("", ""),
        (" \n", ""),
        ("plain", "plain"),
        ("<div>" * 20_000 + "deep", "deep"),
        (long_text, long_text),
    ]
    pages_df = create_pages(
        spark, [(url, page) for url in (None, "", "http://h") for page, _ in cases]
    )
    duplicated_df = (
        pages_df.union(pages_df).union(pages_df).withColumn("text", F.col("url"))
    )
    result_df = check_and_drop_conflicting_columns(
        extract_main_text(with_conflicting_columns(duplicated_df))
    )
    assert [text for _, text in rows(result_df, "page_id", "text")] == [
        text for _, text in cases * 3 for _ in range(3)
    ]
    assert extract_main_text(pages_df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="two pages"):
        TemplateThresholds(min_pages=1)


def test_sample_extraction_matches_articles_and_template_removes_most_boilerplate_on_largest_site(
    spark, sample_dir
):
    extracted_df = queries.main_texts(spark, sample_dir(0.1))
    assert_agrees_with_sql(extracted_df, "article_texts", sample_dir(0.1))
    host = F.split_part("url", F.lit("/"), F.lit(3))
    largest_site_df = extracted_df.where(
        host == extracted_df.select(F.mode(host)).first()[0]
    )
    template_chars, other_boilerplate_chars = (
        largest_site_df.groupBy().sum("template_chars", "furniture_chars").first()
    )
    assert template_chars > 2 * other_boilerplate_chars
