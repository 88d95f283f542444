"""Tests for main text extraction with and without semantic markup. All pages, even malformed ones, are synthetic."""

from __future__ import annotations

import html
import random
import re

import pytest
from pyspark.sql.functions import lit, regexp_replace

from martworks.llm import html_templates, queries
from martworks.llm.html_templates import infer_templates, extract_main_text
from tests.building import create_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import prose, read_rows, with_conflicting_columns


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )


def generate_non_semantic_pages(host, count):
    """Yield (page row, expected article text) pairs for pages without semantic tags or class names."""
    for page_id in range(count):
        rng = random.Random(f"{host}{page_id}")
        title = prose(5, rng.random())
        shared = [prose(12, 1)] * (page_id % 3 == 0)
        paragraphs = [
            prose(3 if page_id == 0 else 60, rng.random())
            for _ in range(rng.randint(1, 5))
        ] + shared
        comments = (prose(50, rng.random()) for _ in range(rng.randint(0, 6)))
        thread = "".join(
            f'<div class="c"><div class="u">{text[:9]}</div><p>{text}</p></div>'
            for text in comments
        )
        menu = "".join(
            f'<li><a href="/{i}">{prose(1, rng.random())}</a>' for i in range(6)
        )
        markup = f"""
            <html><body><div class="k"><ul>{menu}</ul></div>
            {f'<div class="n">{prose(40, 2)}</div>' * (page_id % 2)}
            <div class="w">
              <div class="x"><h1>{title}</h1><p>{"<p>".join(paragraphs)}
                <div class="r">{prose(15, page_id % 3 + 10)}</div><div class="s">Tell your friends</div></div>
              <div class="y">{prose(30, rng.random())}</div>
              <div class="z">{thread}</div>
            </div><div class="f">{prose(300, 3)}</div>"""
        yield (page_id, f"https://{host}/{page_id}", markup), " ".join(
            [title, *paragraphs]
        )


@pytest.mark.parametrize("broadcast_tokens", [0, html_templates.MAX_BROADCAST_TOKENS])
def test_extracts_article_using_only_inferred_template(
    spark, monkeypatch, broadcast_tokens
):
    monkeypatch.setattr(html_templates, "MAX_BROADCAST_TOKENS", broadcast_tokens)
    cases = [
        *generate_non_semantic_pages("a.example.org", 30),
        *generate_non_semantic_pages("b.example.org", 12),
    ]
    result_df = extract_main_text(pages(spark, [row for row, _ in cases]))
    assert_rows_equal(result_df, [(*row[:2], article) for row, article in cases])


def test_infers_nested_equivalence_classes_and_rejects_unordered_ones(spark):
    def build_html(page_id):
        swapped = ["<h2>a{0}</h2><h3>b{0}</h3>", "<h3>b{0}</h3><h2>a{0}</h2>", ""][
            page_id % 3
        ].format(page_id)
        return f"<body><h4>Fixed</h4>{swapped}<ul>{f'<li>item {page_id}</li>' * (page_id % 4 + 1)}</ul></body>"

    pages_df = pages(spark, [(i, "", build_html(i)) for i in range(12)]).withColumn(
        "host", lit("example.org")
    )
    root, items = sorted(
        infer_templates(pages_df, 4, 0.05).collect(), key=lambda row: row.total
    )
    assert (root.support, root.total, len(root.tokens), root.parent) == (
        12,
        12,
        7,
        None,
    )
    assert (items.support, items.total, len(items.tokens), items.parent) == (
        12,
        30,
        2,
        root.vector,
    )


def test_handles_single_page_hosts_and_edge_cases(spark):
    long_text = prose(40_000, 1)
    boilerplate = (
        '<header>Site</header><nav>Menu</nav><aside>Side</aside><div class="cookie-notice">Hm</div><form>Find</form>'
        '<section id="comments"><article><p>First!</p></article></section><p hidden>Unseen</p><footer>Foot</footer>'
    )
    cases = [
        (None, ""),
        ("", ""),
        (boilerplate, ""),
        (
            f"<body class='with-sidebar'>{boilerplate}<article><p>Hi</p></article>{boilerplate}",
            "Hi",
        ),
        (
            f"<main><article><header><h1>Title</h1><p>By me</p></header>Text{boilerplate}</article></main>",
            "Title Text",
        ),
        ("just  text, 1 < 2", "just text, 1 < 2"),
        (
            "<P>A&amp;lt;&#233;&#x1F600;\n b<B>old</b><br>c<p>d</span></div> e",
            "A&lt;é😀 bold c d e",
        ),
        (
            '<title>T</title><script>a="</p>"</script><style>p{}</style>Kept<script>never closed',
            "Kept",
        ),
        ('<!-- <p>x --><p title="a>b">Kept<h2 id="related-work">too</h2>', "Kept too"),
        ("<article>See<p><a href=x>this</a><svg/>too<img src=", "See this too"),
        (
            '<p>Before <span class="ad">buy <span>it</span> now</span> after',
            "Before after",
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
        ("<div>" * 3000 + "deep", "deep"),
        (f"<article><p>{long_text}</p></article>", long_text),
    ]
    rows = [
        (i, f"http://host{i}.example.org/", markup)
        for i, (markup, _) in enumerate(cases)
    ]
    expected = [(*row[:2], text) for row, (_, text) in zip(rows, cases)]
    duplicates = [(None, None, "<div><h2>Same</h2><p>on every copy</p></div>")] * 9
    assert_rows_equal(
        extract_main_text(pages(spark, rows + duplicates)),
        expected + [(None, None, "Same on every copy")] * 9,
    )


def read_articles(tables_dir):
    for page_id, url, markup in read_rows(
        tables_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        yield page_id, url, " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_main_text_query_returns_full_articles(spark, sample_tables):
    expected = [(*row, len(row[-1])) for row in read_articles(sample_tables)]
    assert_rows_equal(queries.html_main_text(spark, sample_tables), expected)


def test_extracts_same_articles_after_stripping_semantic_markup(spark, larger_tables):
    non_semantic_html = regexp_replace(
        "html", "<(/?)(?:nav|article|footer|div)[^>]*>", "<$1div>"
    )
    result_df = extract_main_text(
        queries.read_table(spark, larger_tables, "pages").withColumn(
            "html", non_semantic_html
        )
    )
    assert_rows_equal(result_df, read_articles(larger_tables))


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).isEmpty()
