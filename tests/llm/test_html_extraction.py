"""Test wrapper inference and main-text extraction on synthetic sites."""

import html
import random
import re
from functools import reduce
from itertools import product

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import collect_sorted, prose
from tests.support import read_rows, get_supplied_data_dir
from wattshed.llm.html_extraction import extract_main_text, infer_wrappers
from wattshed.llm.html_pages import Page, find_article_blocks
from wattshed.llm.queries import page_texts
from wattshed.llm.wrappers import wrapper_to_json, generalise, load
from wattshed.sources.tables import create_local_df

MENU = '<ul><li><a href="/">Start</a><li><a href="/a">Archive</a></ul>'

# Only the last layout identifies its sections with semantic markup.
LAYOUTS = {
    "bare": "{notice}<div>{menu}</div><div><h1>{title}</h1>{body}<div>Tell a friend.</div></div>"
    "<div>{comments}</div><div>{imprint}</div>",
    "coded": '<div class="k">{menu}</div><div class="m"><h1>{title}</h1><div class="t">{body}</div>'
    '<div class="u">{comments}</div></div><div class="s">{teaser}</div><div class="z">{imprint}</div>{notice}',
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{teaser}</table><center>{imprint}</center>",
    "marked": '<form><header><h1>The Site</h1><nav>{menu}</nav></header><div class="with-sidebar"><article><header>'
    '<h1>{title}</h1></header>{body}<div class="ad">{teaser}</div><section id="comments">{comments}</section>'
    "</article><aside>{teaser}</aside></div><footer>{imprint}</footer></form>",
}


def pages(spark, rows):
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    return create_local_df(spark, indexed_rows, "page_id long, url string, html string")


def generate_site_pages(layout, n_pages):
    rng = random.Random(layout)

    def generate_text(min_words, max_words):
        return prose(rng.random(), rng.randint(min_words, max_words))

    for page_index in range(n_pages):
        blocks = [
            ("p", generate_text(30, 80)),
            *[
                (rng.choice(["p", "p", "h2"]), generate_text(5, 60))
                for _ in range(page_index % 7)
            ],
        ]
        comments = [
            f"<div><div>{generate_text(1, 2)}</div><div>{generate_text(9, 50)}</div></div>"
            for _ in range(rng.randint(0, 9))
        ]
        parts = {
            "title": generate_text(3, 6),
            "body": "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks),
            "comments": "".join(comments),
            "notice": "<div>We count our visitors.</div>" * rng.randint(0, 1),
        }
        page = LAYOUTS[layout].format(
            menu=MENU, teaser=generate_text(5, 12), imprint=prose(0, 200), **parts
        )
        yield f"https://{layout}.example/{page_index}", page, "\n\n".join(
            [parts["title"], *(text for _, text in blocks)]
        )


def make_page_with_comments(seed, n_comments):
    """Return the HTML and main text of a page whose menu, article, comments and imprint are plain sibling divs."""
    title, *paragraphs = (
        prose(f"{seed}/{part}", n_words) for part, n_words in enumerate([4, 60, 60])
    )
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    comments_html = "".join(
        f"<div><div>{prose(f'{seed} by {index}', 2)}</div><div>{prose(f'{seed} on {index}', 12)}</div></div>"
        for index in range(n_comments)
    )
    page = f"<div>{MENU}</div><h1>{title}</h1><div>{body}</div>{comments_html}<div>{prose(0, 200)}</div>"
    return page, "\n\n".join([title, *paragraphs])


@pytest.mark.parametrize(
    ("samples", "expression"),
    [
        (
            ["<h1>A</h1><div>x</div>", "<h1>B</h1><div>x</div>"],
            "<h1>#slot</h1><div>text</div>",
        ),
        (["<h1>A</h1><nav>x</nav>", "<h1>A</h1>"], "<h1>text</h1>(<nav>text</nav>)?"),
        (
            ["<div>a</div>", "<div>b</div><div>c</div><div>d</div>"],
            "(<div>#slot</div>)+",
        ),
        (
            [
                "<th>Price<td>1</td><nav>x",
                "<th>Price<td>2<th>Price<td>3<th>Price<td>4</td><nav>x",
            ],
            "(<th>text</th><td>#slot</td>)+<nav>text</nav>",
        ),
        (["<p>a<h2>b</h2><p>c", "<p>d"], "((<h2>text</h2>)?(<p>#slot</p>)?)+"),
    ],
)
def test_mismatches_generalise_to_slots_optionals_and_repetitions(samples, expression):
    for ordered_samples in (samples, samples[::-1]):
        wrapper = reduce(
            generalise, [Page(sample).wrapper for sample in ordered_samples]
        )
        assert load(wrapper_to_json(wrapper)).expression() == expression


def test_separates_article_from_template_using_same_host_pages(spark, as_if_large):
    rows = [row for layout in LAYOUTS for row in generate_site_pages(layout, 40)]
    pages_df = pages(spark, [row[:2] for row in rows])
    assert [
        row.text for row in collect_sorted(extract_main_text(pages_df), "page_id")
    ] == [row[2] for row in rows]
    single_page_df = extract_main_text(pages_df.withColumn("url", lit(None)).limit(1))
    assert single_page_df.first().text != rows[0][2]


def test_wrappers_cover_all_pages_regardless_of_partitioning_and_apply_to_unseen_pages(
    spark,
):
    *training_pages, unseen_page = generate_site_pages("coded", 30)
    pages_df = pages(spark, [row[:2] for row in training_pages])
    wrappers = infer_wrappers(pages_df.coalesce(1))
    assert wrappers.collect() == infer_wrappers(pages_df.repartition(5)).collect()
    assert wrappers.first().n_pages == 29
    assert (
        extract_main_text(pages(spark, [unseen_page[:2]]), wrappers=wrappers)
        .first()
        .text
        == unseen_page[2]
    )


@pytest.mark.parametrize("seen", [(1, 2, 3), (900, 1000, 950)])
@pytest.mark.parametrize("comments", [5, 1000])
def test_sibling_comment_count_does_not_affect_extracted_text(seen, comments):
    wrapper = reduce(
        generalise,
        [
            Page(make_page_with_comments(*sample)[0]).wrapper
            for sample in enumerate(seen)
        ],
    )
    markup, text = make_page_with_comments(9, comments)
    page = Page(markup)
    blocks = find_article_blocks(
        generalise(load(wrapper_to_json(wrapper)), page.wrapper)
    )
    assert [page.blocks[block] for block in blocks] == text.split("\n\n")


def assert_extracts_main_text(spark, samples):
    pages_df = pages(
        spark, [("https://large.example/", markup) for markup, _ in samples]
    )
    assert [row.n_pages for row in infer_wrappers(pages_df).collect()] == [len(samples)]
    assert [
        row.text for row in collect_sorted(extract_main_text(pages_df), "page_id")
    ] == [text for _, text in samples]


@pytest.mark.parametrize("counts", [(1000,) * 4, (700, 800, 900, 1000)])
def test_extracts_text_when_all_host_pages_have_large_wrappers(spark, counts):
    samples = [make_page_with_comments(*sample) for sample in enumerate(counts)]
    assert all(Page(markup).wrapper.size() > 2000 for markup, _ in samples)
    assert_extracts_main_text(spark, samples)


def test_infers_template_for_each_layout_of_a_host(spark):
    samples = []
    for layout, page_index in product(map("".join, product("qxz", repeat=3)), range(4)):
        markup, text = make_page_with_comments(f"{layout}{page_index}", page_index)
        directory = "".join(f"<div>{layout} {entry}</div>" for entry in range(50))
        samples.append(
            (f'<div class="{layout}">{markup}<div>{directory}</div></div>', text)
        )
    assert_extracts_main_text(spark, samples)


def test_extracts_article_text_from_supplied_pages(spark):
    data_dir = get_supplied_data_dir("sf0.01")
    for page, row in zip(
        read_rows(data_dir, "pages"),
        collect_sorted(page_texts(spark, data_dir), "page_id"),
        strict=True,
    ):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        assert (row.text, row.n_chars) == (
            text := "\n\n".join(filter(None, blocks)),
            len(text),
        )


@pytest.mark.parametrize("depth", [1, 40, 3000])
def test_excludes_boilerplate_at_any_nesting_depth(depth):
    def wrap_in_divs(content):
        return "<div>" * depth + content + "</div>" * depth

    advert = f'<div class="ad">{wrap_in_divs("Buy")}</div>'
    comments = f'<div id="comments">{wrap_in_divs(prose(1, 90))}</div>'
    page = Page(
        wrap_in_divs(
            f"<nav>{MENU}</nav><article><h1>Head</h1><p>One{advert}<p>Two</article>{comments}"
        )
    )
    assert [page.blocks[block] for block in find_article_blocks(page.wrapper)] == [
        "Head",
        "One",
        "Two",
    ]


@pytest.mark.parametrize(
    "markup",
    [
        '<h1>Head</h1><article class="post category-social tag-cookies"><p>One<p>Two</article>',
        '<h1>Head</h1><div class="content has-sidebar overflow-hidden noAds"><p>One<p>Two</div>',
        '<div class="page fixed-header"><nav>Start</nav><article><h1>Head</h1><p>One<p>Two</article></div>',
        '<div class="sidebar-left"><aside>More</aside><main><h2>Head</h2><p>One<p>Two</main></div>',
        "<form><nav>Start</nav><article><h2>Head</h2><p>One<p>Two</article></form>",
        '<h1>Head</h1><p title="a hidden cost">One<p><a href="/find?id=ad">Two</a>',
        '<article><h1>Head</h1><p>One<div class="adSlot">Buy</div><p>Two<div class="CommentList">Hi</div></article>',
        '<article><h1>Head</h1><div role="alert">Offline</div><p class="alert">One<p class="xAdQz">Two</article>',
        '<h1>Head</h1><p>O<span hidden>n<span>o</span>!</span>ne<ins class="ad">Buy<p><img class="ad">Two',
        '<h1>Head</h1><p>One<p>Two<section id="comments"><article>Nice piece, thank you</article></section>',
    ],
)
def test_markup_hints_exclude_boilerplate_but_keep_enclosed_article(markup):
    page = Page(markup)
    assert [page.blocks[block] for block in find_article_blocks(page.wrapper)] == [
        "Head",
        "One",
        "Two",
    ]


def test_handles_edge_case_pages_column_collisions_and_empty_input(spark):
    cases = {
        None: "",
        "": "",
        "just  text, 1 < 2": "just text, 1 < 2",
        f"<nav>{MENU}</nav><footer>End</footer>": "",
        '<P title="a>b">caf&eacute; <b>b</b>old&nbsp;&#x1F600;<br>next<!-- <p>no --><script>"</p>"</script>!<p>two': (
            "café bold 😀 next!\n\ntwo"
        ),
        '<h2 id="related-work">Work</h2><p id="3ad4f">kept<p class="ad2">advert': "Work\n\nkept",
        "</div></p><p>open<style>p{}": "open",
        "<div>" * 5000 + "deep": "deep",
        "<article>"
        + "<p>line</p><div>more</div>" * 20_000: "\n\n".join(["line", "more"] * 20_000),
    }
    rows = [
        (url, page)
        for index, page in enumerate(cases)
        for url in (None, *[f"http://h{index}.example/"] * 3)
    ]
    pages_df = pages(spark, rows).withColumns({"text": lit("old"), "_host": lit(1)})
    extracted_rows = collect_sorted(extract_main_text(pages_df), "page_id")
    assert [(row._host, row.text) for row in extracted_rows] == [
        (1, cases[page]) for _, page in rows
    ]
    assert extract_main_text(pages_df.limit(0)).count() == 0
