"""All pages here are made up for the tests, and some are broken on purpose."""

import html
import re

import pytest

from landfall.llm import main_text, queries
from landfall.llm.html_blocks import Block, text_blocks
from tests.llm.corpus import (
    generate_text,
    read_rows,
    table,
    add_conflicting_columns,
    write_tables,
)

LONG = generate_text(60, seed=1)
OTHER = generate_text(45, seed=2)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/shop">Our shop</a></ul>'


@pytest.fixture(scope="module")
def tree(spark):
    return main_text.fit_block_tree(main_text.hand_labelled_blocks(spark))


def extract(spark, tree, pages):
    pages_df = table(
        spark, "pages", [(page_id, None, page) for page_id, page in enumerate(pages)]
    )
    result_df = main_text.extract_main_text(
        add_conflicting_columns(pages_df, "text", "blocks"), tree
    )
    return [row.text for row in sorted(result_df.filter("blocks = 'mine'").collect())]


def get_article_blocks(page):
    parts = re.split(
        r"</?(?:p|h1)>", re.search(r"(?s)<article>(.*)</article>", page)[1]
    )
    blocks = (
        " ".join(html.unescape(re.sub(r"<[^>]*>", "", part)).split()) for part in parts
    )
    return list(filter(None, blocks))


def test_extracts_text_blocks_and_features():
    page = '<h2>A&amp;B&#33;</h2><p>one\n t<b>w</b>o<br><a href="/">three four</a><p>&lt;p&gt;'
    assert text_blocks(page) == [
        Block("A&B!", 1, 0, 1, 0),
        Block("one two three four", 4, 0.5, 0, 0),
        Block("<p>", 1, 0, 0, 0),
    ]


def test_ignores_non_visible_content():
    page = '<title>t</title><script>s="</p>"</script><style>p{}</style><!-- c --><![if x]>a<svg/>b'
    assert [block.text for block in text_blocks(page)] == ["ab"]


def test_removes_boilerplate_across_layouts(spark, tree):
    pages = [
        f"<header>{OTHER}</header><nav>{MENU_HTML}</nav><main><article><header><h1>Title</h1></header>"
        f'<p>{LONG}<div class="ad-slot">{OTHER}</div><p>End.</p><section id="comments">'
        f"<article>{OTHER}</article></section></article><p>{OTHER}</p></main>"
        f"<aside>{OTHER}</aside>",
        f'<body class="sidebar"><div class="has-sidebar"><p class="cookieNotice">{OTHER}'
        f'<div class="post"><h1>Title</h1><p>{LONG}</p><p hidden>{OTHER}</p><p>End.</p></div>'
        f'<form>{OTHER}</form><div class="comment"><div class="content">{OTHER}</div></div>',
        f"<form>{MENU_HTML}<article><h1>Title</h1>{LONG}<hr>End.</article><div>{OTHER}</div></form>",
    ]
    assert extract(spark, tree, pages) == [f"Title\n\n{LONG}\n\nEnd."] * 3


def test_extracts_main_text_without_semantic_markup(spark, tree):
    page = f"{MENU_HTML}<div>{LONG}</div><div>{OTHER}</div>{MENU_HTML}<div>Copyright by nobody</div>"
    assert extract(spark, tree, [page]) == [f"{LONG}\n\n{OTHER}"]


def test_handles_empty_malformed_and_large_pages(spark, tree):
    large_page = "<article>" + f"<div><p>{LONG}" * 5000
    pages = [None, "", " \n", "</p></div><script>never closed", large_page, large_page]
    assert extract(spark, tree, pages) == [""] * 4 + ["\n\n".join([LONG] * 5000)] * 2


def test_accuracy_on_held_out_pages_without_semantic_markup(spark, sample_dir):
    train_df = queries.read_table(spark, sample_dir, "pages").filter("page_id % 2 = 0")
    tree = main_text.fit_block_tree(main_text.markup_labelled_blocks(train_df))
    pages = [page for page_id, _, page in read_rows(sample_dir, "pages") if page_id % 2]
    stripped_pages = [
        re.sub(r'(?:nav|article|footer|div class="ad")>', "div>", page)
        for page in pages
    ]
    is_correct = [
        (block.text in text.split("\n\n")) == (block.text in get_article_blocks(page))
        for page, text in zip(pages, extract(spark, tree, stripped_pages))
        for block in text_blocks(page)
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_query_returns_every_article(spark, sample_dir):
    expected = {
        page_id: "\n\n".join(get_article_blocks(page))
        for page_id, _, page in read_rows(sample_dir, "pages")
    }
    rows = queries.page_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)


def test_handles_empty_input(spark, tmp_path):
    assert queries.page_texts(spark, write_tables(tmp_path)).collect() == []
    assert (
        main_text.fit_block_tree(
            main_text.markup_labelled_blocks(table(spark, "pages", []))
        )
        is True
    )
