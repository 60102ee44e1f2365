"""Test min-cut optimality and main text extraction across page layouts. All pages are synthetic."""

from itertools import product
from random import Random

import pytest

from platewatch.llm import queries
from platewatch.llm.html_blocks import parse_page
from platewatch.llm.main_text import (
    BlockClassifier,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from platewatch.llm.min_cut import min_cut_source_side
from platewatch.llm.tables import read_corpus_table
from tests.llm.support import generate_text, read_sample_rows, add_conflicting_columns
from tests.support import make_df, get_sample_dir, collect_sorted_tuples

LINES = ["A title", f"{generate_text(1, 60)}.", "Yes.", f"{generate_text(2, 40)}."]
BODY = f"<h1>{LINES[0]}</h1>" + "".join(f"<p>{line}</p>" for line in LINES[1:])
MENU = (
    "<ul>"
    + "".join(f"<li><a href='/{i}'>{generate_text(i, 2)}</a>" for i in range(6))
    + "</ul>"
)
OTHER_TEXT = f"{generate_text(3, 30)}."
COMMENTS = "".join(
    f"<div><b>reader {i}</b><p>{generate_text(20 + i, 45)}.</p></div>" for i in range(6)
)


def make_article_with_insert(insert: str) -> str:
    return "<article>" + BODY.replace("</p>", f"</p>{insert}", 1) + "</article>"


LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}</article>
        <section id="comments"><article><p>{OTHER_TEXT * 9}</p></article></section></main>
        <aside><p>{OTHER_TEXT}</p></aside><form><label>Mail</label><button>Go</button></form><footer>{OTHER_TEXT}""",
    "named classes": f"""<body class="has-sidebar"><div class="cookieNotice">{OTHER_TEXT}</div>
        <div class="content-sidebar-wrap"><div class="post tag-social">{BODY}</div>
        <div class="sidebar"><p>{OTHER_TEXT[:50]}</div></div>""",
    "no names": f"""<div class="x1">{MENU}</div><div class="x2">{OTHER_TEXT}</div><div class="x3">{BODY}</div>
        <div class="x4"><h3>More</h3><div><p>{OTHER_TEXT}</p></div><div><p>{OTHER_TEXT}</p></div></div><div>&copy; 2020</div>""",
    "long unnamed comments": f"""<title>{LINES[0]} | Site</title><div><h1>Site</h1>{MENU}</div><div>{OTHER_TEXT}</div>
        <div><h2>{LINES[0]}</h2><div><p>{LINES[1]}<ul><li>{LINES[2]}<li>{LINES[3]}</ul></div></div>
        <div>{f"<div><p>{OTHER_TEXT}</p></div>" * 8}</div>""",
    "tables": f"<table><tr><td>{MENU}<td>{BODY}<tr><td colspan=2>&copy; 2020 <a href=/>Home</a></table>",
    "one form": f"<form id=page><div>{MENU}</div><div>{BODY}</div></form>",
    "line breaks": f"<div>{MENU}</div><div>{'<br><br>'.join(LINES)}</div><div>Imprint</div>",
    "inserts": f"""<article><header><h1>{LINES[0]}</h1><p>By someone</p></header><p>{LINES[1]}
        <div class="ad-slot">{OTHER_TEXT}</div><p>{LINES[2]}<p hidden>{OTHER_TEXT}<p>{LINES[3]}{MENU}
        <footer>Tags</footer></article><article><p>{OTHER_TEXT[:60]}</p></article>""",
    "comments under a heading": f"{MENU}<article>{BODY}<section><h3>Comments (6)</h3>{COMMENTS}</section></article>",
    "comments beside the paragraphs": f"{MENU}<div>{BODY}<h3>6 Kommentare</h3>{COMMENTS}</div>",
    "comments with a label": f"<article>{BODY}<section aria-label='Reader comments'>{COMMENTS}</section></article>",
    "nested articles": f"<article>{BODY}<section>{f'<article><p>{OTHER_TEXT}</article>' * 4}</section></article>",
    "a comment longer than the article": f"<article>{BODY}</article><div><article><p>{OTHER_TEXT * 9}</article></div>",
    "inline advert": make_article_with_insert(
        f"<span class=advert>{OTHER_TEXT}</span> <ins class=adsbygoogle>{OTHER_TEXT}</ins>"
    ),
    "labelled advert": make_article_with_insert(
        f"<div class=x1><small>Advertisement</small><p>{OTHER_TEXT}</p></div>"
    ),
    "empty advert slot": f"<div>{BODY.replace('</h1>', '</h1><div><div>- Advertisement -</div>')}</div></div>",
    "decoration": make_article_with_insert(f"<div aria-hidden=true>{OTHER_TEXT}</div>"),
    "legal line": f"<body>{MENU}{BODY}<p>&copy; 2020 Example. All rights reserved.</p></body>",
    "misleading wrapper": f"<div class=sidebar-layout><article>{BODY}</article></div><div id=comments>{COMMENTS}</div>",
    "misleading wrapper, no h1": f"""<title>{LINES[0]}</title><div class=sidebar-left><div class=sidebar>{MENU}</div>
        <article>{BODY.replace("h1", "h2")}</article></div>""",
    "misleading class": f"<article class='post comments-open'>{BODY}</article><div id=comments>{COMMENTS}</div>",
    "unclosed menu": f"<nav>{MENU}<article>{BODY}</article><footer>{OTHER_TEXT}",
    "unclosed header": f"<header><div>{MENU}</div><main>{BODY}</main><footer>{OTHER_TEXT}",
    "headed teaser": f"<div>{BODY}</div><aside><article><h1>Elsewhere</h1><p>{OTHER_TEXT * 3}</article></aside>",
}


@pytest.fixture(scope="module")
def fitted(spark) -> BlockClassifier:
    return fit_block_classifier(
        read_corpus_table(spark, get_sample_dir("sf0.01"), "pages")
    )


@pytest.mark.parametrize("seed", range(40))
def test_min_cut_matches_brute_force(seed):
    rng = Random(seed)
    node_scores = [rng.randint(-9, 9) for _ in range(8)]
    edges = [(*rng.sample(range(8), 2), rng.randint(0, 6)) for _ in range(11)]

    def cut_cost(labels: tuple[bool, ...]) -> tuple[int, int]:
        unary_cost = sum(
            abs(score)
            for score, label in zip(node_scores, labels)
            if label != (score > 0)
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(min_cut_source_side(node_scores, edges)) == min(
        product([False, True], repeat=8), key=cut_cost
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(fitted, layout):
    assert fitted != BlockClassifier()
    assert (
        extract_page_text(LAYOUTS[layout]).split("\n")
        == extract_page_text(LAYOUTS[layout], fitted).split("\n")
        == LINES
    )


@pytest.mark.parametrize(
    ("insert", "lines"),
    [
        (
            "<h2>Comments</h2><p>They begin with a hash.</p>",
            ["Comments", "They begin with a hash."],
        ),
        (
            "<pre><span class=comment># add one</span> n += 1</pre>",
            ["# add one n += 1"],
        ),
        (
            "<div>See <a class=related href=/>this</a> as well.</div>",
            ["See this as well."],
        ),
        (
            "<table><tr><th>Comments<th>Likes<tr><td>3<td>4</table>",
            ["Comments", "Likes", "3", "4"],
        ),
    ],
    ids=["section", "code", "link", "table"],
)
def test_keeps_content_with_boilerplate_keywords(fitted, insert, lines):
    assert extract_page_text(make_article_with_insert(insert), fitted).split("\n") == [
        *LINES[:2],
        *lines,
        *LINES[2:],
    ]


def test_smoothing_keeps_link_between_content_blocks():
    page = (
        f"<div>{MENU}</div><div><p>{LINES[1]}<p><a href=/>Source</a><p>{LINES[3]}</div>"
    )
    assert extract_page_text(page).split("\n") == [LINES[1], "Source", LINES[3]]
    assert extract_page_text(page, BlockClassifier(smoothness=0)).split("\n") == [
        LINES[1],
        LINES[3],
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a&amp;b &#233;&#xE9; &lt;i&gt; &amp;amp;\n\t c&nbsp;d",
            ["a&b éé <i> &amp; c d"],
        ),
        ('<script>var t="</p>";</SCRIPT >x<style>p{}</style>y<!-- <p>z -->', ["xy"]),
        ("<p title='a>b'>w<b>or</i>d</b> 1 < 2<p>next</div>", ["word 1 < 2", "next"]),
        (
            "a<span style='display: none'>b<span>c</span>d</span>e<svg/>f<svg><text>g</text></svg>",
            ["aef"],
        ),
        ("<title>t</title>a<!-- never closed <p>b", ["a"]),
        ("a &#" + "9" * 5000 + "; b<a href='never closed", ["a \ufffd b"]),
    ],
    ids=["references", "scripts", "stray tags", "hidden", "open comment", "open tag"],
)
def test_parses_malformed_html(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


def test_preserves_other_columns_for_edge_case_and_duplicate_rows(spark):
    long_html = "<article>" + "<p>Word after word.</p>" * 30_000
    nested_html = "<div>" * 20_000 + "Deep 👩 down." + "<a <" * 20_000
    cases = [
        (None, ""),
        ("", ""),
        ("", ""),
        (f"<nav>{MENU}</nav><article></article><footer>{OTHER_TEXT}", ""),
    ]
    cases += [
        ("Plain text.", "Plain text."),
        (long_html, "\n".join(["Word after word."] * 30_000)),
        (nested_html, "Deep 👩 down."),
    ]
    pages_df = add_conflicting_columns(
        make_df(spark, "html string, expected string", cases).coalesce(1), "text"
    )
    result_rows = extract_main_text(pages_df).collect()
    assert [(row.text, row.n_chars, row["a.b"]) for row in result_rows] == [
        (text, len(text), "mine") for _, text in cases
    ]


def test_query_extracts_article_from_each_sample_page(spark):
    def get_article_text(html: str) -> str:
        article_html = html.partition("<article>")[2].partition("</article>")[0]
        return "\n".join(block.text for block in parse_page(article_html).blocks)

    expected = [
        (row["page_id"], row["url"], get_article_text(row["html"]))
        for row in read_sample_rows("pages")
    ]
    assert collect_sorted_tuples(
        queries.page_main_texts(spark, get_sample_dir("sf0.01"))
    ) == sorted((*row, len(row[2])) for row in expected)
