"""Test main-text extraction and the underlying minimum cut, using synthetic pages."""

import html
import re
from itertools import product
from random import Random

import pytest

from hireloom.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from hireloom.llm.html_blocks import parse_page
from hireloom.llm.mincut import min_cut_labels
from hireloom.llm.queries import page_main_text
from tests.comparison import assert_rows_equal
from tests.llm.corpus import make_pages_df, generate_text, with_conflicting_columns

FIRST = generate_text(1, 45)
SECOND = generate_text(2, 45)
COMMENT = generate_text(3, 270)
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
BODY = (
    f"<h1>Title</h1><p>{FIRST}<p>No.<ul><li>one<li>two</ul><h2>More</h2><p>{SECOND}</p>"
)
ARTICLE = "\n".join(["Title", FIRST, "No.", "one", "two", "More", SECOND])
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}
        <footer>Filed under things.</footer></article><section id="comments"><article><p>{COMMENT}
        </article></section></main><aside><p>{COMMENT}</aside><footer>&copy; Site</footer>""",
    "named": f"""<body class="sidebar"><div id="topNav">{LINKS}</div><div class="cookie-bar">We use
        cookies.</div><div class="page has-sidebar"><div class="post">{BODY}<div class="ad">Buy it
        now.</div></div><div class="comment-list"><p>{COMMENT}</div></div>""",
    "unnamed": f"""<div><ul>{LINKS}</ul></div><div><div>{BODY}</div><div><div><p>{COMMENT}</p></div>
        </div></div><div>&copy; 2024 Site. All rights reserved.</div>""",
    "unnamed within main": f"""<main><div>{BODY}<div class="x7">{generate_text(4, 9)}</div></div><div><div>
        <p>{COMMENT}</p></div></div></main>""",
    "headline apart": f"""<title>Title | Us</title><div>{LINKS}</div><h2>Title</h2>
        <div>{BODY.removeprefix("<h1>Title</h1>")}</div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Privacy policy</table>",
    "all in a form": f"<form><nav>{LINKS}</nav><div>{BODY}</div><button>Send</button></form>",
    "furniture inside": f"""<article><header><p>By A. Writer</p></header>{BODY}<ul>{LINKS}</ul>
        <form><p>{COMMENT}</form><p hidden>{COMMENT}<p style="display: none">x</article>""",
    "header of a post": f"""<header><h1>Site</h1></header><div class="post"><header><h1>Title</h1>
        <p>By A. Writer</p></header>{BODY.removeprefix("<h1>Title</h1>")}</div>""",
    "main by role": f"""<div role="main">{BODY}</div><div>{f"<p>{COMMENT}" * 3}</div>""",
    "anchored heading": f"""<article>{BODY.replace("<h2>", '<h2 id="side-effects">')}
        <h3 id="reply-title">Your turn</h3></article>""",
    "inline advert": "<article>"
    + BODY.replace(
        "No.", 'No<i hidden>thing</i>.<span class="ad"> Buy <a href="/">it</a> now.'
    ),
    "comments under a heading": f"""<article>{BODY}<h2>2 Comments</h2><div><p>{COMMENT}</div>
        <ol><li>{COMMENT}</ol><section><h3>Related stories</h3><div>{COMMENT}</div></section>""",
}


def test_min_cut_minimizes_cost_then_positive_label_count():
    rng = Random(1)
    for _ in range(300):
        gains = [rng.randint(-6, 6) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 5)) for _ in range(9)]

        def cost(labels):
            unary_cost = sum(
                abs(gain) for gain, label in zip(gains, labels) if label != (gain > 0)
            )
            return unary_cost + sum(
                c for a, b, c in edges if labels[a] != labels[b]
            ), sum(labels)

        best = min(product([False, True], repeat=7), key=cost)
        assert min_cut_labels(gains, edges) == list(best)


@pytest.fixture(scope="module")
def learnt_weights(spark, sample_dir):
    return fit_block_classifier(spark.read.parquet(f"{sample_dir}/pages.parquet"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize("layout", LAYOUTS)
def test_fitted_weights_generalize_to_other_layouts(learnt_weights, layout):
    assert learnt_weights != list(PRIOR_WEIGHTS.values())
    assert extract_page_text(LAYOUTS[layout], learnt_weights) == ARTICLE


def test_keeps_article_section_titled_comments():
    page = f"<article><h2>Comments</h2><p>{FIRST}</p><ul><li>one</ul><p>{SECOND}</p></article>"
    assert extract_page_text(page) == "\n".join(["Comments", FIRST, "one", SECOND])


def test_extraction_resumes_after_related_stories():
    related_stories = f"<h3>Related stories</h3><ul><li>{SECOND}</ul>"
    page = f"<article><p>{FIRST}</p>{related_stories}<p>{FIRST}</p><ul><li>one</ul></article>"
    assert extract_page_text(page) == "\n".join([FIRST, FIRST, "one"])


def test_ambiguous_block_takes_label_of_adjacent_blocks():
    ambiguous_block = '<p>See <a href="/r">the full report</a> here</p>'
    prose_page = f"<article><p>{FIRST}</p>{ambiguous_block}<p>{SECOND}</p></article>"
    link = '<p><a href="/x">Next</a></p>'
    links_page = f"<article><p>{FIRST}</p>{link}{ambiguous_block}{link}</article>"
    assert "full report" in extract_page_text(prose_page)
    assert extract_page_text(links_page) == FIRST


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a &amp;amp; b&#33; &eacute;\n\t c </p>", ["a &amp; b! é c"]),
        ("<p>un<b>bro</b>ken<br>line<br> <br>next", ["unbroken line", "next"]),
        ('<script>a="</p>"</script><style>p{}</style><!-- <p>no -->yes', ["yes"]),
        ("<P>1 < 2<DIV>b</div>c</span></p>d", ["1 < 2", "b", "c", "d"]),
        ("<p>a <button><div>x</div></button> b<svg><title>t</title></svg>", ["a b"]),
        ("<![if x]>a<![strange]>b &#" + "9" * 5000 + ";", ["ab \ufffd"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=range(7),
)
def test_parses_blocks_from_malformed_html(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


def test_handles_edge_case_pages(spark):
    lines = [generate_text(n, 9) for n in range(5000)]
    long_page = "<article><p>" + "<p>".join(lines)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{LINKS}</nav>"),
        (4, "u", long_page),
    ]
    rows += [(None, "u", "Just some text.")] * 2
    texts = ["", "", "", "\n".join(lines), "Just some text.", "Just some text."]
    expected = [(page_id, url, text) for (page_id, url, _), text in zip(rows, texts)]
    assert_rows_equal(
        extract_main_text(with_conflicting_columns(make_pages_df(spark, rows))),
        expected,
    )
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


def test_extracts_article_from_every_sample_page(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    page_rows = spark.read.parquet(f"{sample_dir}/pages.parquet").collect()
    expected = [
        (n, url, extract_article(page), len(extract_article(page)))
        for n, url, page in page_rows
    ]
    assert_rows_equal(page_main_text(spark, sample_dir), expected)
