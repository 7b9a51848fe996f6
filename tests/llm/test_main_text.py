"""Test main-text extraction on hand-written pages. All pages and reader comments here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metricloom.llm import jobs
from metricloom.llm.main_text import extract_main_text, main_text
from metricloom.sources.tables import literal_table
from tests.llm import corpus

FIRST_PARAGRAPH = "The river rose overnight, flooding the lower fields, and the farmers moved their herds uphill."
SECOND_PARAGRAPH = "By noon, however, the water had begun to fall, and the bridge, though damaged, was open again."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
LINKS = "".join(
    f'<li><a href="/{n}">Another story that you may like, number {n}, is here</a>'
    for n in range(9)
)
FRAGMENTS = '<p> </p> <div> </div> <article> <li> <td> <a href=x> <br> <!-- < > = " & é x,'.split()
MISLEADING_ATTRIBUTES = [
    f'{attribute}="{name}"'
    for attribute in ("class", "id")
    for name in "sidebar-right ad-free navOpen modal-closed fixed-header social comments-enabled grid".split()
]
BOILERPLATE_HTML = [
    "",
    f"<nav><ul>{LINKS}</ul></nav>",
    f'<div class="ad-slot"><p>{SECOND_PARAGRAPH}</p></div>',
    f'<div class="related-posts"><h3>More</h3><ul>{LINKS}</ul></div>',
    f'<ol class="comment-list"><li>{BODY * 6}</ol>',
    f'<div id="comments"><h3>Comments</h3><div class="comment">{BODY * 6}</div></div>',
]

PAGES = {
    "no markup": ("just  words", "just words"),
    "only chrome": (
        '<nav>Home</nav><div class="ad">Buy now</div><footer>Bye</footer>',
        "",
    ),
    "no hints at all": (
        f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div>Made in 2020</div>",
        TEXT,
    ),
    "chrome inside the article": (
        f'<article><p>{FIRST_PARAGRAPH}<aside>See also</aside><div id="cookieNotice">We use cookies</div><ul>{LINKS}</ul>'
        f'<form>Name <input></form><p hidden>x</p><p>{SECOND_PARAGRAPH}<span style="display: none">y</span></article>',
        TEXT,
    ),
    "longer comments": (
        f'<div>{BODY}</div><div id="comments">{f"<article>{BODY * 3}</article>" * 3}</div>',
        TEXT,
    ),
    "siblings": (
        f'<h1>Flood</h1><div>{BODY}</div><div class="promo">Sale</div><div>{BODY}</div>',
        f"Flood\n{TEXT}\n{TEXT}",
    ),
    "wrapped siblings": (
        f"<div><div>{BODY}</div></div><div><div><p>{FIRST_PARAGRAPH}</div></div>",
        f"{TEXT}\n{FIRST_PARAGRAPH}",
    ),
    "sections, lists and tables": (
        f"<article><section>{BODY}</section><section><h2>End</h2><ul><li>a<li>b</ul><table><tr><td>1<td>2</table>",
        f"{TEXT}\nEnd\na\nb\n1\n2",
    ),
    "a page inside a form": (
        f'<form><div class="sidebar-left"><main>{BODY}</main><aside>x</aside></div></form>',
        TEXT,
    ),
    "a misleading wrapper": (
        f'<div id="content-sidebar-wrap"><div><h1>Flood</h1>{BODY}</div><div id="sidebar">More</div></div>',
        f"Flood\n{TEXT}",
    ),
    "an article with a state in its class": (
        f'<article class="post comments-open"><h2>Flood</h2>{BODY}</article><p>Made in 2020',
        f"Flood\n{TEXT}",
    ),
    "a form around everything": (
        f'<form id="aspnetForm"><nav>Home</nav><div><h2>Flood</h2>{BODY}</div></form>',
        f"Flood\n{TEXT}",
    ),
    "a main role": (
        f'<div class="layout-sidebar"><div role="main">{BODY}</div><div>More</div></div>',
        TEXT,
    ),
    "a site name outside the wrapper": (
        f'<h1>The Daily</h1><div class="content-sidebar-wrap"><div><h2>Flood</h2>{BODY}</div><aside>x</aside></div>',
        f"Flood\n{TEXT}",
    ),
    "sections named after their titles": (
        f'<article>{BODY}<section id="related-work"><p>{FIRST_PARAGRAPH}</section><div id="market-share"><h2>Share</h2>{BODY}',
        f"{TEXT}\n{FIRST_PARAGRAPH}\nShare\n{TEXT}",
    ),
    "table headers and highlighted code": (
        f'<article>{BODY}<table><tr class="header"><th>Day<tr><td class="comment">Wet</table>'
        '<pre><span class="hljs-comment"># rain</span></pre>',
        f"{TEXT}\nDay\nWet\n# rain",
    ),
    "titled comments and adverts in the article": (
        f'<article>{BODY}<aside><article><h1>Sale</h1>{BODY}</article></aside><p><a class="reply">Reply</a></p>'
        f'<section id="comments"><article><h1>First</h1>{BODY * 40}</article></section></article>',
        TEXT,
    ),
    "a comment service beside the article": (
        f'<div>{BODY}</div><div id="disqus_thread">{BODY * 40}</div>',
        TEXT,
    ),
    "the article's own header": (
        f"<header><h1>The Daily</h1></header><article><header><h1>Flood</h1><p>In short</header>{BODY}</article>",
        f"Flood\nIn short\n{TEXT}",
    ),
    "nested comments that outweigh the article": (
        f'<div>{BODY}</div><div class="post-comments"><div>{BODY * 40}</div></div>',
        TEXT,
    ),
    "comments that merely mention it": (
        f'<article>{BODY}<div class="comments-inner"><div>{BODY * 40}',
        TEXT,
    ),
    "a body with a state in its class": (
        f'<article><h1>Flood</h1><div class="share-enabled">{BODY}</div><div class="share-this">Share</div></article>',
        f"Flood\n{TEXT}",
    ),
    "a body also named as one": (
        f'<article>{BODY}<div class="entry-content ad-free">{BODY}',
        f"{TEXT}\n{TEXT}",
    ),
    "a header that is never closed": (
        f'<div id="header"><a href="/">Home</a><div>{BODY}</div>',
        TEXT,
    ),
    "an empty article and an advert": (
        f'<div class="ad">{TEXT}</div><article></article>',
        "",
    ),
    "a describing class": (f'<div class="has-sidebar tag-cookies">{BODY}</div>', TEXT),
    "a short article": (
        f'<div class="ad">{FIRST_PARAGRAPH}</div><article><h1>Hi</h1><p><b>Hi<br></article>',
        "Hi\nHi",
    ),
    "scripts and comments": (
        f'<title>T</title><script>a="</p><p>x"</script><style>p{{}}</style><!-- <p>x --><P title="a>b">{FIRST_PARAGRAPH}</P>',
        FIRST_PARAGRAPH,
    ),
    "references and white space": (
        '<p> a &amp;amp; &lt;b&gt;\n\t&#233;&#x1F600;&nbsp; in<i>line</i> <a href="/">link</a><br>c < d<br> <br>e',
        "a &amp; <b> é😀 inline link c < d\ne",
    ),
    "a page that breaks off": (
        f"<article>{BODY}<p>And then<a href=",
        f"{TEXT}\nAnd then",
    ),
    "an endless reference": (f"<p>&#{'9' * 5_000};", "\ufffd"),
    "deep nesting": (
        "<div><span>" * 20_000 + FIRST_PARAGRAPH + "</b>" * 20_000,
        FIRST_PARAGRAPH,
    ),
    "a very long page": (
        f"<article>{BODY * 10_000}</article>",
        "\n".join([TEXT] * 10_000),
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_text(name):
    page_html, expected = PAGES[name]
    assert main_text(page_html) == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["div", "section", "form"]),
            st.sampled_from(MISLEADING_ATTRIBUTES),
        ),
        max_size=4,
    ),
    st.sampled_from(["article", "div", "main"]),
    st.lists(st.sampled_from(BOILERPLATE_HTML), min_size=3, max_size=3),
)
def test_extracts_article_despite_misleading_wrapper_attributes(
    wrappers, content_tag, boilerplate
):
    page = f"<{content_tag}><h2>Flood</h2>{BODY}{boilerplate[0]}{BODY}</{content_tag}>"
    for tag, attribute in wrappers:
        page = f"<{tag} {attribute}>{page}{boilerplate[1]}</{tag}>"
    assert main_text(boilerplate[2] + page) == f"Flood\n{TEXT}\n{TEXT}"


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_yields_trimmed_lines(fragments):
    text = main_text(" ".join(fragments))
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_job_extracts_article_element_from_every_sample_page(spark, large_data):
    expected = []
    for page in corpus.read_parquet_rows(large_data, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(map(tuple, jobs.page_texts(spark, large_data).collect())) == sorted(
        expected
    )


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [(1, None), (2, ""), (None, BODY), (None, BODY)]
    pages_df = corpus.add_conflicting_columns(
        literal_table(spark, rows, "page_id long, html string"), "text"
    )
    assert [row.text for row in extract_main_text(pages_df).collect()] == [
        "",
        "",
        TEXT,
        TEXT,
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
