import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from insightmill.llm import jobs
from insightmill.llm.main_text import _extract_article_text, extract_main_text
from tests.llm.corpora import create_df, generate_text, with_conflicting_columns
from tests.support import to_multiset

# Synthetic pages: {0} is the headline, {1} to {3} are paragraphs, and the rest is boilerplate.
BLOCKS = ["A headline", generate_text(1, 70), "Short.", generate_text(2, 90)]
LINKS_HTML = "<ul>" + "<li><a href='/x'>Some other page</a>" * 8 + "</ul>"
COMMENTS_HTML = "".join(
    f"<div><a href='/u'>reader</a><p>{generate_text(n, 25)}</p></div>"
    for n in range(10, 14)
)
ARTICLES_HTML = "".join(
    f"<article><p>{generate_text(n, 200)}</p></article>" for n in range(20, 26)
)
BODY_TEMPLATE = "<p>{1}</p><p>{2}</p><p>{3}</p>"
FRAGMENTS = [
    "<",
    ">",
    "<!--",
    "<![",
    "&#",
    "<a href=x>",
    "<div class=ad>",
    "some words ",
    "\n",
] + [
    f"<{slash}{tag}>"
    for tag in "a article br div form h1 h2 header li main p script td".split()
    for slash in ("", "/")
]
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{LINKS_HTML}</header><main><article>
        <header><h1>{{0}}</h1></header>{BODY_TEMPLATE}<footer>Filed under news</footer>
        </article></main><aside><p>{generate_text(3, 300)}</p></aside>""",
    "no hints": f"""<div>{LINKS_HTML}</div><div>We use cookies on this site.</div>
        <div><div><h1>{{0}}</h1>{BODY_TEMPLATE}</div><div>{COMMENTS_HTML}</div></div>
        <div>{LINKS_HTML}All rights reserved</div>""",
    "meaningless classes": f"""<div class=a1>{LINKS_HTML}</div><div class=b2><h1>{{0}}</h1>{BODY_TEMPLATE}</div>
        <div class=c3>{COMMENTS_HTML}</div><div class=d4><p>{generate_text(4, 40)}</p></div>""",
    "longer comments": f"<div class=post><h1>{{0}}</h1>{BODY_TEMPLATE}</div><div id=comments>{ARTICLES_HTML}</div>",
    "long unmarked comments": f"<article><h1>{{0}}</h1>{BODY_TEMPLATE}</article><div>{ARTICLES_HTML}</div>",
    "many unmarked comments": f"{LINKS_HTML}<div><h1>{{0}}</h1>{BODY_TEMPLATE}</div><div>{COMMENTS_HTML * 8}</div>",
    "dense notice and titled comments": f"""<div><p>{generate_text(5, 80)}</div>
        <div><h1>{{0}}</h1>{BODY_TEMPLATE}</div><div><h3>6 Comments</h3>{ARTICLES_HTML}</div>""",
    "furniture inside": f"""<article><h1>{{0}}</h1><p>{{1}}</p><div class=adSlot>Buy now</div>
        <script>var a = "<p>x</p>"</script><p>{{2}}</p>{LINKS_HTML}<form><p>Sign up<input></form>
        <p hidden>Secret<p>{{3}}<!-- note --></p><section class=comments>{COMMENTS_HTML}</section>
        </article>""",
    "headline apart": f"<div>{LINKS_HTML}</div><div><h1>{{0}}</h1><div class=text>{BODY_TEMPLATE}</div></div>",
    "split by an advert": f"""{LINKS_HTML}<div><h1>{{0}}</h1>
        <div class=part><p>{{1}}</p><p>{{2}}</p></div>
        <div><a href=/buy>Buy this thing now</a></div><div class=part><p>{{3}}</p></div></div>""",
    "sections": f"""{LINKS_HTML}<div><section><h2>{{0}}</h2><p>{{1}}</section><section><p>{{2}}</section>
        <section><p>{{3}}</section></div>""",
    "table layout": f"""<table><tr><td>{LINKS_HTML}<td><b>{{0}}</b><br>{{1}}<br><br>{{2}}<br>{{3}}
        <tr><td>Copyright</table>""",
    "wrapped paragraphs": f"""{LINKS_HTML}<div><h1>{{0}}</h1>
        <div><p>{{1}}</p></div><div><p>{{2}}</p></div>
        <div><p>{{3}}</p></div></div>""",
    "a list holds most": f"{LINKS_HTML}<div><h1>{{0}}</h1><ul><li>{{1}}<li>{{2}}<li>{{3}}</ul></div>",
    "misleading wrappers": f"""<form><div class='with-sidebar nav-open'>{LINKS_HTML}
        <article class='tag-cookies comments-open'><h1 id=menu>{{0}}</h1>{BODY_TEMPLATE}</article>
        </div></form>""",
    "a form around it all": f"<form id=page>{LINKS_HTML}<div><h1>{{0}}</h1>{BODY_TEMPLATE}</div></form>",
    "bare": f"<title>Tab</title><nav>{LINKS_HTML}</nav><h1>{{0}}</h1>{BODY_TEMPLATE}<footer>Imprint",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert _extract_article_text(LAYOUTS[layout].format(*BLOCKS)).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a&amp;b\n\t&lt;i&gt; &amp;amp; </p>", "a&b <i> &amp;"),
        ("&#233;&nbsp;&#x1F600;", "\u00e9 \U0001f600"),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a> <i>and</i> <i>on</i>",
            "unbroken link and on",
        ),
        ("<p><b>one<br><p>two</b></div></span><p>three", "one\ntwo\nthree"),
        ("just words, 1 < 2", "just words, 1 < 2"),
        ("<p>cut off <a href='x", "cut off"),
        ("<p>kept<![bogus]><?php ?><script>never closed <p>x", "kept"),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA"),
        ("<nav>only a menu</nav>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda text: text[:20],
)
def test_handles_markup_edge_cases(page, text):
    assert _extract_article_text(page) == text


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = _extract_article_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_article_from_every_sample_page(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_multiset(jobs.page_texts(spark, sample_dir)) == to_multiset(expected)


def test_handles_null_empty_duplicate_and_very_long_pages(spark):
    lines = [generate_text(seed, 12) for seed in range(20_000)]
    pages = [None, "", "<p>twice", "<p>twice", "<p>" + "<p>".join(lines)]
    pages_df = with_conflicting_columns(
        create_df(spark, "pages", [(None, None, page) for page in pages])
    )
    texts = [
        row.text
        for row in extract_main_text(
            pages_df.withColumn("text", pages_df.key)
        ).collect()
    ]
    assert texts == ["", "", "twice", "twice", "\n".join(lines)]
