"""Main text of made-up web pages: several templates, broken markup, and agreement within a host."""

from __future__ import annotations

import pytest

from stockwise.llm import main_text

TITLE = "A title about boats"
PARAGRAPHS = [f"Paragraph {i} tells at some length how boats are built, sailed and mended." for i in range(5)]
TEXT = "\n".join([TITLE, *PARAGRAPHS])
PROSE = f"<h1>{TITLE}</h1>" + "".join(f"<p>{p}</p>" for p in PARAGRAPHS)

MENU = '<ul class="main-menu"><li><a href="/a">One</a><li><a href="/b">Two</a></ul>'
PAGES = {
    "plain body": PROSE,
    "article": f"<html><head><title>t</title><body><nav>{MENU}</nav><article>{PROSE}</article><footer>f</footer>",
    "classes only": f'<body class="has-sidebar"><div id="header">Site</div>{MENU}<div class="wrap"><div class="post-content">{PROSE}</div>'
                    '<div class="sidebar"><p>Read these other things too.</p></div></div><div class="siteFooter">f</div></body>',
    "parts inside": f'<main><h1>{TITLE}</h1><div class="ad-slot">Buy</div><p>' + '<aside>More</aside><p>'.join(PARAGRAPHS)
                    + '<form>Mail <input value=x><button>Send</button></form><div class="cookie-notice">We use them.</div></main>',
    "comments": f'<article><header>\n<h1>{TITLE}</h1></header>{PROSE[PROSE.index("<p>"):]}<footer>Share</footer></article>'
                '<section id="comments"><article class="comment"><p>' + "I think so too, and at great length. " * 40 + "</p></article></section>",
    "page in a form": f'<body><form id="frame"><input type="hidden" name="v"><div class="body">{PROSE}</div></form></body>',
    "markup in text": f'<!-- <p>no</p> --><article><h1>A <b>title</b> about&nbsp;\n<i>boats</i></h1><script>var a = "</p><p>no";</script>'
                      f'{PROSE[PROSE.index("<p>"):]}<style>p > b {{}}</style></article>',
    "unclosed": f'<div class="story"><h1>{TITLE}<p><b>' + "<br><p><b>".join(PARAGRAPHS) + "<script>track(",
    "quoted signs": f'<article title="1 > 2" data-x=\'<p>\'>{PROSE}</article><div hidden>no</div><div style="display: none">no</div>',
    "sections": f"<article><h1>{TITLE}</h1>" + "".join(f"<section><p>{p}</p></section>" for p in PARAGRAPHS) + "</article>",
    "upper case": f"<BODY><NAV>no</NAV><ARTICLE>{PROSE}</ARTICLE></BODY>",
}


@pytest.mark.parametrize("name", PAGES)
def test_text_of_one_page(name):
    page = main_text.Page(PAGES[name])
    assert page.text_of([page.best_path()]) == TEXT


def test_blocks_and_references():
    page = main_text.Page("<article><p>a &lt;b&gt; &amp;amp; c&#233;</p><ul><li>x<li>y</ul>tail <a href='/'>link</a> end"
                          "<table><tr><td>1<td>2</table><p> \n </p>1 < 2</article>")
    assert page.text_of([">article"]) == "a <b> &amp; cé\nx\ny\ntail link end\n1\n2\n1 < 2"
    for odd in ("", " ", "<", "</", "<p", "<!--", "</div></p></b>", "<nav>menu only</nav>", "<a <b>", "&", "<script>"):
        page = main_text.Page(odd)
        assert "menu" not in page.text_of([page.best_path()])


def test_pages_of_a_host_agree(spark):
    template = '<body><div class="c1 id-{}">{}</div><div class="c2">{}</div></body>'
    remarks = "".join(f"<p>Remark {i} on boats in general and on this one.</p>" for i in range(30))
    pages = [(i, f"http://www.example.com/{i}", template.format(i, PROSE, "")) for i in range(40)]
    # By itself this page would be read from the remarks below its short article.
    pages += [(100, "HTTPS://user@WWW.example.com:80/x", template.format(1, "<p>Short news.</p>", remarks)),
              (101, None, template.format(1, "<p>Short news.</p>", remarks)),
              (102, "http://www.example.com/other", f"<article>{PROSE}</article>"), (103, "no address", f"<article>{PROSE}</article>"),
              (104, "http://www.example.com/none", None), (105, "http://www.example.com/none", ""), (None, None, None)]
    pages += [pages[0], (200, "http://other.example.com", "<p>é" + "long text " * 300_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'x' AS host", "1 AS paths", "2 AS text")
    rows = main_text.extract_main_text(table).collect()
    assert len(rows) == len(pages) and all(r["n_chars"] == len(r["text"]) for r in rows)
    found = {r["page_id"]: r["text"] for r in rows}
    assert all(found[i] == TEXT for i in [*range(40), 102, 103])
    assert found[100] == "Short news." and found[101].startswith("Remark 0")
    assert (found[104], found[105], found[None], found[200]) == ("", "", "", "é" + "long text " * 299_999 + "long text")
    assert main_text.extract_main_text(table.limit(0)).count() == 0
