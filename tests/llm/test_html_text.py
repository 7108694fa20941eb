import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from domuscope.llm.html_text import LineBlockConfig, extract_main_text
from tests.llm.made_up import (
    collect_sorted_by_id,
    has_conflicting_columns,
    text,
    with_conflicting_columns,
)

main_text = LineBlockConfig().main_text

# All pages in this module are synthetic test data.
ONE = text(1, 70)
TWO = text(2, 40)
NOISE = text(3, 30)
MENU = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(6)) + "</ul>"
)
BODY = f"<p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
BOILERPLATE = f"<p>{NOISE}</p>" * 30
LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><head><title>Site</title><style>p {{}}</style><script>var a = "</p>";</script></head>
        <header><h1>Site</h1>{NOISE}</header><nav>{MENU}</nav><main><article><header><h1>Title</h1></header>{BODY}
        <footer>{NOISE}</footer></article><section id="comments"><article><p>{NOISE * 9}</p></article></section></main>
        <aside><p>{NOISE}</p></aside><form><p>{NOISE}<input></form><footer>{NOISE}</footer>""",
    "named": f"""<body class="has-sidebar"><div class="cookieNotice">{NOISE}</div><div class="page with-sidebar">
        <div id="content"><h1>Title</h1><p>{ONE}</p><div class="ad-slot"><p>{NOISE}</div><p>Yes.<p>{TWO}</div>
        <div class="sidebar"><p>{NOISE}</p></div></div><div id="footer">{NOISE}</div>""",
    "unnamed": f"""<div class="a">{MENU}</div><div class="b">{NOISE}</div><div class="c"><h1>Title</h1>{BODY}</div>
        <div class="d"><div class="e"><p>{NOISE}</p></div><div class="e"><p>{NOISE}</p></div></div><div>Bye</div>""",
    "nameless": f"""<div><div>{MENU}</div><div><p>{NOISE}</p></div><div><h1>Title</h1>{BODY}</div>
        <div><p>{NOISE}</p><p>{NOISE}</p></div><div>{NOISE}</div></div>""",
    "lead apart": f"""<div class="top">{NOISE}</div><div class="post tag-social"><h1>Title</h1>
        <div class="lead">{text(1, 20)}</div>
        <div class="rest"><p>{ONE.removeprefix(text(1, 20))}<p>Yes.<p>{TWO}</div></div>""",
    "in parts": f"""<div class="part"><h2>Title</h2><p>{ONE}</div><div class="quote">Yes.</div>
        <div class="part"><p>{TWO}</div><div class="last"><p>{NOISE}</div>""",
    "table": f"<table><tr><td>{MENU}<td><h1>Title</h1>{ONE}<br><br>Yes.<br>{TWO}<td>Buy now</table>",
    "headline apart": f'<div>{MENU}</div><div class="x"><h1>Title</h1><div class="y">{BODY}</div></div><p>Bye</p>',
    "boxes as paragraphs": f"<div><h1>Title</h1><div>{ONE}</div><div>Yes.</div><div>{TWO}</div></div>{MENU}<p>Bye",
    "sections": f"<article><h1>Title</h1><section><p>{ONE}</section>{MENU}<section>Yes.<p>{TWO}</section></article>",
    "one form": f"<form><div>{MENU}</div><div><h1>Title</h1>{BODY}<p hidden>{NOISE}</p></div></form>",
    "flat": f"{MENU}<h1>Title</h1>{BODY}{MENU}<p>All rights reserved.</p>",
    "flat with rules": f"<a href=/>Home</a> | <a href=/a>About</a><hr><h1>Title</h1>{BODY}<hr><p>&copy; Site",
    "header in main": f"<header>{NOISE}</header><main><header><h1>Title</h1></header>{BODY}</main>",
    "header of a post": f"""<div class=header>{NOISE}</div><div class=post><div class=entry-header><h1>Title</h1></div>
        <div class=entry-content>{BODY}</div></div><div>{NOISE}</div>""",
    "site name as h1": f"<div class=a><h1>Site</h1><p>Motto</div>{MENU}<div class=q><h2>Title</h2>{BODY}</div>",
    "linked headline": f"{MENU}<article><h1><a href=/x>Title</a></h1>{BODY}</article>",
    "nested articles": f"<article><h1>Title</h1>{BODY}<div><article>{BOILERPLATE}</article></div></article>",
    "comments by heading": f"<div><h1>Title</h1>{BODY}<h3>30 Comments</h3>{BOILERPLATE}</div>",
    "comments by label": f"<div><h2>Title</h2>{BODY}</div><div><b>Comments (30)</b>{BOILERPLATE}</div>",
    "named heading": f"<article><h1>Title</h1>{BODY}<h3 class=comments-title>Readers say</h3></article>",
    "list of teasers": f"<article><h1>Title</h1>{BODY}<div><h3>More stories</h3>{MENU}</div></article>",
    "teaser first": f"<div><article><h2>Other</h2><p>{NOISE}</article></div><div class=post><h1>Title</h1>{BODY}</div>",
    "more prose outside main": f"<main><h2>Title</h2>{BODY}</main><div class=y>{BOILERPLATE}</div>",
    "more prose outside the body": f"<div itemprop=articleBody><h2>Title</h2>{BODY}</div><div class=y>{BOILERPLATE}</div>",
    "inline adverts": f"""<article><h1>Title</h1><p>{ONE}</p><span class=ad>{NOISE}</span><p>Yes.</p>
        <p><a rel=sponsored href=/buy>{NOISE}</a></p><p>- Advertisement -</p><p>{TWO}</p></article>""",
    "labelled advert": f"<div><h1>Title</h1><p>{ONE}<div><small>Sponsored</small><p>{NOISE}</div><p>Yes.<p>{TWO}</div>",
    "glued names": f"""<article><h1>Title</h1><p>{ONE}</p><div class=adbox>{NOISE}</div><p>Yes.<p>{TWO}
        <div id=usercomments><p>{NOISE}</div><p class=sharebar>{NOISE}</p></article>""",
    "wrapper named for its sidebar": f"""<div class=content-sidebar-wrap><div class=content><h2>Title</h2>{BODY}</div>
        <div class=sidebar>{BOILERPLATE}</div></div>""",
    "wrapper beside comments": f"""<div class=nav-closed><div class=sidebar-right><h1>Title</h1>{BODY}</div></div>
        <div class=comments><article>{BOILERPLATE}</article></div>""",
    "article open to comments": f"{MENU}<article class='post comments-open'><h2>Title</h2>{BODY}</article>",
    "articles as comments": f"<div><h2>Title</h2>{BODY}</div><div class=comments><article>{BOILERPLATE}</article></div>",
    "table at the end": f"<div><h1>Title</h1><p>{ONE}<table><tr><td>Yes.<td>{TWO}</table></div><div>Bye</div>",
    "box at the end": f"<div class=post><h1>Title</h1><p>{ONE}<div class=more><p>Yes.<p>{TWO}</div></div><div>Bye",
    "unlike parts": f"""<div role=main><h1>Title</h1><div class=a><p>{ONE}</div><div class=b><p>Yes.</div>
        <div class=c>{TWO}</div></div><div>Bye</div>""",
    "fallbacks": f"<article><h1>Title</h1><object data=x>{NOISE}</object>{BODY}<noframes>{NOISE}</noframes></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_the_article_regardless_of_line_breaks(layout):
    expected = f"Title {ONE} Yes. {TWO}"
    assert (
        main_text(LAYOUTS[layout])
        == main_text(LAYOUTS[layout].replace("><", ">\n\n\n<"))
        == expected
    )


@pytest.mark.parametrize("box", ["article", "div"])
def test_keeps_links_at_start_middle_and_end_of_article(box):
    titles = [text(seed, 8) for seed in range(10, 14)]
    links_html = (
        "<ul>" + "".join(f"<li><a href=/w>{title}</a>" for title in titles) + "</ul>"
    )
    links_text = " ".join(titles)
    page = f"{MENU}<{box}><h2><a href=#a>Title</a></h2><p>{ONE}</p>{links_html}<p>{TWO}</p>{links_html}</{box}>{links_html}"
    assert main_text(page) == f"Title {ONE} {links_text} {TWO} {links_text}"


def test_keeps_references_section_with_short_titles():
    links_html = "".join(f"<li><a href=/w>Work {i}</a>" for i in range(3))
    page = f"<article><h1>Title</h1><p>{ONE}</p><section><h2>References</h2><ol>{links_html}</ol></section></article>"
    assert main_text(page) == f"Title {ONE} References Work 0 Work 1 Work 2"


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("<p>caf&eacute; &amp;amp; &#233;&#x20AC;&nbsp;&lt;b&gt;", "café &amp; é€ <b>"),
        (
            "<P>in<B>line</B>\n\t <a href='a>b'>link</a> stays<BR/>next",
            "inline link stays next",
        ),
        (
            "<p>1 < 2 <!-- <p>no</p> --> and 3 > 2<script>never closed <p>no",
            "1 < 2 and 3 > 2",
        ),
        (
            "<p>icon<svg><path d='M0'/><text>no</text></svg> <button>no</button>done</span></div>",
            "icon done",
        ),
        ("no markup", "no markup"),
        (
            "<h1>Comments</h1><p>on<h2 id=related-work>Related work</h2><p>exist",
            "Comments on Related work exist",
        ),
        (
            "<p>before<h2>Related posts</h2><p>no<h3>no</h3><h2>Next</h2><p>after",
            "before Next after",
        ),
        (f"<header><h1>Site</h1>{NOISE}</header><div><p>Short.</div>", "Short."),
        (
            f"<article></article><div class=comments><article>{NOISE}</article></div>",
            "",
        ),
        (f"<nav>{MENU}</nav><footer>{NOISE}</footer>", ""),
        ("&#" + "9" * 5_000 + ";", "�"),
    ],
)
def test_strips_markup_and_decodes_entities(source, expected):
    assert main_text(source) == expected


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&\"'= !-",
                "<p>",
                "</p>",
                "<div>",
                "</html>",
                "<a href=",
                "<li>",
                "<b>",
                "x",
            ]
        )
    )
)
def test_normalizes_whitespace_in_malformed_html(fragments):
    extracted = main_text("".join(fragments))
    assert extracted == " ".join(extracted.split())


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<b>x",
        "<!--",
        '<a x="',
        "<script ",
        "<b><div></b>",
        "<p>word</p>",
        "<div class=ad><h1>x",
        "- ",
    ],
)
def test_runs_in_linear_time_on_adversarial_input(unit):
    start_time = time.process_time()
    main_text(unit * 50_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    sources = [None, "", LAYOUTS["table"], LAYOUTS["table"], f"<p>{ONE}</p>" * 5_000]
    pages = spark.createDataFrame(
        [(1, source, "old") for source in sources],
        "page_id long, html string, text string",
    )
    rows = collect_sorted_by_id(extract_main_text(with_conflicting_columns(pages)))
    assert [row.text for row in rows] == [
        "",
        "",
        *[f"Title {ONE} Yes. {TWO}"] * 2,
        " ".join([ONE] * 5_000),
    ]
    assert has_conflicting_columns(rows)
    assert extract_main_text(pages.limit(0)).count() == 0
