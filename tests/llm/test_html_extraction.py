"""Tests that article text is extracted exactly from synthetic site templates."""

import random
from functools import reduce

import pytest

from barsignals.llm import wrappers
from barsignals.llm.html_extraction import extract_main_text, extract_article_text
from barsignals.llm.html_tree import parse_page
from tests.llm.corpora import sort_rows, generate_text, with_conflicting_columns
from tests.support import make_df, collect_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
# The last three layouts have no markup that identifies their boilerplate.
LAYOUTS = {
    "marked": """<!DOCTYPE html><html><head><title>{title}</title><script>var end = "</p>";</script></head><body>
        <header>Site</header><nav><a href="/">{noise}</a></nav><div class="ad">{noise}</div>
        <article><header><h1>{title}</h1>{noise}</header>{body}<div id="shareBox">{noise}</div></article>
        <section class="comments"><p>{long_noise}</p></section><footer>{noise}</footer>""",
    "plain": f"""<div><a href="/">Home</a> <a href="/a">{{noise}}</a></div><div><p>{generate_text(1, 400)}</p></div>
        <div><h1>{{title}}</h1><div>{{body}}<p>Thank you for reading.</p><div>We use biscuits.</div></div>
        <div><div>{{noise}}</div></div></div><div>Printed {{noise}}</div>""",
    "table": """<table><tr><td class="a">All about us<td class="b"><h1>{title}</h1>{body}<td class="c">{noise}
        <tr><td>Small print</table>""",
    "flat": """<h1>{title}</h1><div class="x">{offer}</div>{body}<div class="y"><div><p>{noise}</p></div></div>""",
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected article text."""
    blocks = [
        generate_text(100 * seed + k, 25 if k else 5) for k in range(3 + seed % 4)
    ]
    body = "".join(f"<p>{block}</p>" for block in blocks[1:])
    boilerplate = {
        "noise": generate_text(-seed, 4),
        "long_noise": generate_text(seed + 7, 500),
        "offer": generate_text(seed % 3, 9),
    }
    html = LAYOUTS[layout].format(title=blocks[0], body=body, **boilerplate)
    return html, "\n\n".join(blocks)


def induce_wrapper(*html_pages: str) -> wrappers.Slot:
    return reduce(
        wrappers.merge,
        (wrappers.build_page_wrapper([parse_page(html)]) for html in html_pages),
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_article_from_unseen_page(layout):
    html, article = make_page(layout, 50)
    assert (
        extract_article_text(
            parse_page(html),
            induce_wrapper(*(make_page(layout, n)[0] for n in range(2, 10))),
        )
        == article
    )


def test_page_without_semantic_markup_requires_wrapper():
    html, article = make_page("plain", 50)
    assert extract_article_text(parse_page(html), None) != article


def test_extracts_all_pages_across_hosts_with_multilevel_merge(cramped):
    pages = [
        (f"https://{layout}.example/{n}", *make_page(layout, n))
        for layout in LAYOUTS
        for n in range(2, 14)
    ]
    pages += [("http://user@PLAIN.example:80?copy", *make_page("plain", 3))] * 60
    pages += [("https://copies.example/", *make_page("marked", 1))] * 3
    pages += [
        (url, *make_page("marked", 20))
        for url in (None, "", "no host", "https://alone.example")
    ]
    pages += [
        ("https://plain.example/none", html, "") for html in (None, "", "<html></html>")
    ]
    rows = [(n // 2 or None, url, html) for n, (url, html, _) in enumerate(pages)]
    result_df = extract_main_text(
        with_conflicting_columns(make_df(cramped, PAGES_SCHEMA, rows).coalesce(2)),
        merge_width=4,
    )
    expected = [
        (n, url, article, len(article))
        for (n, url, _), (_, _, article) in zip(rows, pages)
    ]
    assert sort_rows(collect_tuples(result_df)) == sort_rows(expected)


def test_detects_template_for_hosts_with_many_texts_and_slots(session):
    def make_notice(seed: int, num_entries: int) -> str:
        return "".join(
            f"<li>{generate_text(-1000 * seed - k, 12)}</li>"
            for k in range(num_entries)
        )

    def make_section_divs(section: int) -> str:
        class_names = (
            generate_text(1000 * section + k, 4).replace(" ", "") for k in range(60)
        )
        return "".join(
            f'<div class="{name}">{generate_text(section + k, 12)}</div>'
            for k, name in enumerate(class_names)
        )

    sites = [("notice", n, f"<ul>{make_notice(900, 100)}</ul>") for n in range(8)]
    sites += [
        ("rotating", n, f'<div class="x">{generate_text(10**6 + n % 100, 9)}</div>')
        for n in range(256)
    ]
    sites += [("sections", n, make_section_divs(n % 20)) for n in range(60)]
    sites += [
        ("columns", n, f"<div>{make_section_divs(n % 20)}</div><div>Printed here</div>")
        for n in range(60)
    ]
    pages = [
        (f"https://{host}.example/{n}", boilerplate, make_page("flat", n)[1])
        for host, n, boilerplate in sites
    ]
    rows = [
        (
            n,
            url,
            f"<article>{boilerplate}<p>{article.replace('\n\n', '</p><p>')}</p></article>",
        )
        for n, (url, boilerplate, article) in enumerate(pages)
    ]
    text_by_url = dict(
        collect_tuples(
            extract_main_text(make_df(session, PAGES_SCHEMA, rows).coalesce(2)).select(
                "url", "text"
            )
        )
    )
    assert {
        url.split("/")[2] for url, _, article in pages if text_by_url[url] != article
    } == set()


def test_empty_input_returns_no_rows(session):
    assert extract_main_text(make_df(session, PAGES_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just  text", "just text"),
        (
            "<p>a &amp;amp; &lt;b&gt; &#x1F600;&eacute;\n\t in<i>li</i>ne<br>on</p>",
            "a &amp; <b> 😀é inline on",
        ),
        (
            "<article><p><b>open<br><p>next</p>loose<ul><li>one<li>two</ul>",
            "open\n\nnext\n\nloose\n\none\n\ntwo",
        ),
        (
            "<p>a<!-- <p>no --><![odd]><span hidden>no</span><style>p{}</style>b</div>c",
            "ab\n\nc",
        ),
        (
            '<form><div class="has-sidebar"><main><p>kept</p></main><aside>no</aside></div></form>',
            "kept",
        ),
        (
            '<article><p>See <a href="/">this page</a></p><form><p>Sign up</p></form></article>',
            "See this page",
        ),
        ("<div>" * 5000 + "deep<p>down", "deep\n\ndown"),
        ("<div>line</div>" * 3000, "\n\n".join(["line"] * 3000)),
    ],
    ids=lambda value: value[:20],
)
def test_extracted_text_follows_browser_rendering(html, text):
    assert extract_article_text(parse_page(html), induce_wrapper(html)) == text


def test_extraction_handles_random_malformed_html():
    fragments = "<p> </p> <div> </div> <li> <td> </table> <b> </b> <a> <nav> <script> <!-- <![ < & &#0; x <h1> <main>"
    rng = random.Random(1)
    pages = [
        "".join(rng.choices(fragments.split(), k=rng.randrange(30))) for _ in range(300)
    ]
    wrapper = wrappers.loads(wrappers.dumps(induce_wrapper(*pages)))
    assert wrapper.pages == 300 and all(
        isinstance(extract_article_text(parse_page(html), wrapper), str)
        for html in pages
    )


def test_tree_matching_prefers_larger_subtree_and_preserves_sibling_order():
    left = induce_wrapper("<h1>a</h1><div><p>b</p><pre>c</pre></div>")
    right = induce_wrapper("<div>x</div><div><p>y</p><pre>z</pre></div><h1>w</h1>")
    labels = sorted(slot.label for slot, _ in wrappers.match_trees(left, right))
    assert labels == ["#text", "#text", "body", "div", "p", "pre"]


def test_wrapper_size_is_bounded_for_dissimilar_pages():
    class_names = [generate_text(n, 4).replace(" ", "") for n in range(1200)]
    wrapper = induce_wrapper(
        *(
            "".join(f'<div class="{name}">x</div>' for name in class_names[n::12])
            for n in range(12)
        )
    )
    assert len(list(wrapper.walk())) <= wrappers.MAX_SLOTS
