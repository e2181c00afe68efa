"""HTML extraction tests. All pages are synthetic, and some have deliberately malformed markup."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.dom import parse_page
from starmart.llm.html_extraction import extract_articles
from starmart.llm.wrappers import Slot, Wrapper, match_trees
from starmart.session import create_local_df
from tests.helpers import collect_as_dict, rows
from tests.llm.corpus import generate_text, with_conflicting_columns

MENU = "".join(
    f'<a href="/{name}">{name}</a> ' for name in ("Home", "World", "Sport", "About")
)
DISCLAIMER_TEXT = "Nothing on this site is advice of any kind. " * 30

LAYOUTS = {
    "landmarks": """<header><h1>The Site</h1></header><nav>{menu}</nav><main><article>
        <header><h1>{title}</h1></header>{body}<div class="share-bar">{other}</div>
        <section id="comments"><article><p>{other}</p></article></section></article></main>
        <aside>{other}</aside><form><p>{other}</p></form><footer>{other}</footer>""",
    "nameless boxes": """<div><div>Welcome to the site</div><div>{menu}</div></div>
        <div><h1>{title}</h1>{body}<div>Tell a friend</div></div><div><p>{small_print}</p></div>""",
    "title apart": """<div class="x1 has-sidebar"><div class="a"><h1>{title}</h1></div>
        <div class="b">{body}<p>Sign up for our letters.</p></div>
        <div class="c">{other}</div></div>""",
    "nameless comments": "<div><h1>{title}</h1>{body}</div><div><h3>Your views</h3>"
    + "<div><b>A reader</b><p>{other} {other} {other}</p></div>" * 5,
    "table in a form": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}
        <tr><td>Made with care</table></form>""",
}


def generate_page_and_article(layout: str, rng: random.Random) -> tuple[str, str]:
    title, *paragraphs = generate_text(rng, 4), *(
        generate_text(rng, 25) for _ in range(rng.randint(1, 6))
    )
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    boilerplate = {
        "menu": MENU,
        "small_print": DISCLAIMER_TEXT,
        "other": generate_text(rng, 8),
    }
    return layout.format(title=title, body=body, **boilerplate), "\n".join(
        [title, *paragraphs]
    )


def articles(*pages: str) -> list[str]:
    trees = list(map(parse_page, pages))
    wrapper = Wrapper(trees)
    return ["\n".join(wrapper.article(tree)) for tree in trees]


def test_tree_matching_finds_largest_order_preserving_match():
    slot = Slot("r", [Slot("a", [Slot("x"), Slot("y")]), Slot("b"), Slot("c")])
    large_subtree = ("a", (("x", ()), ("y", ())))
    small_subtree = ("a", ())
    match = match_trees(
        slot, ("r", (small_subtree, ("b", ()), large_subtree, ("c", ())))
    )
    assert (match.size, set(match.children)) == (5, {large_subtree, ("c", ())})


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_site_boilerplate(layout):
    rng = random.Random(1)
    pages, expected = zip(
        *(generate_page_and_article(LAYOUTS[layout], rng) for _ in range(8))
    )
    assert articles(*pages) == list(expected)


def test_duplicates_revisions_and_shared_paragraphs_are_not_boilerplate():
    rng = random.Random(2)
    shared_paragraph = generate_text(rng, 50)
    revisions = [["Title", shared_paragraph, generate_text(rng, 3)] for _ in range(7)]
    for group in (
        revisions[:1] * 9,
        revisions,
        [[generate_text(rng, 2), shared_paragraph] for _ in range(3)],
    ):
        pages = (
            f"<article><h1>{blocks[0]}</h1><p>{'<p>'.join(blocks[1:])}</article>"
            for blocks in group
        )
        assert articles(*pages) == ["\n".join(blocks) for blocks in group]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp; b&#33; &lt;c&gt;\n\t d&nbsp;e</p>", "a & b! <c> d e"),
        ("<p><b>one<br><p>t<i>w</i>o <a href=x>link</a>", "one\ntwo link"),
        (
            '<title>t</title><script>var p = "</p>";</script><style>p{}</style><!-- c -->x',
            "x",
        ),
        (
            "<article><ul><li>a<li>b</ul><p hidden>no<p>c<button>no</button>d</article>",
            "a\nb\ncd",
        ),
        ("<div>" * 5_000 + "deep<nav>no</nav>", "deep"),
        (f"<nav>{MENU}</nav><div class='cookieNotice'>We use cookies</div>", ""),
        ("<![if x]>kept<![endif]><![", "kept"),
    ],
    ids=range(7),
)
def test_extracts_single_page_using_markup_only(markup, text):
    assert articles(markup) == [text]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                """<p> </p> <div> </div> <article> </article> <main> <h1> </h2> <li> <td> <nav> <br>
                <script> </script> <button> <!-- --> <![ <? &#99999999999; &am < word""".split()
            )
        ).map("".join),
        min_size=1,
    )
)
def test_arbitrary_markup_yields_trimmed_nonempty_blocks(pages):
    for text in articles(*pages):
        assert not text or all(
            block and block == block.strip() for block in text.split("\n")
        )


def test_extracts_expected_articles_from_sample_data(spark, larger_sample_dir):
    def extract_with_regex(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = queries.read_table(spark, larger_sample_dir, "pages").collect()
    expected = [
        (page_id, url, extract_with_regex(page), len(extract_with_regex(page)))
        for page_id, url, page in pages
    ]
    assert rows(queries.page_articles(spark, larger_sample_dir)) == sorted(expected)


def test_processes_large_host_in_cohorts_and_handles_edge_case_rows(spark):
    rng = random.Random(3)
    examples = [
        generate_page_and_article(LAYOUTS["nameless boxes"], rng) for _ in range(200)
    ]
    hosts = ("http://Site.example", "https://www.site.example:8080")
    pages = [(n, f"{hosts[n % 2]}/{n}", page) for n, (page, _) in enumerate(examples)]
    long_text = generate_text(rng, 100_000)
    edge_case_pages = [
        (-1, None, "<p>x"),
        (-2, "", None),
        (-3, "?", ""),
        (None, "a", long_text),
    ]
    edge_case_pages += [(-4, "b", "y")] * 99
    pages_df = create_local_df(
        spark, pages + edge_case_pages, "page_id bigint, url string, html string"
    )
    result_df = extract_articles(
        with_conflicting_columns(pages_df), cohort_pages=20
    ).cache()
    host_articles = collect_as_dict(result_df.filter("page_id >= 0"), "page_id", "text")
    assert host_articles == {
        page_id: article for page_id, (_, article) in enumerate(examples)
    }
    expected = [(None, long_text), *[(-4, "y")] * 99, (-3, ""), (-2, ""), (-1, "x")]
    assert (
        rows(result_df.filter("(page_id >= 0) IS NOT TRUE"), "page_id", "text")
        == expected
    )
