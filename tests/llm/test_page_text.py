"""All pages in these tests are synthetic, and the malformed HTML is intentional."""

import html
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_clashing_columns
from tillscope.llm.alignment import aligned_lines
from tillscope.llm.html_lines import FURNITURE, parse_page_lines
from tillscope.llm.page_text import extract_main_text
from tillscope.llm.queries import page_articles
from tillscope.llm.tables import SCHEMAS, read_corpus_table
from tillscope.session import create_local_dataframe


def extract(spark, pages, **options) -> list:
    pages_df = create_local_dataframe(
        spark,
        [(page_id, *page) for page_id, page in enumerate(pages)],
        SCHEMAS["pages"],
    )
    return extract_main_text(pages_df, **options).orderBy("page_id").collect()


def plain_html_page(*lines: str) -> str:
    """Build a page with one div per line and no semantic markup."""
    return "".join(f"<div>{line}</div>" for line in lines)


def article_blocks(source: str) -> list[str]:
    article = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
    return list(
        filter(
            None,
            (
                " ".join(html.unescape(block).split())
                for block in re.split("<[^>]*>", article)
            ),
        )
    )


@settings(deadline=None, database=None)
@given(st.text("abcd", max_size=18), st.text("abce", max_size=18))
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    indices = sorted(aligned_lines(left, right))
    remaining = iter(right)
    assert len(indices) == lcs_length(0, 0) and all(
        left[index] in remaining for index in indices
    )


@pytest.mark.parametrize(
    ("source", "wanted"),
    [
        (
            "<p>a <b>b</b>c\n\t d&amp;lt; &#233;&#x1F600;<br>e<p>f",
            ["a bc d&lt; é😀", "e", "f"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><STYLE>p{}</STYLE><!-- <p>c</p> --><p title='a>b'>1 < 2",
            ["1 < 2"],
        ),
        (
            "<header>site</header><article><header><h1>h</h1></header>t<footer>tags</footer></article>x",
            ["h", "t"],
        ),
        (
            "<article>t<aside>s</aside><div class=adSlot>ad</div>u</article><div id=comments><article>c</article>",
            ["t", "u"],
        ),
        (
            "<body class=sidebar><form><main><p>t <a class=share href=x>like</a>u</p></main></form><p>x</p>",
            ["t u"],
        ),
        (
            "<div class=has-sidebar><p>t</p><p hidden>h</p><p style='display: none'>h<p><a href=x>more</a></div>",
            ["t"],
        ),
        (
            "<ul><li class=ad>ad<li>t</ul><table><tr><td class=menu>m<td>u</table>",
            ["t", "u"],
        ),
        ("<p>t</i></p></div><script>never closed", ["t"]),
        (f"&#{'9' * 5000};", ["�"]),
        ("<div>" * 50_000 + "t" + "<a b='" * 50_000, ["t"]),
    ],
    ids=range(10),
)
def test_markup_separates_content_from_boilerplate(source, wanted):
    assert [
        line.text for line in parse_page_lines(source) if line.marking != FURNITURE
    ] == wanted


def test_removes_template_per_section_on_large_host(large_spark):
    pages = [
        (
            f"https://Shop.test/{section}/{n}?x=1",
            plain_html_page(
                f"{section} top", f"story {section} {n}", f"end {n}{section}", "terms"
            ),
        )
        for section in ("news", "help", "sport")
        for n in range(70)
    ]
    for row, (_, source) in zip(extract(large_spark, pages), pages, strict=True):
        assert row.text.split("\n") == re.findall("<div>(.*?)</div>", source)[1:3]
        assert (row.shared_lines, row.marked_lines) == (2, 0)


def test_preserves_content_of_duplicates_other_hosts_and_article_elements(spark):
    actual = extract(
        spark,
        [
            ("http://a.test/story", plain_html_page("menu", "one story")),
            ("http://a.test/story/print", plain_html_page("menu", "one story")),
            ("http://a.test/other", plain_html_page("menu", "another")),
            ("http://b.test/story", plain_html_page("menu", "one story")),
            (
                "http://c.test/1",
                "<nav>home</nav><article><p>first</p><p>quoted</p></article>",
            ),
            (
                "http://c.test/2",
                "<nav>home</nav><article><p>second</p><p>quoted</p></article>",
            ),
        ],
    )
    full_text = "menu\none story"
    assert [row.text for row in actual] == [
        "one story",
        full_text,
        "another",
        full_text,
        "first\nquoted",
        "second\nquoted",
    ]


def test_alignment_without_markup_removes_template_but_keeps_rotating_ads(spark):
    source = "<nav>home</nav><div class=ad>offer {0}</div><article><p>story {0}<p>quoted</article><footer>terms"
    actual = extract(
        spark,
        [(f"http://a.test/{n}", source.format(n)) for n in range(3)],
        use_markup=False,
    )
    assert [row[2:] for row in actual] == [
        (f"offer {n}\nstory {n}", 3, 0) for n in range(3)
    ]


def test_removes_unmarked_ads_and_comments_without_pairing_near_duplicates(spark):
    def make_story(story_id: int) -> list[str]:
        return [
            f"Headline {story_id}",
            f"the first and longest paragraph of story {story_id}",
            f"point {story_id}",
        ]

    def make_page(story_id: int, visit: int, heading: str) -> str:
        headline, paragraph, point = make_story(story_id)
        article = f"<div><{heading}>{headline}</{heading}></div><div><p>{paragraph}<ul><li>{point}</ul></div>"
        body = plain_html_page(
            "welcome",
            f"advert {visit}",
            article,
            plain_html_page(f"reader {visit} says", f"no {visit}"),
            "terms",
        )
        return f"<title>{headline} | A</title><div>{body}</div>"

    stories = {"a": 1, "ab": 2, "abc": 2, "b": 3}
    pages = [
        (f"http://{heading}.test/{path}", make_page(story_id, visit, heading))
        for heading in ("h1", "b")
        for visit, (path, story_id) in enumerate(stories.items())
    ]
    assert [row.text.split("\n") for row in extract(spark, pages)] == 2 * list(
        map(make_story, stories.values())
    )


def test_handles_nulls_duplicates_long_pages_column_collisions_and_empty_input(spark):
    long_page_lines = [f"line {n}" for n in range(30_000)]
    rows = [(None, None, "<p>x</p>"), (1, "http://a.test/", None), (2, "", "")]
    rows += [(3, "http://a.test/ba", plain_html_page("m", "y"))] * 2 + [
        (4, "http://a.test/b", plain_html_page("m", *long_page_lines))
    ]
    pages_df = with_clashing_columns(
        create_local_dataframe(spark, rows, SCHEMAS["pages"]), "host", "text", "id"
    )
    actual = [
        (row.page_id, row.text)
        for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]
    assert actual == [
        (None, "x"),
        (1, ""),
        (2, ""),
        (3, "y"),
        (3, "y"),
        (4, "\n".join(long_page_lines)),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_articles_on_sample_data(spark, data_dir):
    html_by_id = dict(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "html").collect()
    )
    rows = page_articles(spark, data_dir).collect()
    assert len(rows) == len(html_by_id)
    for row in rows:
        assert row.text == "\n".join(
            article_blocks(html_by_id[row.page_id])
        ) and row.n_chars == len(row.text)
