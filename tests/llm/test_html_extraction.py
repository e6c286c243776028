"""Tests for diff-based template removal on synthetic sites without semantic markup, and for per-page markup rules."""

from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rankcast.llm.html_extraction import extract_main_text
from rankcast.llm.html_lines import FURNITURE, lcs_positions, extract_page_lines
from tests.llm.texts import random_text
from tests.support import assert_same_rows, collect_as_dict, table


def run_extraction(spark, rows, **options):
    return extract_main_text(
        table(spark, "page_id long, url string, html string", rows).repartition(3),
        **options,
    )


def make_simple_page(section, *paragraphs):
    lines = [
        "Welcome",
        f"All about {section}",
        *paragraphs[:1],
        "Tell a friend",
        *paragraphs[1:],
        "Imprint",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 5), max_size=14)
)
def test_lcs_positions_returns_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    positions = lcs_positions(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[position] in right_iter for position in positions)


@pytest.mark.parametrize("use_markup", [True, False])
def test_removes_template_per_site_section(spark, many_tasks, use_markup):
    rows, expected = [], {}
    for page_id in range(90):
        host = "big.example" if page_id % 5 else "small.example"
        section = ("news", "sport", "shop")[page_id % 3]
        paragraphs = random_text(page_id, 20), random_text(-page_id - 1, 30)
        rows.append(
            (
                page_id,
                f"https://{host}/{section}/{page_id}#top",
                make_simple_page(section + host, *paragraphs),
            )
        )
        expected[page_id] = "\n\n".join(paragraphs)
    actual = run_extraction(spark, rows, use_markup=use_markup).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert {(row.n_lines, row.n_shared_lines) for row in actual} == {(6, 4)}


def test_adjacent_duplicate_page_and_shared_article_sentence_are_not_treated_as_template(
    spark,
):
    story = random_text("story", 40)
    other_story = random_text("other", 40)
    rows = [
        (1, "http://a.example/1", make_simple_page("x", story)),
        (2, "http://a.example/1?print", make_simple_page("x", story)),
        (3, "http://a.example/2", make_simple_page("x", other_story)),
        (
            4,
            "http://b.example/1",
            f"<p>Hello<article><p>{story}<p>Common words.</article>",
        ),
        (
            5,
            "http://B.example/2",
            f"<p>Hello<article><p>{other_story}<p>Common words.</article>",
        ),
    ]
    texts = collect_as_dict(run_extraction(spark, rows), "page_id", "text")
    assert texts == {
        1: story,
        2: story,
        3: other_story,
        4: f"{story}\n\nCommon words.",
        5: f"{other_story}\n\nCommon words.",
    }


def test_removes_template_from_many_duplicates_but_not_from_single_copy_on_another_host(
    spark, many_tasks
):
    story = random_text("story", 40)
    other_story = random_text("other", 40)
    rows = [
        (page_id, f"http://a.example/1?session={page_id}", make_simple_page("x", story))
        for page_id in range(6000)
    ]
    rows += [
        (-1, "http://a.example/2", make_simple_page("x", other_story)),
        (-2, "http://b.example/1", make_simple_page("x", story)),
    ]
    full_text = f"Welcome\n\nAll about x\n\n{story}\n\nTell a friend\n\nImprint"
    expected = [
        *((page_id, story) for page_id in range(6000)),
        (-1, other_story),
        (-2, full_text),
    ]
    assert_same_rows(
        run_extraction(spark, rows).select("page_id", "text").collect(), expected
    )


def test_handles_edge_case_rows_and_very_long_page(spark):
    long_page_lines = [random_text(seed, 8) for seed in range(20_000)]
    rows = [
        (1, None, "<p>a"),
        (2, "no host", "<p>a<p>b"),
        (3, "http://a/", None),
        (None, "http://b/", ""),
    ]
    rows += [(4, "http://c/", "<p>twice")] * 2 + [
        (5, "http://d/", "<div>".join(long_page_lines))
    ]
    expected = ["a", "a\n\nb", "", "", "twice", "twice", "\n\n".join(long_page_lines)]
    actual = run_extraction(spark, rows).select("page_id", "url", "text").collect()
    assert_same_rows(
        actual,
        [(page_id, url, text) for (page_id, url, _), text in zip(rows, expected)],
    )


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p>a &amp; b&#233; &lt;p&gt;\n\t c<br>d<p><b>in</b>line",
            ["a & bé <p> c d", "inline"],
        ),
        (
            '<title>t</title><style>p{}</style><script>x="</p>"</script><!-- c --><![odd[ x ]]><p>text',
            ["text"],
        ),
        (
            "<header>h</header><nav>n</nav><aside>s</aside>text<form>f</form><footer>f</footer>",
            ["text"],
        ),
        (
            '<div id="cookie-bar">c</div><p class="ad">x<p>text <span class="ad">buy</span>on',
            ["text on"],
        ),
        (
            '<article><header>title</header>text<div class="comments"><article>me</article></div>',
            ["title", "text"],
        ),
        (
            '<body class="sidebar"><div class="has-sidebar read">text</div><p hidden>h<p><a>link</a>',
            ["text"],
        ),
        ("<form><main><ul><li>one<li>two</ul></main></form></div><b>", ["one", "two"]),
    ],
)
def test_markup_rules(html, expected):
    assert [
        text for text, zone in extract_page_lines(html) if zone != FURNITURE
    ] == expected
