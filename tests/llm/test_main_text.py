import random

import pytest

from tablepulse.llm.main_text import (
    TokenWeights,
    find_max_score_region,
    extract_main_text,
    fit_weights_from_labels,
    fit_weights_from_landmarks,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import random_words, table

BODY = " ".join(random_words(random.Random(1), 60))
BOILERPLATE_TEXT = " ".join(random_words(random.Random(2), 150))
LINKS = "<ul>" + '<li><a href="/x">More news</a></li>' * 8 + "</ul>"

PAGES = [
    (
        f'<title>T</title><script>var t="</p>";</script><nav>{LINKS}</nav>'
        f'<!-- <p>old --><div class="ad">{BOILERPLATE_TEXT}</div>'
        f"<article><h1>Title</h1><p><b>{BODY}<br><p>End.</article><footer>{BOILERPLATE_TEXT}</footer>",
        f"Title {BODY} End.",
    ),
    (
        f'<body class="has-sidebar"><div id="cookie-notice"><p>{BOILERPLATE_TEXT}</div><main><p>{BODY}</p><aside>{LINKS}</aside>'
        f'<p class="promo">Buy<p>Last.</p><form><input value="a>b">Send</form><div class="comments">'
        f"<article><p>{BOILERPLATE_TEXT}</article></div></main>",
        f"{BODY} Last.",
    ),
    (
        f'<div>{LINKS}</div><div><h2>Title</h2><p>{BODY}</p><p>See <a href="/y">this</a> too.</p></div>'
        f"<div>{LINKS}</div><div>Copyright 2024</div>",
        f"Title {BODY} See this too.",
    ),
    (
        '<ARTICLE><p title="a>b">un<i>believ</i>able &amp;lt; caf&eacute;&nbsp;\n &#x1F600; 1 < 2</p>'
        "<table><tr><td>a<td>b</table><span hidden>secret</span></ARTICLE>",
        "unbelievable &lt; café 😀 1 < 2 a b",
    ),
    (
        f"<form><nav>{LINKS}<article><h1>One</h1><p>{BODY}</article><footer>End",
        f"One {BODY}",
    ),
    ("just text", "just text"),
    (f"<nav>{BOILERPLATE_TEXT}</nav>", ""),
    ("<p>cut off <a href='", "cut off"),
]


def test_max_score_region_matches_brute_force():
    rng = random.Random(4)
    for _ in range(300):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(15))]
        max_score = max(
            sum(scores[start:end])
            for end in range(len(scores) + 1)
            for start in range(end + 1)
        )
        assert sum(scores[find_max_score_region(scores)]) == max_score


@pytest.mark.parametrize(("page", "expected"), PAGES, ids=range(len(PAGES)))
def test_default_weights_extract_main_text(page, expected):
    assert TokenWeights().main_text(page) == expected


@pytest.mark.parametrize(
    "junk", ["<a ", "<!--", "<script>", "<div>", "</x>", '<a b="', "&#1", "1"]
)
def test_repeated_malformed_html_is_parsed_in_linear_time(junk):
    assert (
        TokenWeights()
        .main_text("<p>Some text here</p>&#" + junk * 50_000)
        .startswith("Some text here")
    )


def test_extraction_with_landmark_weights_handles_edge_case_rows(spark):
    cases = [
        *PAGES,
        (None, ""),
        ("", ""),
        (f"<article>{'<p>word</p>' * 50_000}", " ".join(["word"] * 50_000)),
    ]
    rows = [(page_id, None, page) for page_id, (page, _) in enumerate(cases)] + [
        (None, "u", "twice")
    ] * 2
    pages_df = table(spark, rows, "page_id long, url string, html string")
    weights = fit_weights_from_landmarks(pages_df)
    assert (
        weights.chances["words", "article", "p"]
        > 0.99
        > 0.01
        > weights.chances["words", "furniture", "div"]
    )
    assert [
        row[2] for row in collect_sorted_rows(extract_main_text(pages_df, weights))
    ] == [text for _, text in cases] + ["twice"] * 2


def test_weights_fitted_from_labels_handle_pages_without_semantic_markup(spark):
    def make_example(seed):
        rng = random.Random(seed)
        main_text = " ".join(f"s{word}" for word in random_words(rng, 40))
        return (
            f"<p>{' '.join(random_words(rng, 90))}</p><div>{LINKS}</div><table><tr><td>{main_text}</td></tr></table>",
            main_text,
        )

    weights = fit_weights_from_labels(
        table(
            spark,
            [*map(make_example, range(20)), ("<p>x", None)],
            "html string, main_text string",
        )
    )
    for held_out_page, expected in map(make_example, range(20, 30)):
        assert (
            TokenWeights().main_text(held_out_page)
            != expected
            == weights.main_text(held_out_page)
        )


def test_empty_input_returns_no_rows(spark):
    pages_df = table(spark, [], "page_id long, url string, html string")
    assert (
        extract_main_text(pages_df, fit_weights_from_landmarks(pages_df)).collect()
        == []
    )
