"""Test main text extraction on synthetic HTML pages."""

import random
import re
from html import unescape

import pytest

from shiplens.llm.html_extraction import (
    find_max_subarray,
    extract_main_text,
    fit_weights,
)
from shiplens.llm.jobs import html_extraction, read_table

FIRST_PARAGRAPH = "The river rose in the night and by morning it had covered all of the lower meadows."
SECOND_PARAGRAPH = (
    "Farmers moved their sheep uphill and waited there for the water to fall again."
)
ARTICLE_TEXT = f"Flood\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "Sport")
)
COMMENT_HTML = "<p>" + "I have a great many opinions about this. " * 30 + "</p>"

PAGES = {
    f"""<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul>{MENU_HTML}</ul></nav>
    <div id="cookieNotice">{COMMENT_HTML}</div><main><article><header><h1>Flood</h1></header>
    <p>{FIRST_PARAGRAPH}<div class="ad-slot"><ul>{MENU_HTML * 9}</ul></div><p>{SECOND_PARAGRAPH}</p>
    <form><label>Mail</label><input></form></article>
    <section class=comments><article>{COMMENT_HTML}</article></section></main>
    <aside>{COMMENT_HTML}</aside><footer>Small print""": ARTICLE_TEXT,
    f"""<div><ul>{MENU_HTML}</ul></div><div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>
    <div><ul>{MENU_HTML}</ul></div><div>Small print</div>""": ARTICLE_TEXT,
    f"""<form><div>Welcome</div><div class="post-body"><H1>Flood</H1>{FIRST_PARAGRAPH}<div>{SECOND_PARAGRAPH}</div>
    <p hidden>Unseen</div></span></div><div>Goodbye</div></form>""": ARTICLE_TEXT,
    """<title>Not this</title><script>if (a < b) s = "<p>nor this</p>"</script><article>
    <p title="a > b">Fish &amp;amp; ch<b>ip</b>s&nbsp;\n &#8364;3 <!-- <p>no</p> --> 1 < 2<br>
    end<style>p {}</style></article>""": "Fish &amp; chips €3 1 < 2 end",
    "<article>" + "<div><p>word</p>" * 30_000: "\n\n".join(["word"] * 30_000),
    f"<td>{FIRST_PARAGRAPH}<br> <br/>{SECOND_PARAGRAPH}": f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}",
    "just text": "just text",
    '<nav>only a menu</nav><p> </p><a <<< "': "",
    "": "",
    None: "",
}


def create_pages_df(spark, htmls):
    return spark.createDataFrame(
        [(html, "old") for html in htmls], "html string, text string"
    )


@pytest.mark.parametrize("teacher", ["nothing", "themselves", "sample"])
def test_extracts_main_text_from_varied_layouts(spark, sample, teacher):
    pages_df = create_pages_df(spark, [*PAGES, "just text"])
    training_dfs = {
        "nothing": pages_df.limit(0),
        "themselves": pages_df,
        "sample": read_table(spark, sample, "pages"),
    }
    weights = fit_weights(training_dfs[teacher])

    rows = extract_main_text(pages_df, weights).collect()

    assert {row.html: row.text for row in rows} == PAGES and len(rows) == len(PAGES) + 1
    assert all((weight < 0) == is_tag for (is_tag, _, _), weight in weights.items())
    assert (
        rows[1].html[rows[1].start : rows[1].stop]
        == f"Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}"
    )
    assert extract_main_text(pages_df.limit(0), weights).isEmpty()


def test_labelled_spans_change_extracted_text(spark):
    html = f"<table><td>{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}</td></table><div><ul>{MENU_HTML * 2}</ul></div><p>{FIRST_PARAGRAPH}</p>"
    pages_df = create_pages_df(spark, [html] * 50).selectExpr(
        "*", f"{html.rindex('<p>')} a", f"{len(html)} b"
    )
    baseline_weights = fit_weights(pages_df)
    supervised_weights = fit_weights(pages_df, span_columns=["a", "b"])
    assert (
        extract_main_text(pages_df, baseline_weights).first().text
        == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )
    assert (
        extract_main_text(pages_df, supervised_weights).first().text == FIRST_PARAGRAPH
    )


def test_max_subarray_matches_brute_force():
    rng = random.Random(6)
    for size in range(60):
        scores = [rng.randint(-4, 3) for _ in range(size)]
        max_sum = max(
            sum(scores[start:stop])
            for stop in range(size + 1)
            for start in range(stop + 1)
        )
        assert sum(scores[find_max_subarray(scores)]) == max_sum
    assert find_max_subarray([2, -5, 2]) == slice(0, 1)


def test_extracts_exact_article_text_from_sample_pages(spark, sample):
    extracted_df = html_extraction(spark, sample)
    for row in (
        read_table(spark, sample, "pages")
        .join(extracted_df, "page_id", "left")
        .collect()
    ):
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = [
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        ]
        assert row.text == "\n\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )
