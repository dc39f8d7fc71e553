"""Test main text extraction on synthetic pages, and the minimum cut against brute force."""

import html
import re
from itertools import combinations, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanpanel.llm.html_extraction import BlockModel, extract_main_text, fit_block_model
from spanpanel.llm.html_layout import FEATURE_NAMES
from spanpanel.llm.min_cut import min_cut_labels
from spanpanel.llm.queries import main_texts
from spanpanel.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    collect_checked_rows,
    random_sentence,
    add_clashing_columns,
)
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import load

ONE, TWO, THREE, ASIDE = (random_sentence(Random(seed), 45) for seed in range(4))
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))
STORY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
TEXT = f"Title\n\n{ONE}\n\n{TWO}"
HTML_FRAGMENTS = "< > </ <! <![ -- / = & &# ' p h1 li td a svg div hidden x 9".split()
PAGES = {
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{STORY}</article>"
        f"<aside><article><p>{ASIDE}</article></aside></main><footer><p>{ASIDE}</p></footer>",
        TEXT,
    ),
    "named divisions and longer comments": (
        f'<div class="cookieNotice">{ASIDE}</div><div id="post">{STORY}</div>'
        f'<div id="comments"><div class="content"><p>{ASIDE * 9}</p><p>{ASIDE}</p></div></div>',
        TEXT,
    ),
    "no names at all": (
        f"<div><ul>{LINKS}</ul></div><div>We use cookies.</div><div><div>{STORY}</div>"
        f"<div><h3>More</h3><ul>{LINKS}</ul></div></div><div><p>Made by nobody in 2020.</p></div>",
        TEXT,
    ),
    "a layout table": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<tr><td>Imprint and contact</table>",
        TEXT,
    ),
    "a wrapper with a misleading name": (
        f'<form><div class="has-sidebar"><div>{STORY}</div>'
        f'<div class="sidebar">{ASIDE}</div></form>',
        TEXT,
    ),
    "interruptions inside the article": (
        f'<article><header><h1>Title</h1><p>By nobody</p></header><p>{ONE}<div class="ad">{ASIDE}'
        f'</div><p hidden>{ASIDE}<p>{TWO}<script>x = "</p>no"</script>'
        "<form>Sign up.</form></article>",
        TEXT,
    ),
    "references, white space and inline markup": (
        "<article><h2> A &amp;\n B </h2><p><b>x</b>y<br>z&#33; &lt;p&gt;<!-- no --><p>A "
        '<a href="/">link</a> in a sentence.<ul><li>one<li>two</ul></article>',
        "A & B\n\nxy z! <p>\n\nA link in a sentence.\n\none\n\ntwo",
    ),
    "sections without names": (
        f"<div><h1>Title</h1><div><p>{ONE}</p></div><div><p>{TWO}</p></div></div>"
        "<div>Imprint</div>",
        TEXT,
    ),
    "a title apart from its text": (
        f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1></div><div><p>{ONE}</p><p>{TWO}</p></div>",
        TEXT,
    ),
    "longer comments without names": (
        f"<div><div>{STORY}</div><div><h3>Replies</h3>{f'<div><p>{ASIDE}</div>' * 6}</div></div>",
        TEXT,
    ),
    "topics among the article's names": (
        f'<article class="post category-social tag-search">{STORY}</article>'
        f'<div class="category-menu">{ASIDE * 3}</div>',
        TEXT,
    ),
    "settings among the article's names": (
        f'<main><article class="comments-open"><h1>Title</h1><p>{ONE}</p></article>'
        f'<article class="comment-body"><p>{ASIDE * 2}</p></article></main>',
        f"Title\n\n{ONE}",
    ),
    "a layout flag on a page without a top heading": (
        f'<div class="page has-sidebar"><article><h2>Title</h2><p>{ONE}</p></article>'
        f'<div class="sidebar no-print">{ASIDE}</div></div>',
        f"Title\n\n{ONE}",
    ),
    "a wrapper around an article of one paragraph": (
        f'<div class="sidebar-wrap"><article><h1>Title</h1><p>{ONE}</p></article>'
        f"<aside>{ASIDE}</aside></div>",
        f"Title\n\n{ONE}",
    ),
    "a form around the whole page": (
        f'<form><nav>{LINKS}</nav><div id="content"><h2>Title</h2><p>{ONE}<p>{TWO}</div></form>',
        TEXT,
    ),
    "a long form inside the content": (
        f"<main>{STORY}<form><p>{ASIDE * 3}<p>{ASIDE}</form></main>",
        TEXT,
    ),
    "plain text": (ONE, ONE),
    "only boilerplate": (f"<nav>{LINKS}</nav><footer>{ASIDE}</footer>", ""),
}


@pytest.fixture(scope="module", params=["prior", "fitted"])
def model(request, spark, sample):
    is_fitted = request.param == "fitted"
    return (
        fit_block_model(read_table(spark, sample, "pages"))
        if is_fitted
        else BlockModel()
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_from_layout(model, name):
    page, expected = PAGES[name]
    assert model.main_text(page) == expected


def test_smoothing_keeps_low_scoring_block_between_content_blocks():
    page = (
        f'<div><p>{ONE}<p>See <a href="/">the whole report</a><p>{TWO}<p>{THREE}</div>'
    )
    assert "report" in BlockModel().main_text(page)
    assert "report" not in BlockModel(smoothness=0).main_text(page)


def test_min_cut_matches_brute_force():
    rng = Random(1)
    for _ in range(300):
        gains = [rng.randint(-6, 6) for _ in range(7)]
        edges = rng.sample([*combinations(range(7), 2)], 9)
        edge_weights = {edge: rng.randint(0, 5) for edge in edges}

        def score(labels):
            cut_cost = sum(
                weight
                for (u, v), weight in edge_weights.items()
                if labels[u] != labels[v]
            )
            return sum(
                gain for gain, label in zip(gains, labels) if label
            ) - cut_cost, -sum(labels)

        assert min_cut_labels(gains, edge_weights) == list(
            max(product([False, True], repeat=7), key=score)
        )


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    for separator in ("", " "):
        text = BlockModel().main_text(separator.join(fragments))
        assert text == text.strip()


def test_handles_edge_cases(spark):
    paragraphs = [f"Paragraph {number} ends." for number in range(10_000)]
    cases = [
        (None, ""),
        ("", ""),
        (STORY, TEXT),
        (STORY, TEXT),
        ("<div>" * 5000 + ONE, ONE),
        (
            f"<nav>{LINKS}</nav><div><p>{'<p>'.join(paragraphs)}</div><nav>{LINKS}",
            "\n\n".join(paragraphs),
        ),
    ]
    pages_df = documents(spark, [(None, page) for page, _ in cases]).toDF(
        "page_id", "html"
    )
    pages_df = add_clashing_columns(pages_df.coalesce(2), "text")
    rows = collect_checked_rows(extract_main_text(pages_df, fit_block_model(pages_df)))
    assert [(row["html"], row["text"]) for row in rows] == cases
    assert fit_block_model(pages_df.limit(0)) == BlockModel()
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_fit_learns_weights_from_semantic_tags(spark):
    page = '<article><a href="/">A linked list {}</a></article><footer>A plain sentence.</footer>'
    pages_df = documents(spark, [(n, page.format(n)) for n in range(20)]).toDF(
        "page_id", "html"
    )
    weights = fit_block_model(pages_df).weights
    deltas = {
        name: new - old
        for name, new, old in zip(FEATURE_NAMES, weights, BlockModel.weights)
    }
    assert deltas["link_share"] > 0.5 and deltas["ends_sentence"] < 0


def test_extracts_main_text_from_sample_pages(spark, sample):
    expected = []
    for page in load(sample, "pages").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(main_texts(spark, sample)) == expected
