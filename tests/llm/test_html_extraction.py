import html
import itertools
import re

import numpy as np
import pytest

from taxaforge.llm.corpus import read_corpus_table
from taxaforge.llm.crf import ChainCrf, LabelledChains
from taxaforge.llm.html_blocks import parse_leaf_blocks
from taxaforge.llm.html_extraction import extract_main_text, train_extractor
from taxaforge.llm.page_layouts import generate_pages
from tests.llm.texts import (
    create_pages_df,
    random_text,
    table,
    collect_sorted_tuples,
    sort_rows,
)
from tests.tables import MEDIUM_DATA_DIR

ONE, TWO, OTHER = (f"{random_text(40, seed)}." for seed in range(3))
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/a?x=1&y=>">About us</a></ul>'
ARTICLE_HTML = f"<h1>A title</h1><p>{ONE}<p>Short.</p><ul><li>an item</ul><p>{TWO}</p>"
# Synthetic layouts that do not appear in the model's training data.
LAYOUTS = [
    f"<header><h1>Site</h1>{MENU_HTML}</header><main>{ARTICLE_HTML}<div class='share'>Pass it on</div></main>",
    f"<div id=wrap class=has-sidebar><div id=sideBar><p>{OTHER}</div><div class=post>{ARTICLE_HTML}</div>",
    f"<article>{ARTICLE_HTML}<footer>Tags</footer></article><div class=comment-list><p>{OTHER}</p></div>",
    f"<body class='menu-open'><div role=alert>{OTHER}</div><article>{ARTICLE_HTML}<p hidden>{OTHER}",
    f"<form><nav>{MENU_HTML}</nav><main>{ARTICLE_HTML}</main></form><div>{OTHER}</div>",
    f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>&copy; Somebody</div>",
    f"<div class=content-sidebar-wrap><article>{ARTICLE_HTML}</article><aside>{OTHER}</aside></div>",
    f"<div class=content><article>{ARTICLE_HTML}</article><div class=x7><p>{OTHER}</p></div></div>",
    f"<article>{ARTICLE_HTML}<section><article><p>{OTHER}</p></article></section></article>",
    f"<div class=a1>{MENU_HTML}</div><div class=b2>{ARTICLE_HTML}</div><div class=c3><p>{OTHER}</p></div>",
    f"<table><tr><td><p>{OTHER}</p>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>{OTHER}</table>",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(
        read_corpus_table(spark, MEDIUM_DATA_DIR, "pages").where("page_id % 2 = 0"), 50
    )


def test_extracts_exact_article_text_from_held_out_corpus_pages(spark, model):
    held_out_df = read_corpus_table(spark, MEDIUM_DATA_DIR, "pages").where(
        "page_id % 2 = 1"
    )
    expected = []
    for page_id, _, page_html in held_out_df.collect():
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<.*?>", " ", part)).split())
            for part in parts
        ]
        expected.append((page_id, "\n\n".join(filter(None, blocks))))
    assert collect_sorted_tuples(
        extract_main_text(held_out_df, model), "page_id", "text"
    ) == sort_rows(expected)


def test_handles_unseen_layouts_and_edge_cases(spark, model):
    article_text = f"A title\n\n{ONE}\n\nShort.\n\nan item\n\n{TWO}"
    cases = [
        *[(layout, article_text) for layout in LAYOUTS],
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav>", ""),
        (f"<article><p>{ONE}</p><p>cut <a href='x", f"{ONE}\n\ncut"),
        ("<article>" + f"<div><p>{ONE}" * 20_000, "\n\n".join([ONE] * 20_000)),
    ]
    rows = [(i % 7 or None, None, *case) for i, case in enumerate(cases + cases[:1])]
    result_df = extract_main_text(
        create_pages_df(spark, [row[:3] for row in rows]), model
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    assert collect_sorted_tuples(
        result_df, "page_id", "url", "text", "n_chars"
    ) == sort_rows(expected)


def test_accuracy_on_held_out_synthetic_pages(spark, model):
    labelled_pages = list(generate_pages(200, seed=1))
    rows = [
        (page_id, None, page_html)
        for page_id, (page_html, _) in enumerate(labelled_pages)
    ]
    actual = collect_sorted_tuples(
        extract_main_text(create_pages_df(spark, rows), model), "page_id", "text"
    )
    assert (
        np.mean([text == labelled_pages[page_id][1] for page_id, text in actual])
        >= 0.95
    )


def test_explicit_labels_override_markup(spark):
    page_html = f"<article><p>{ONE}</p></article><aside><p>{TWO}</p></aside>"
    schema = "page_id long, url string, html string, main_text string"
    labelled_df = table(
        spark, [(page_id, None, page_html, TWO) for page_id in range(9)], schema
    )
    assert (
        extract_main_text(labelled_df, train_extractor(labelled_df, n_layouts=0))
        .first()
        .text
        == TWO
    )


def test_empty_table(spark):
    assert extract_main_text(
        create_pages_df(spark, []), train_extractor(create_pages_df(spark, []))
    ).isEmpty()


def test_block_parser_decodes_entities_and_strips_markup():
    page_html = (
        "<title>t</title><script>a='</p>'</script><STYLE>p{}</STYLE><P title='a>b'>x &lt;b&gt;"
        "&amp;amp; &#233;\n\t<B>y</B>z<br>1 < 2<!-- <p>no --><svg/></p>"
        "tail<br> <br>&nbsp;end<!-- never closed"
    )
    assert [block.text for block in parse_leaf_blocks(page_html)] == [
        "x <b>&amp; é yz 1 < 2",
        "tail",
        "end",
    ]


def score(model, features, labels):
    emission_score = sum(
        model.weights[name] * label
        for active_features, label in zip(features, labels)
        for name in active_features
    )
    return emission_score + sum(
        model.transitions[a][b] for a, b in itertools.pairwise(labels)
    )


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_gradient_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    examples = [
        (
            [list(rng.choice(list("abc"), 2, replace=False)) for _ in range(n)],
            rng.integers(2, size=n),
        )
        for n in (1, 4, 7)
    ]

    def build_model(params):
        return ChainCrf(dict(zip("abc", params)), params[3:].reshape(2, 2))

    def score_all_labellings(params, features):
        labellings = itertools.product([0, 1], repeat=len(features))
        return [score(build_model(params), features, labels) for labels in labellings]

    def log_likelihood(params):
        return sum(
            score(build_model(params), features, labels)
            - np.logaddexp.reduce(score_all_labellings(params, features))
            for features, labels in examples
        )

    params = rng.normal(size=7)
    numerical_gradient = [
        (log_likelihood(params + h) - log_likelihood(params - h)) / 2e-6
        for h in 1e-6 * np.eye(7)
    ]
    assert LabelledChains(examples).gradient(params) == pytest.approx(
        numerical_gradient, abs=1e-6
    )
    for features, _ in examples:
        viterbi_score = score(
            build_model(params), features, build_model(params).decode(features)
        )
        assert viterbi_score == pytest.approx(
            max(score_all_labellings(params, features))
        )
