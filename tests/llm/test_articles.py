"""All pages here are made up for the tests."""

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feescope.__main__ import main
from feescope.llm import jobs
from feescope.llm.articles import ContentModel, extract_main_text, fit_content_model
from feescope.llm.dom import LABEL_ATTRIBUTE, TEXT, parse_page
from feescope.llm.hints import infer_hint
from feescope.llm.page_features import node_features
from feescope.llm.tree_field import Trees
from feescope.workspace import create_small_dataframe
from tests.llm import corpus
from tests.support import column, read_stored_rows

ON = f' {LABEL_ATTRIBUTE}="true"'
OFF = f' {LABEL_ATTRIBUTE}="false"'


def labelled_page(
    seed: int, n_paragraphs: int = 0, n_comments: int = 0
) -> tuple[str, str]:
    """Generate a labelled page with a random layout and return its HTML and expected main text."""
    rng = Random(seed)

    def make_sentence(max_words: int = 60) -> str:
        return corpus.prose(rng.getrandbits(32), rng.randint(1, max_words)) + "."

    def make_element(tag: str, css_class: str, inner_html: str, label: str = "") -> str:
        tag = rng.choice([tag, "div"])
        return f'<{tag} class="{css_class}"{label}>{inner_html}</{tag}>'

    headline, *paragraphs = [
        make_sentence(8),
        *(make_sentence() for _ in range(n_paragraphs or rng.randint(1, 12))),
    ]
    body = "".join(
        f"<p>{p}"
        + make_element("aside", "ad", make_sentence(), OFF) * (rng.random() < 0.1)
        for p in paragraphs
    )
    comments = (
        f"<div><b>someone</b><p>{make_sentence()}</p></div>"
        for _ in range(n_comments or rng.randrange(20))
    )
    article = make_element("article", "post", f"<h1>{headline}</h1>{body}", ON)
    sidebar = make_element(
        "aside", "sidebar", f"<h3>{make_sentence(3)}</h3><p>{make_sentence(200)}</p>"
    )
    sections = "".join(
        rng.sample(
            [article + make_element("section", "comments", "".join(comments)), sidebar],
            2,
        )
    )
    menu = make_element(
        "nav",
        "menu",
        "".join(f'<li><a href="/">{make_sentence(2)}</a>' for _ in range(5)),
    )
    html = f"<title>{headline}</title>{menu}{sections}{make_element('footer', 'footer', make_sentence())}"
    return html, " ".join([headline, *paragraphs])


def pages(spark, htmls):
    return create_small_dataframe(
        spark, list(enumerate(htmls)), "page_id long, html string"
    ).coalesce(3)


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(
        pages(spark, [None, *(labelled_page(seed)[0] for seed in range(150))]), 120
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = [-1, 0, 0, 1, 1, 4, 2, 0]
    node_scores, edge_scores = rng.normal(size=(2, 9)) * 2
    node_marginals, edge_marginals = Trees([[-1], parents]).marginals(
        node_scores, edge_scores
    )
    labellings = np.array(list(product([0, 1], repeat=8)))
    edge_indicators = labellings * labellings[:, parents] * (np.array(parents) >= 0)
    weights = np.exp(labellings @ node_scores[1:] + edge_indicators @ edge_scores[1:])
    np.testing.assert_allclose(node_marginals[1:], weights @ labellings / weights.sum())
    np.testing.assert_allclose(
        edge_marginals[1:], weights @ edge_indicators / weights.sum()
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&copy;\n\t x<b>y</b>z<br>w", ["a&b <i> é© xyz w"]),
        (
            '<script>t="</p>"</script><style>p{}</style><!-- no -->one<p>two<p>three',
            ["one", "two", "three"],
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>e</p>f", list("abcdef")),
        (
            'a<span hidden>x<span>y</span>z</span>b<p style="display: none">x<p>c',
            ["ab", "c"],
        ),
        (
            "<h1>a</h2><select><option>x</select><svg><title>x</title></svg>1 < 2",
            ["a", "1 < 2"],
        ),
        (
            '<p>a<span class="ad">b<span>c</span>d</span>e<span class="comment">f</span>',
            ["a", "bcd", "ef"],
        ),
    ],
)
def test_parse_page_extracts_visible_text_blocks(html, blocks):
    assert [node.text for node in parse_page(html).nodes if node.tag == TEXT] == blocks


@pytest.mark.parametrize(
    ("tag", "attributes", "hint"),
    [
        ("aside", {}, "sidebar"),
        ("div", {"class": "c7 usercomments"}, "comment"),
        ("div", {"id": "topWerbung"}, "advert"),
        ("div", {"data-ad-slot": "3"}, "advert"),
        ("div", {"class": "commentary shadow"}, ""),
        ("article", {"class": "tag-social category-reviews has-sidebar"}, "content"),
    ],
)
def test_infers_hint_from_tag_and_attributes(tag, attributes, hint):
    assert infer_hint(tag, attributes) == hint


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<|>|</|<!|<![|<?|--|]]>|&#|&#x|9|p|h1|li|a|svg|x-|=|'| |hidden".split("|")
        )
    )
)
def test_node_features_handle_malformed_html(fragments):
    page = parse_page("".join(fragments))
    assert len(node_features(page)) == len(page.nodes)


def test_extracts_exact_text_from_held_out_pages_of_varying_size(spark, model):
    cases = [labelled_page(seed) for seed in range(1000, 1100)]
    cases += [
        labelled_page(1, n_paragraphs=5000),
        labelled_page(2, n_paragraphs=1, n_comments=500),
    ]
    unlabelled_df = pages(
        spark, [html.replace(ON, "").replace(OFF, "") for html, _ in cases]
    )
    reloaded_model = ContentModel.from_table(model.to_table(spark))
    assert column(
        extract_main_text(unlabelled_df, reloaded_model), "text", "page_id"
    ) == [text for _, text in cases]


def test_handles_edge_case_pages_and_duplicates_and_preserves_other_columns(
    spark, model
):
    article = "<article><h1>Title</h1><p>Short 😀 text.</article>"
    htmls = [None, "", "<a " * 200_000, "<div>" * 20_000, article, article]
    htmls += [f"<nav>&#{'9' * 5000};</nav>{article}", "<"]
    result_df = extract_main_text(
        corpus.with_clashing_columns(pages(spark, htmls)), model
    )
    actual = sorted(result_df.select("page_id", "text", "n_chars").collect())
    assert [row[1:] for row in actual] == [("", 0)] * 4 + [
        ("Title Short 😀 text.", 19)
    ] * 3 + [("<", 1)]
    corpus.assert_other_columns_kept(result_df)


def test_cli_trains_on_labelled_pages_and_extracts_unlabelled_pages(spark, tmp_path):
    htmls, texts = zip(*map(labelled_page, range(60)), strict=True)
    pages(spark, htmls[1:]).write.parquet(f"{tmp_path}/labelled_pages.parquet")
    pages(spark, [htmls[0].replace(ON, "").replace(OFF, "")]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    main(
        ["extract_articles", "--data", str(tmp_path), "--output", str(tmp_path)], [jobs]
    )
    assert [
        row["text"]
        for row in read_stored_rows(tmp_path / "results", "extract_articles")
    ] == [texts[0]]


def test_extraction_accepts_empty_input_but_training_requires_labelled_pages(
    spark, model
):
    assert extract_main_text(pages(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="labelled page"):
        fit_content_model(pages(spark, [None]))
