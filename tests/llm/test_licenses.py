import re
import textwrap
from itertools import pairwise
from random import Random

import pytest

from feescope.llm.license_templates import CATEGORIES, TEMPLATES, Template
from feescope.llm.licenses import scan_licenses
from tests.llm import corpus


def run_license_scan(spark, texts, *args):
    return (
        scan_licenses(corpus.documents(spark, texts), *args).orderBy("doc_id").collect()
    )


def wording(spdx_id: str) -> str:
    return " ".join(
        max((t.text for t in TEMPLATES if t.license == spdx_id), key=len).split()
    )


def bigrams(text: str) -> set:
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def test_every_template_matches_its_own_license(spark):
    rows = run_license_scan(
        spark, [" ".join(template.text.split()) for template in TEMPLATES]
    )
    assert [(row.license, row.category, row.dice) for row in rows] == [
        (*t[:2], 1) for t in TEMPLATES
    ]


def test_detects_licenses_at_any_position(either_size, spark):
    prefix = corpus.prose(1, 60_000)
    suffix = corpus.prose(2, 50)
    comment = textwrap.indent(textwrap.fill(wording("GPL-3.0")), "# ")
    cases = {
        f"{prefix}\nRELEASED UNDER THE MIT LICENCE!!\n{suffix}": ["MIT"],
        f"{suffix}. Licensed under the Apache License, Version 2.0. {suffix}": [
            "Apache-2.0"
        ],
        f"# Copyright 2020 Nobody\n#\n{comment}\n#\n{suffix}": ["GPL-3.0"],
        f"Copyright (c) 2020 Nobody\n{textwrap.fill(wording('BSD-3-Clause'))}": [
            "BSD-3-Clause"
        ],
        "Licensed under CC BY-NC 4.0 https://example.org/terms": ["CC-BY-NC-4.0"],
        "// SPDX-License-Identifier: MPL-2.0\ncode": ["MPL-2.0"],
        f"The pilot was licensed under the old rules, and all seats were reserved. {suffix}": [],
    }
    assert [row.licenses for row in run_license_scan(spark, cases)] == list(
        cases.values()
    )


def buried(text: str, gap: str = "\n") -> str:
    return gap.join(
        [textwrap.fill(corpus.prose(1, 300)), text, textwrap.fill(corpus.prose(2, 300))]
    )


def test_detects_licenses_spanning_lines_paragraphs_or_sentences_in_long_documents(
    spark,
):
    paragraphs = re.split(r" (?=[12]\. |This software is)", wording("BSD-2-Clause"))
    cases = {
        buried(textwrap.fill(wording("MIT"), 78)): "MIT",
        buried(wording("MIT"), gap=". "): "MIT",
        buried("\n\n".join(map(textwrap.fill, paragraphs))): "BSD-2-Clause",
        buried(wording("BSD-3-Clause").replace(" ", "\n")): "BSD-3-Clause",
        buried("Licensed under the\nMIT License"): "MIT",
    }
    assert [(row.licenses, row.dice) for row in run_license_scan(spark, cases)] == [
        ([x], 1) for x in cases.values()
    ]


def test_detects_every_template_when_line_wrapped_and_embedded_in_text(spark):
    texts = [buried(textwrap.fill(" ".join(t.text.split()), 30)) for t in TEMPLATES]
    assert [(row.licenses, row.dice) for row in run_license_scan(spark, texts)] == [
        ([t[0]], 1) for t in TEMPLATES
    ]


def test_detects_adjacent_licenses_and_nested_notices(spark):
    pairs = [
        ("BSD-2-Clause", "BSD-3-Clause"),
        ("BSD-3-Clause", "BSD-2-Clause"),
        ("GPL-2.0", "GPL-3.0"),
    ]
    texts = [
        "\n".join(textwrap.fill(wording(spdx_id)) for spdx_id in pair) for pair in pairs
    ]
    texts.append(
        wording("MIT").replace("conditions:", "conditions:\nAll rights reserved.\n")
    )
    pairs.append(("MIT", "LicenseRef-All-Rights-Reserved"))
    assert [
        row.licenses for row in run_license_scan(spark, map(buried, texts))
    ] == list(map(sorted, pairs))


def test_duplicate_lines_do_not_split_a_passage(spark):
    # The license text is synthetic.
    halves = corpus.prose(3, 15), corpus.prose(4, 15)
    template = Template("Own", "permissive", " ".join(halves))
    texts = [buried(("\nfiller" * 500 + "\n").join(halves)), "\n".join(halves * 500)]
    assert [row.dice for row in run_license_scan(spark, texts, [template])] == [
        2 * 28 / (29 + 31),
        1,
    ]


def test_most_restrictive_license_determines_category(spark):
    [row] = run_license_scan(
        spark, ["Released under the MIT License.\n© 2020 Nobody. All rights reserved."]
    )
    assert (row.category, row.licenses) == (
        "proprietary",
        ["LicenseRef-All-Rights-Reserved", "MIT"],
    )


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruned_search_matches_brute_force(spark, min_dice):
    rng = Random(5)
    candidates = [(template, bigrams(template.text)) for template in TEMPLATES]

    def corrupt_template(template: Template) -> str:
        """Return the template as one sentence with random word deletions, insertions and substitutions."""
        words = re.findall(r"[^\W_]+", template.text)
        return " ".join(
            rng.choices([word, "", f"{word} zz", "zz"], [25, 1, 1, 1])[0]
            for word in words
        )

    def find_best_match(text: str) -> tuple:
        text_bigrams = bigrams(text)
        negated_dice, _, spdx_id = min(
            (
                -2 * len(text_bigrams & other) / (len(text_bigrams) + len(other)),
                -CATEGORIES.index(t.category),
                t.license,
            )
            for t, other in candidates
        )
        return (spdx_id, -negated_dice) if -negated_dice >= min_dice else (None, None)

    texts = [corrupt_template(template) for template in TEMPLATES]
    rows = run_license_scan(spark, texts, TEMPLATES, min_dice)
    assert [(row.license, row.dice) for row in rows] == list(
        map(find_best_match, texts)
    )


def test_handles_edge_case_texts_and_duplicates_and_preserves_other_columns(spark):
    rows = [(1, text, None) for text in corpus.EDGE_CASE_TEXTS] + [
        (None, "All rights reserved", None)
    ] * 2
    result_df = scan_licenses(
        corpus.with_clashing_columns(corpus.documents_from_rows(spark, rows))
    )
    assert sorted(len(row.licenses) for row in result_df.collect()) == [0] * len(
        corpus.EDGE_CASE_TEXTS
    ) + [1, 1]
    corpus.assert_other_columns_kept(result_df, "license")


def test_handles_empty_input_and_empty_template_list(spark):
    assert run_license_scan(spark, []) == []
    assert run_license_scan(spark, ["All rights reserved"], [])[0].licenses == []
