"""Tests for licence detection on synthetic documents."""

import random
import re

import pytest

from cohortlab.llm import queries
from cohortlab.llm.licence_templates import TEMPLATES, LicenceTemplate
from cohortlab.llm.licences import scan_licences
from tests.checks import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def test_matches_every_template_at_correct_offset(spark):
    texts = [
        f"{generate_text(n)}\n// {template.text.upper()}."
        for n, template in enumerate(TEMPLATES)
    ]
    for row in scan_licences(make_documents(spark, enumerate(texts))).collect():
        assert (row.doc_id, TEMPLATES[row.doc_id].label, row.doc_id, 1.0) in row.matches


def test_fuzzy_match_requires_key_phrases_and_aligned_words(spark):
    template = LicenceTemplate(
        "own", "you may copy this zebra quartz fjord but not sell it", ("not sell",)
    )
    cases = {
        "well you can copy this zebra quartz fjord but not sell it": [1],
        "you may copy this horse quartz fjord but not sell it": [0],
        "copy this zebra quartz fjord but not sell it": [-2],
        "you may copy this zebra quartz fjord but also sell it": [],
        "you may copy this zebra and quartz and fjord but not sell it": [],
        "zebra quartz x x not sell": [],
    }
    common_texts = ["you may copy this but not sell it"] * 5
    result = scan_licences(
        make_documents(spark, enumerate([*cases, *common_texts])), [template]
    )
    actual = [row.matches for row in result.orderBy("doc_id").collect()]
    assert [[match.start for match in matches] for matches in actual] == [
        *cases.values(),
        *[[]] * 5,
    ]
    assert all(0.6 <= match.score < 1 for matches in actual for match in matches)


def test_handles_edge_case_long_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, "MIT_License " * 30_000),
        (8, "mit licenses, émit license"),
    ]
    rows += [(None, "mit mit-license")] * 2
    result = scan_licences(
        with_conflicting_columns(
            make_documents(spark, rows), "words votes matches n_words"
        )
    )
    actual = [
        (row.n_words, len(row.matches)) for row in result.orderBy("doc_id").collect()
    ]
    without_matches = [(num_words, 0) for num_words in (0, 0, 0, 1, 2, 7)]
    assert actual == [(3, 1), (3, 1), *without_matches, (60_000, 30_000), (4, 0)]


@pytest.mark.parametrize(
    "template",
    [LicenceTemplate("a", "one"), LicenceTemplate("a", "one two", ("three",))],
)
def test_rejects_invalid_templates(spark, template):
    with pytest.raises(ValueError, match="two words|key phrase"):
        scan_licences(make_documents(spark, []), [template])


def test_job_preserves_and_extends_base_labels(spark, corpus_dir):
    result = queries.licence_scan(spark, corpus_dir)
    assert_agrees_with_sql(result, "licence_names", corpus_dir)
    rows = result.collect()
    assert all(
        {*row.base_labels.split(",")} - {""} <= {*row.labels.split(",")} for row in rows
    )
    assert all((row.score > 0) == bool(row.labels) for row in rows)
    assert any(row.labels == "cc-by-nc" for row in rows)


def test_labels_spdx_tags_headers_and_combined_terms(spark):
    header = "under the terms of the GNU {}General Public License as published by\n# the Free "
    header += (
        "Software Foundation; {} of the License, or (at your option) any later version."
    )
    cases = {
        "// SPDX-License-Identifier: MIT": {"mit"},
        "# SPDX-License-Identifier: Apache-2.0": {"apache-2.0"},
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": {"gpl-2.0"},
        "SPDX-License-Identifier: BSD-3-Clause": {"bsd"},
        "CC BY-NC-ND 4.0": {"cc-by-nc", "cc-by-nc-nd"},
        "CC BY-NC-SA 4.0": {"cc-by-nc", "cc-by-nc-sa"},
        header.format("", "either version 2"): {"gpl", "gpl-2.0"},
        header.format("", "version 3"): {"gpl", "gpl-3.0"},
        header.format("Lesser ", "either version 2.1"): {"gpl", "lgpl", "lgpl-2.1"},
        "SPDX-License-Identifier: NONE": set(),
        "Creative Commons Attribution-ShareAli\N{KELVIN SIGN}e": set(),
    }
    actual = collect_sorted(
        scan_licences(make_documents(spark, enumerate(cases))),
        "doc_id",
        "matches.label",
    )
    assert [set(labels) for _, labels in actual] == list(cases.values())


def test_non_ascii_letters_are_case_sensitive(spark):
    docs = make_documents(spark, enumerate(["LICENCE Équitable", "licence équitable"]))
    result = scan_licences(docs, [LicenceTemplate("own", "Licence Équitable")])
    assert collect_sorted(result, "doc_id", "matches.label") == [(0, ["own"]), (1, [])]


def test_indexed_search_matches_brute_force(spark):
    def tokenize(text: str) -> list[str]:
        return re.findall("[0-9a-z]+", text.lower())

    rng = random.Random(0)
    template_tokens = [tokenize(template.text) for template in TEMPLATES]
    samples = (rng.choices(template_tokens, k=12) for _ in range(40))
    texts = [
        [w for tokens in sample for w in tokens if rng.random() < 0.93]
        for sample in samples
    ]
    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    for doc_id, _, matches in collect_sorted(scan_licences(docs, min_score=1.0)):
        assert [(match.start, match.template) for match in matches] == [
            (start, template_id)
            for start in range(len(texts[doc_id]))
            for template_id, tokens in enumerate(template_tokens)
            if texts[doc_id][start : start + len(tokens)] == tokens
        ]
