"""License scanning tests. All documents are synthetic, and some notices are deliberately altered."""

import random
import re

import numpy as np
import pytest

from starmart.llm import queries
from starmart.llm.license_scan import LicenseIndex, align, scan_licenses, winnow
from starmart.llm.license_templates import COMMON_LICENSES, Template
from tests.helpers import collect_as_dict, rows
from tests.llm.corpus import documents, make_edge_case_documents, generate_text


def render_license_text(template: Template) -> str:
    return re.sub("{{|}}", "", template.text).strip()


def scan_texts(spark, texts: list[str]) -> list[list]:
    matches_by_id = collect_as_dict(
        scan_licenses(documents(spark, texts)), "doc_id", "matches"
    )
    return [matches_by_id[doc_id] for doc_id in range(len(texts))]


def test_winnow_selects_a_fingerprint_in_every_window():
    positions = winnow(np.random.default_rng(1).integers(2**60, size=500), 4)
    assert max(np.diff([-1, *positions, 500])) <= 4 and len(positions) < 250


def test_wide_band_alignment_matches_full_alignment_score():
    rng = random.Random(1)
    for _ in range(200):
        template, words = (
            rng.choices(range(4), k=rng.randint(1, 14)) for _ in range(2)
        )
        scores = np.zeros((len(template) + 1, len(words) + 1), int)
        for row, column in np.ndindex(len(template), len(words)):
            diagonal_score = scores[row, column] + (
                2 if template[row] == words[column] else -1
            )
            gap_score = max(scores[row, column + 1], scores[row + 1, column]) - 1
            scores[row + 1, column + 1] = max(0, diagonal_score, gap_score)
        assert (
            align(template, [False] * 14, words, shift=0, band=14).score == scores.max()
        )


def test_detects_every_license_template_with_full_coverage(spark):
    prefix = "Ещё 😀 " + generate_text(random.Random(1), 30)
    suffix = generate_text(random.Random(2), 30)
    texts = [
        f"{prefix}\n{render_license_text(template)}\n{suffix}"
        for template in COMMON_LICENSES
    ]
    for template, text, (match,) in zip(
        COMMON_LICENSES, texts, scan_texts(spark, texts), strict=True
    ):
        assert (match.license, match.coverage) == (template.license, 1)
        assert text[match.start : match.end] == render_license_text(template).rstrip(
            "./"
        )


def test_detects_edited_and_repeated_notices_but_ignores_lookalikes(spark):
    words = render_license_text(COMMON_LICENSES[0]).upper().replace('"', "“").split()
    edited_notice = "\n# ".join([*words[:40], "SOME", "NEW", "WORDS", *words[55:]])
    texts = [
        edited_notice,
        "All rights reserved. " * 5 + "Licensed under CC BY-NC 4.0.",
        "Released under the Moonlight License. Licensed under the Apache License, Version 1.1.",
        "They reserved all rights, and the permission is hereby granted to nobody.",
    ]
    (partial_match,), repeated_matches, *lookalike_matches = scan_texts(spark, texts)
    assert partial_match.license == "MIT" and 0.88 < partial_match.coverage < 0.92
    assert (partial_match.start, partial_match.end) == (0, len(edited_notice) - 1)
    assert [match.start for match in repeated_matches] == [0, 21, 42, 63, 84, 105]
    assert repeated_matches[-1].license == "CC-BY-NC-4.0"
    assert lookalike_matches == [[], []]


def test_detects_expected_licenses_in_sample_data(spark, larger_sample_dir):
    license_by_phrase = {
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
    }
    texts = collect_as_dict(
        queries.read_table(spark, larger_sample_dir, "documents"), "doc_id", "text"
    )
    matches_by_id = collect_as_dict(
        queries.document_licenses(spark, larger_sample_dir), "doc_id", "matches"
    )
    for doc_id, text in texts.items():
        expected = {
            (license_id, 1)
            for phrase, license_id in license_by_phrase.items()
            if phrase in text
        }
        assert {
            (match.license, match.coverage) for match in matches_by_id[doc_id]
        } == expected


def test_returns_all_edge_case_rows_with_no_matches(odd_documents):
    actual = rows(scan_licenses(odd_documents), "license", "coverage", "matches")
    assert actual == [(None, None, [])] * len(make_edge_case_documents())


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="fewer than 3 words"):
        LicenseIndex([Template("X", "two words")])
