"""Tests for license retrieval against exact shingle containment, using deliberately modified notices."""

import random
import re

import pyarrow as pa
import pytest

from ledgerscore.llm import jobs, licenses
from ledgerscore.llm.license_templates import TEMPLATES
from ledgerscore.llm.licenses import TemplateIndex, scan_licenses, choose_lsh_params
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_prose,
)


def shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


@pytest.mark.parametrize("chars_per_pass", [licenses.TEMPLATE_CHARS_PER_PASS, 2_500])
def test_each_template_matches_only_its_own_license(spark, monkeypatch, chars_per_pass):
    monkeypatch.setattr(licenses, "TEMPLATE_CHARS_PER_PASS", chars_per_pass)
    prefix = f"İé😀 {generate_prose(1)}\n"
    rows, expected = [(None, None)], [(None, [], [])]
    for doc_id, (license, template) in enumerate(TEMPLATES):
        rows.append((doc_id, f"{prefix}{template.upper()}\n{generate_prose(2)}"))
        expected.append(
            (
                doc_id,
                [license],
                [(license, len(prefix), len(prefix) + len(template.rstrip(".")), 1.0)],
            )
        )
    results = scan_licenses(documents(spark, rows * 2)).collect()
    actual = [
        (row.doc_id, row.licenses, list(map(tuple, row.matches))) for row in results
    ]
    assert sorted(actual, key=str) == sorted(expected * 2, key=str)


def test_retrieval_matches_exact_containment():
    rng = random.Random(0)
    for license, template in TEMPLATES[::-3]:
        texts = []
        for seed in range(30):
            words = template.split()
            for _ in range(rng.randrange(2 + len(words) // 9)):
                words[rng.randrange(len(words))] = "changed"
            texts.append(
                f"{generate_prose(seed, seed)} {' '.join(words)} {generate_prose(seed, 5)}"
            )
        for text, matches in zip(
            texts, TemplateIndex([(license, template)], 0.8).passages(pa.array(texts))
        ):
            containment = len(shingles(text) & shingles(template)) / len(
                shingles(template)
            )
            assert [match["containment"] for match in matches] == [containment] * (
                containment >= 0.8
            )


@pytest.mark.parametrize("chars_per_pass", [licenses.TEMPLATE_CHARS_PER_PASS, 2_500])
def test_finds_every_occurrence_of_repeated_notice(spark, monkeypatch, chars_per_pass):
    monkeypatch.setattr(licenses, "TEMPLATE_CHARS_PER_PASS", chars_per_pass)
    bsd2 = "BSD-2-Clause"
    bsd3 = "BSD-3-Clause"
    reserved = "All-Rights-Reserved"
    templates = dict(TEMPLATES)
    rows = []
    expected = {}
    for separator in (" ", f" {generate_prose(1, 40)} "):
        for license_ids in (
            [bsd3, bsd2],
            [bsd2, bsd3, bsd2, bsd2],
            ["MIT", reserved, "MIT"],
            [reserved] * 3_000,
        ):
            text, matches = "", []
            for license in license_ids:
                matches.append(
                    (
                        license,
                        len(text),
                        len(text) + len(templates[license].rstrip(".")),
                        1.0,
                    )
                )
                text += templates[license] + separator
            expected[len(rows)] = matches
            rows.append((len(rows), text))
    results = scan_licenses(documents(spark, rows)).collect()
    assert {row.doc_id: len(row.matches) for row in results} == {
        doc_id: len(doc_matches) for doc_id, doc_matches in expected.items()
    }
    assert all(list(map(tuple, row.matches)) == expected[row.doc_id] for row in results)
    assert all(
        row.licenses == sorted({match[0] for match in expected[row.doc_id]})
        for row in results
    )


def test_modified_copies_adjacent_to_exact_copy_match_separately():
    # The edits to the license text are synthetic.
    mit_text = dict(TEMPLATES)["MIT"]
    text = f"{mit_text.replace('hereby', 'now')} {mit_text} {mit_text.replace('subject', 'bound')}"
    [matches] = TemplateIndex([("MIT", mit_text)], 0.8).passages(pa.array([text]))
    matches.sort(key=lambda match: match["start"])
    assert [match["containment"] == 1 for match in matches] == [False, True, False]


def test_scattered_fragments_do_not_match():
    text = f"Licensed under the Apache License {generate_prose(1)} Apache License, Version 2.0"
    assert TemplateIndex(TEMPLATES, 0.8).passages(
        pa.array([text, "All rights", "reserved."])
    ) == [[], [], []]


def test_lsh_params_are_derived_from_similarity_lower_bound():
    assert choose_lsh_params(3, 0.8) == (2, 1)
    assert choose_lsh_params(20, 0.8) == (16, 21) and (1 - (12 / 20) ** 2) ** 21 < 1e-4
    with pytest.raises(ValueError, match="3 words"):
        TemplateIndex([("X", "too short")], 0.8)


def test_handles_edge_case_documents_and_empty_input(spark):
    dual_license_text = f"Released under the MIT License. {generate_prose(1, 30_000)} All rights reserved"
    actual_df = scan_licenses(
        documents(
            spark,
            [*EDGE_CASE_ROWS, (None, dual_license_text), (None, dual_license_text)],
        )
    )
    assert "Exchange" not in get_physical_plan(actual_df)
    expected = [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS] + [
        (None, ["All-Rights-Reserved", "MIT"])
    ] * 2
    assert_same_rows(actual_df.select("doc_id", "licenses"), expected)
    text_order_df = actual_df.filter("size(matches) > 0").select("matches.license")
    assert_same_rows(text_order_df, [(["MIT", "All-Rights-Reserved"],)] * 2)
    assert_same_rows(scan_licenses(documents(spark, [(1, None)])), [(1, [], [])])
    assert_same_rows(
        scan_licenses(documents(spark, [(1, "All rights reserved")]), templates=[]),
        [(1, [], [])],
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_job_finds_notices_in_sample_corpus(spark, sample_data, sample_rows):
    notices = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "MIT": "Released under the MIT License",
    }
    shingles_by_license = {
        license: shingles(notice) for license, notice in notices.items()
    }
    shingles_by_doc = {doc_id: shingles(text) for doc_id, text in sample_rows}
    expected = [
        (
            doc_id,
            [
                license
                for license, notice_shingles in shingles_by_license.items()
                if len(notice_shingles & doc_shingles) >= 0.8 * len(notice_shingles)
            ],
        )
        for doc_id, doc_shingles in shingles_by_doc.items()
    ]
    assert_same_rows(
        jobs.document_licenses(spark, sample_data).select("doc_id", "licenses"),
        expected,
    )
