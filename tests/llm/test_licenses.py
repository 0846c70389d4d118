"""Tests for license scanning. The text surrounding the notices is synthetic."""

import random
import re
from itertools import product

import pytest

from tests.llm.samples import (
    create_test_df,
    make_edge_case_documents,
    prose,
    uses_python_workers,
)
from wardflow.llm import licenses, queries
from wardflow.llm.corpus import read_table
from wardflow.llm.licenses import LicenseScanner
from wardflow.llm.notices import COMMON_NOTICES, LicenseTemplate
from wardflow.operators import skew


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def containment(template, text):
    return len(shingles(template.text) & shingles(text)) / len(shingles(template.text))


def scan(spark, texts, scanner=LicenseScanner()):
    result_df = scanner.scan(
        create_test_df(spark, [(n, text, None, None) for n, text in enumerate(texts)])
    )
    assert not uses_python_workers(result_df)
    return sorted(result_df.collect())


@pytest.mark.parametrize("rows_per_band", [1, 2, 3])
def test_uses_minimum_bands_for_target_miss_probability(rows_per_band):
    bands = LicenseScanner(rows_per_band=rows_per_band).bands
    band_miss_prob = 1 - (licenses.RUN_LENGTH / licenses.WINDOW) ** rows_per_band
    assert band_miss_prob**bands <= 1e-4 < band_miss_prob ** (bands - 1)


def test_detects_every_notice_at_every_alignment(spark):
    cases = list(product(COMMON_NOTICES, range(5), (0, 9)))
    texts = [
        f"{prose(1, start)}\n{notice.text} {prose(2, n_after)}"
        for notice, start, n_after in cases
    ]
    for (notice, start, _), row in zip(cases, scan(spark, texts), strict=True):
        end = start + len(re.findall(r"[^\W_]+", notice.text)) - 1
        assert row.licenses == [notice.license]
        assert (start, end, notice.license, 1.0) in row.matches


def test_reports_exact_containment_for_edited_notices(spark):
    template = LicenseTemplate("Made-Up", prose("template", 80, "south"))
    rng, texts = random.Random(0), []
    for n in range(150):
        words = template.text.split()
        for _ in range(n % 10):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["edit"] * rng.randint(0, 1)
        texts.append(f"{prose(n, n * 3)} {' '.join(words)} {prose(-n, 50)}")
    exact_scores = [containment(template, text) for text in texts]
    expected = [[score] if score >= 0.8 else [] for score in exact_scores]
    actual = scan(
        spark,
        texts,
        LicenseScanner([template, LicenseTemplate("Too-Short", "two words")]),
    )
    assert [[match.containment for match in row.matches] for row in actual] == expected
    assert [] in expected


def test_selects_best_match_among_similar_notices(spark):
    gpl2, gpl3 = (
        max((n.text for n in COMMON_NOTICES if n.license == license_id), key=len)
        for license_id in ("GPL-2.0", "GPL-3.0")
    )
    actual = scan(
        spark, [gpl2, f"{gpl2} {prose(1, 300)} {gpl3}", "all rights are reserved"]
    )
    assert [row.licenses for row in actual] == [["GPL-2.0"], ["GPL-2.0", "GPL-3.0"], []]


def test_scans_edge_case_rows_with_broadcast_disabled(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(skew, "MAX_BROADCAST_HASHES", 0)
    trailing_notice = (
        1,
        f"{prose('long', 30_000)} Released under the MIT License.",
        None,
        None,
    )
    repeated_notice = (None, "ALL RIGHTS\nRESERVED! " * 500, None, None)
    rows = [
        *make_edge_case_documents(),
        trailing_notice,
        trailing_notice,
        repeated_notice,
    ]
    actual = LicenseScanner().scan(create_test_df(spark, rows)).collect()
    assert len(actual) == len({row[:2] for row in rows})
    assert {row.doc_id: row.matches for row in actual if row.licenses} == {
        1: [(30_002, 30_004, "MIT", 1.0)],
        None: [(0, 2, "LicenseRef-All-Rights-Reserved", 1.0)],
    }


def test_handles_no_documents_or_no_templates(spark):
    assert scan(spark, []) == []
    assert scan(spark, ["the MIT License"], LicenseScanner([])) == [(0, [], [])]


def test_query_matches_brute_force(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").collect()
    expected = {
        doc.doc_id: sorted(
            {n.license for n in COMMON_NOTICES if containment(n, doc.text) >= 0.8}
        )
        for doc in docs
    }
    result_df = queries.document_licenses(spark, small_dir).select("doc_id", "licenses")
    assert dict(result_df.collect()) == expected
    assert any(expected.values())
