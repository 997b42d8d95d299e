"""Tests for winnowing, banded alignment and license matching. The altered notices are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from ledgerflow.llm.license_templates import TEMPLATES
from ledgerflow.llm.licenses import (
    GUARANTEED_MATCH_BYTES,
    LicenseIndex,
    banded_local_align,
    scan_licenses,
    winnow,
)
from ledgerflow.llm.queries import license_findings, read
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

INDEX = LicenseIndex(TEMPLATES)
NOTICES = {
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Released under the MIT License": "MIT",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
}


def scan(text):
    (matches,) = INDEX.scan(pa.array([text]), 0.8).to_pylist()
    return [(m["license"], m["coverage"], text[m["start"] : m["end"]]) for m in matches]


def test_shared_substring_has_shared_fingerprint_at_any_offset():
    data = random.Random(1).randbytes(140_000)
    fingerprints = {value for _, hashes in winnow(data) for value in hashes.tolist()}
    assert len(fingerprints) < len(data) / 4
    for offset in [*range(65_500, 65_560), 0, len(data) - GUARANTEED_MATCH_BYTES]:
        ((_, substring_hashes),) = winnow(
            data[offset : offset + GUARANTEED_MATCH_BYTES]
        )
        assert set(substring_hashes.tolist()) <= fingerprints


def test_wide_band_matches_full_smith_waterman_score():
    rng = random.Random(2)
    for _ in range(100):
        a, b = rng.choices("xyz", k=12), rng.choices("xyz", k=15)
        scores = [[0] * 16 for _ in range(13)]
        for i in range(12):
            for j in range(15):
                diagonal_score = scores[i][j] + (2 if a[i] == b[j] else -1)
                scores[i + 1][j + 1] = max(
                    0, diagonal_score, scores[i][j + 1] - 1, scores[i + 1][j] - 1
                )
        score, pairs = banded_local_align(a, b, range(-12, 16))
        assert score == max(map(max, scores)) and all(a[i] == b[j] for i, j in pairs)


def test_detects_every_template_with_exact_span():
    for license_id, license_text in TEMPLATES:
        license_text = re.sub("[{}]", "", license_text).rstrip("./")
        assert scan(
            f"İ😀 {generate_text(30, 1)} «{license_text}» {generate_text(30, 2)}"
        ) == [(license_id, 1.0, license_text)]


def test_edited_license_has_partial_coverage():
    words = TEMPLATES[0][1].upper().split()
    words[20:23], words[50:50] = [], ["some", "words", "put", "in"]
    ((license_id, coverage, span),) = scan("/* " + "\n * ".join(words) + " */")
    assert license_id == "MIT" and 0.9 < coverage < 1
    assert span.startswith("PERMISSION") and span.endswith("SOFTWARE")
    assert scan(" ".join(words[:30])) == []


def test_ignores_near_misses_and_detects_repeated_notices():
    assert scan("Released under the XYZ License. All rights were never reserved.") == []
    assert scan("Licensed under the GNU General Public License, version 9") == []
    assert len(scan("All rights reserved. " * 50)) == 50


def test_sample_findings_match_verbatim_notices(spark, sample_dir):
    findings_df = license_findings(spark, sample_dir).join(
        read(spark, sample_dir, "documents"), "doc_id"
    )
    rows = collect_tuples(findings_df["text", "licenses"])
    assert sum(bool(licenses) for _, licenses in rows) > 20
    for text, licenses in rows:
        assert licenses == sorted(
            license_id for notice, license_id in NOTICES.items() if notice in text
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_text(300_000, 1) + " All rights reserved"
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, (None, long_text), (None, long_text)])
    )
    matches_df = scan_licenses(docs).selectExpr("doc_id", "inline(license_matches)")
    expected_match = (
        None,
        NOTICES["All rights reserved"],
        1.0,
        len(long_text) - 19,
        len(long_text),
    )
    assert_same_rows(matches_df, [expected_match, expected_match])
    assert scan_licenses(documents(spark, [])).collect() == []


def test_template_below_guaranteed_match_length_raises():
    with pytest.raises(ValueError, match="too short"):
        LicenseIndex([("MIT", "MIT")])
