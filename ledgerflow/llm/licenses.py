"""Detect licence texts and notices in documents.

Templates and documents are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003),
which guarantees a shared fingerprint for every shared passage of at least `GUARANTEED_MATCH_BYTES`
bytes. An inverted index of template fingerprints selects candidate regions. A word-level
Smith-Waterman alignment, banded around the diagonals of those hits, then gives the coverage and
span of each match. No shuffle is needed.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from ledgerflow.llm import ragged
from ledgerflow.llm.license_templates import TEMPLATES
from ledgerflow.llm.tasks import apply_text_udf
from ledgerflow.llm.words import Words, folded

_GRAM_BYTES = 10
_WINNOW_WINDOW = 8
GUARANTEED_MATCH_BYTES = _GRAM_BYTES + _WINNOW_WINDOW - 1
# Limits the size of the broadcast index; the entire SPDX licence list fits within it.
MAX_TEMPLATE_CHARACTERS = 2**23

_CHUNK_BYTES = 2**16
_MIN_FINGERPRINT_FRACTION = 0.3
_NARROWEST_BAND, _WIDEST_BAND = 2, 24
_MATCH, _MISMATCH, _GAP = 2, -1, -1
# Two of the odd multipliers used by XXH64.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B185EBCA87), np.uint64(0xC2B2AE3D27D4EB4F)

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


def winnow(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per chunk, the positions and hashes of k-grams with the minimum hash in a window."""
    for offset in range(0, len(data) - GUARANTEED_MATCH_BYTES + 1, _CHUNK_BYTES):
        chunk = data[offset : offset + _CHUNK_BYTES + GUARANTEED_MATCH_BYTES - 1]
        uint64_view = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=(1,))
        prefixes = uint64_view[: 8 - _GRAM_BYTES]
        suffixes = uint64_view[_GRAM_BYTES - 8 :]
        hashes = prefixes * _HASH_MULTIPLIERS[0] + suffixes * _HASH_MULTIPLIERS[1]
        num_windows = len(hashes) - _WINNOW_WINDOW + 1
        minima = np.minimum.reduce(
            [hashes[shift : shift + num_windows] for shift in range(_WINNOW_WINDOW)]
        )
        selected = np.zeros(len(hashes), bool)
        for shift in range(_WINNOW_WINDOW):
            selected[shift : shift + num_windows] |= (
                hashes[shift : shift + num_windows] == minima
            )
        yield offset + np.flatnonzero(selected), hashes[selected]


def banded_local_align(
    template: Sequence[bytes],
    text: Sequence[bytes],
    diagonals: range,
    text_start: int = 0,
) -> tuple[int, list[tuple[int, int]]]:
    """Return the score and matched positions of the best local alignment within a band.

    Template word ``i`` can only align with text word ``i + d`` for ``d`` in ``diagonals``, and text
    words before ``text_start`` are skipped. Each cell stores a score and a linked list of matches.
    """
    best_cell = empty_cell = (0, None)
    prev_row = [empty_cell] * (len(diagonals) + 1)
    for i, word in enumerate(template):
        row = [empty_cell] * len(prev_row)
        for k, j in enumerate(
            range(i + diagonals.start, min(i + diagonals.stop, len(text)))
        ):
            if j < text_start:
                continue
            score, pairs = prev_row[k]
            if word == text[j]:
                score, pairs = score + _MATCH, (pairs, i, j)
            else:
                score += _MISMATCH
            for other_score, other_pairs in (prev_row[k + 1], row[k - 1]):
                if other_score + _GAP > score:
                    score, pairs = other_score + _GAP, other_pairs
            if score > 0:
                row[k] = (score, pairs)
            if score > best_cell[0]:
                best_cell = row[k]
        prev_row = row
    (score, pairs), matched = best_cell, []
    while pairs:
        pairs, i, j = pairs
        matched.append((i, j))
    return score, matched[::-1]


@dataclass(frozen=True)
class _Match:
    score: int
    coverage: float
    license: str
    words: range


@dataclass(frozen=True)
class _Template:
    license: str
    words: list[bytes]
    required: set[int]
    needed_hits: int

    def matches(
        self, text: list[bytes], diagonals: np.ndarray, min_coverage: float
    ) -> Iterator[_Match]:
        """Yield matches, aligning wherever enough of the sorted hit diagonals fall in one band."""
        band_width = min(max(len(self.words) // 5, _NARROWEST_BAND), _WIDEST_BAND)
        start = text_start = 0
        while start < len(diagonals):
            stop = np.searchsorted(diagonals, diagonals[start] + band_width, "right")
            if stop - start >= self.needed_hits:
                band = range(
                    diagonals[start] - band_width, diagonals[stop - 1] + band_width + 1
                )
                score, pairs = banded_local_align(self.words, text, band, text_start)
                coverage = len(pairs) / len(self.words)
                if (
                    pairs
                    and coverage >= min_coverage
                    and self.required <= dict(pairs).keys()
                ):
                    text_start = pairs[-1][1] + 1
                    yield _Match(
                        score, coverage, self.license, range(pairs[0][1], text_start)
                    )
                    start = stop
                    continue
            start = np.searchsorted(diagonals, diagonals[start], "right")


class LicenseIndex:
    """Inverted index from fingerprints to the templates and word positions where they occur."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                f"Give templates of 1 to {MAX_TEMPLATE_CHARACTERS} characters in all."
            )
        self._templates, postings = [], []
        for template_id, (name, text) in enumerate(templates):
            parts = Words.of(folded(pa.array(re.split("[{}]", text))))
            if len(parts.data) < GUARANTEED_MATCH_BYTES:
                raise ValueError(
                    f"A template of {name} is too short to be found reliably."
                )
            positions, hashes = map(np.concatenate, zip(*winnow(parts.data)))
            required_indices = set(
                np.flatnonzero(ragged.parent_indices(parts.counts) % 2).tolist()
            )
            min_hits = math.ceil(_MIN_FINGERPRINT_FRACTION * len(hashes))
            self._templates.append(
                _Template(name, parts.data.split(), required_indices, min_hits)
            )
            postings.append(
                (
                    hashes,
                    np.full(len(hashes), template_id),
                    _word_index_at(parts, positions),
                )
            )
        hashes, template_ids, word_indices = map(np.concatenate, zip(*postings))
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._owners = template_ids[order]
        self._places = word_indices[order]
        self._needed_hits = np.array(
            [template.needed_hits for template in self._templates]
        )

    def scan(self, texts: pa.Array, min_coverage: float) -> pa.ListArray:
        """Return the licence matches for each text, ordered by position."""
        normalised = folded(texts)
        words = Words.of(normalised)
        results = [[] for _ in texts]
        for text_id, candidates in self._candidates(words).items():
            text_words = words.of_text(text_id)
            vocabulary, matches = set(text_words), []
            for template, diagonals in candidates:
                if all(template.words[i] in vocabulary for i in template.required):
                    matches += template.matches(text_words, diagonals, min_coverage)
            if matches:
                results[text_id] = _resolve_overlapping_matches(
                    matches, normalised[text_id].as_py()
                )
        return pa.array(results, _MATCHES_TYPE)

    def _candidates(
        self, words: Words
    ) -> dict[int, list[tuple[_Template, np.ndarray]]]:
        """Map text indices to the templates with enough hits and their sorted hit diagonals."""
        hits = [(np.empty(0, np.int64),) * 2]
        for positions, hashes in winnow(words.data):
            hit_indices, posting_indices = ragged.find_matching_indices(
                self._hashes, hashes
            )
            hits.append(
                (_word_index_at(words, positions[hit_indices]), posting_indices)
            )
        word_indices, posting_indices = map(np.concatenate, zip(*hits))
        text_ids = np.searchsorted(words.first, word_indices, "right") - 1
        diagonals = word_indices - words.first[text_ids] - self._places[posting_indices]
        pair_keys = text_ids * len(self._templates) + self._owners[posting_indices]
        diagonals = diagonals[np.lexsort([diagonals, pair_keys])]
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        (text_ids, template_ids), offsets = np.divmod(
            pair_keys, len(self._templates)
        ), ragged.lengths_to_offsets(counts)

        candidates = {}
        for i in np.flatnonzero(counts >= self._needed_hits[template_ids]):
            candidate = (
                self._templates[template_ids[i]],
                diagonals[offsets[i] : offsets[i + 1]],
            )
            candidates.setdefault(int(text_ids[i]), []).append(candidate)
        return candidates


def _word_index_at(words: Words, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.starts, positions, "right") - 1


def _resolve_overlapping_matches(
    matches: list[_Match], normalised_text: str
) -> list[dict]:
    """Drop matches that mostly overlap better ones, and convert word spans to character offsets."""
    in_word = np.frombuffer(
        f" {normalised_text} ".encode("utf-32-le"), np.uint32
    ) != ord(" ")
    spans = np.flatnonzero(np.diff(in_word)).reshape(-1, 2)
    covered, selected = np.zeros(len(spans), bool), []
    for match in sorted(
        matches, key=lambda m: (-m.score, -m.coverage, m.license, m.words[0])
    ):
        if covered[match.words].mean() < 0.5:
            covered[match.words] = True
            selected.append(
                {
                    "license": match.license,
                    "coverage": match.coverage,
                    "start": spans[match.words[0], 0],
                    "end": spans[match.words[-1], 1],
                }
            )
    return sorted(selected, key=lambda match: match["start"])


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.8,
    text: str = "text",
) -> DataFrame:
    """Add or replace ``license_matches``, a list of all licence passages in each full text.

    Each match has a ``license``, a ``coverage`` (the fraction of template words aligned, ignoring
    case and punctuation) and zero-based character offsets ``start`` and ``end`` (exclusive). Among
    overlapping matches the best is kept, with ties broken by licence name. The list is empty for
    null or empty text. Matches depend only on the text, so duplicate rows get the same result.
    Empty input returns no rows.

    Args:
        templates: Pairs of licence name and template text; all words in braces must match.
    """
    spark = docs.sparkSession
    index = spark.sparkContext.broadcast(LicenseIndex(templates))
    result_type = from_arrow_type(_MATCHES_TYPE).simpleString()
    matches = apply_text_udf(
        spark, lambda texts: index.value.scan(texts, min_coverage), text, result_type
    )
    return docs.withColumn("license_matches", matches)
