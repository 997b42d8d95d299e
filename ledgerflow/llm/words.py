"""Tokenise batches of texts into words, word shingles and character n-grams as NumPy arrays."""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from ledgerflow.llm import ragged

_SPACE = ord(" ")
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
# 2**32 divided by the golden ratio, the usual multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer and per-text offsets. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_string_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def folded(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace all but letters, marks and digits with spaces.

    Character positions are preserved.
    """
    data, offsets = to_utf8_buffers(
        pc.utf8_lower(
            pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION_PATTERN, " ")
        )
    )
    return _to_string_array(data.tobytes().translate(_PUNCTUATION_TO_SPACE), offsets)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenised on ASCII whitespace.

    Attributes:
        data: All words in UTF-8, each followed by one space.
        starts: Byte offset of each word in ``data``, followed by the end offset of the last word.
        first: Index of each text's first word, followed by the total word count.
    """

    data: bytes
    starts: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise texts into words. The input must not contain nulls."""
        data, offsets = to_utf8_buffers(texts)
        delimited = (
            np.insert(data, offsets[1:], _SPACE)
            .tobytes()
            .translate(_WHITESPACE_TO_SPACE)
        )
        data = np.frombuffer(delimited, np.uint8)
        keep_mask = data != _SPACE
        ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
        keep_mask[ends] = True
        joined = data[keep_mask]
        starts = np.concatenate([[0], np.flatnonzero(joined == _SPACE) + 1])
        first_word_indices = np.searchsorted(ends, offsets + np.arange(len(offsets)))
        return cls(joined.tobytes(), starts, first_word_indices)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def as_arrow(self) -> pa.Array:
        """Return all words as an Arrow array, each including its trailing space."""
        return _to_string_array(self.data, self.starts)

    def of_text(self, text_index: int) -> list[bytes]:
        """Return the words of the text at the given index."""
        return self.data[
            self.starts[self.first[text_index]] : self.starts[
                self.first[text_index + 1]
            ]
        ].split()

    def shingle_hashes(
        self, width: int, seed: int = 0, whole_if_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the XXH64 hash of each space-joined ``width``-word shingle, and counts per text.

        Args:
            whole_if_short: Treat a text with at least one but fewer than ``width`` words as a
                single shingle.
        """
        counts = np.maximum(self.counts - width + 1, whole_if_short & (self.counts > 0))
        begin = ragged.concat_ranges(self.first[:-1], counts)
        end = np.minimum(begin + width, np.repeat(self.first[1:], counts))
        spans = map(
            slice, memoryview(self.starts[begin]), memoryview(self.starts[end] - 1)
        )
        hashes = map(xxh64_intdigest, map(self.data.__getitem__, spans), repeat(seed))
        return np.fromiter(hashes, np.uint64, len(begin)), counts


@dataclass(frozen=True)
class NgramBags:
    """Hashed character n-gram counts per text, factored into two sparse matrices.

    Texts map to words and words map to n-grams, so each distinct word is hashed only once. Words
    are padded with a space on each side, which counts as a character.

    Attributes:
        words: Vocabulary index of each word in each text.
        text_offsets: Start offset of each text in ``words``.
        buckets: Hashed n-grams of each distinct word.
        word_offsets: Start offset of each distinct word in ``buckets``.
    """

    words: np.ndarray
    text_offsets: np.ndarray
    buckets: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lengths: range, bucket_bits: int) -> "NgramBags":
        """Hash the n-grams of the given lengths, ignoring case and punctuation."""
        words = Words.of(folded(texts))
        encoded = words.as_arrow().dictionary_encode()
        vocabulary_text = (
            " " + to_utf8_buffers(encoded.dictionary)[0].tobytes().decode()
        )
        code_points = np.frombuffer(
            (vocabulary_text + " " * lengths[-1]).encode("utf-32-le"), np.uint32
        )
        size = len(vocabulary_text) - 1

        buckets = np.empty((size, len(lengths)), np.int32)
        is_valid = np.empty((size, len(lengths)), bool)
        hashes = np.zeros(size, np.uint32)
        within_word = np.ones(size, bool)
        for length in range(1, lengths.stop):
            last_chars = code_points[length - 1 : length - 1 + size]
            hashes = (hashes ^ (hashes >> 15) ^ last_chars) * _HASH_MULTIPLIER
            if length in lengths:
                buckets[:, length - lengths.start] = hashes >> (32 - bucket_bits)
                is_valid[:, length - lengths.start] = within_word
            if length > 1:
                within_word &= last_chars != _SPACE
        word_starts = np.flatnonzero(code_points[: size + 1] == _SPACE)
        ngrams_per_word = ragged.segment_sums(
            is_valid.ravel(), word_starts * len(lengths)
        )
        return cls(
            encoded.indices.to_numpy(),
            words.first,
            buckets[is_valid],
            ragged.lengths_to_offsets(ngrams_per_word),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of n-grams in each text."""
        return ragged.segment_sums(
            np.diff(self.word_offsets).take(self.words), self.text_offsets
        )

    def sum_per_text(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum per-bucket scalars or vectors over the n-grams of each text."""
        word_sums = ragged.segment_sums(
            bucket_values.take(self.buckets, 0), self.word_offsets, np.float32
        )
        return ragged.segment_sums(
            word_sums.take(self.words, 0), self.text_offsets, np.float64
        )

    def sum_per_bucket(self, text_values: np.ndarray, num_buckets: int) -> np.ndarray:
        """Sum per-text values over the occurrences of each bucket."""
        token_values = np.repeat(text_values, np.diff(self.text_offsets))
        word_sums = np.bincount(self.words, token_values, len(self.word_offsets) - 1)
        return np.bincount(
            self.buckets, np.repeat(word_sums, np.diff(self.word_offsets)), num_buckets
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
