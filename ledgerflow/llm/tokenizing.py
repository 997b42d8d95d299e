"""Tokenize texts with the ``tokenizers`` library, caching the token ids of each distinct word."""

from array import array
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerflow.llm.words import Words, to_utf8_buffers

# Cache size limit per Python worker; fits about a million words with their token ids.
MAX_REMEMBERED_BYTES = 40 * 2**20
# Each `Encoder.encode` call scans the whole cache, so pass about this much text to amortise the scan.
BYTES_PER_CALL = 2 * 2**20

_KNOWN = pa.schema({"word": pa.string(), "ids": pa.binary()})
_CHUNK_BYTES = 2**20
# The tokenizer is fastest on strings of about this many words.
_WORDS_PER_STRING = 200
# Separator inserted between batched words so that the token ids can be split back out per word.
_DIVIDER = b"^"
_PROBE = (
    " Two  words,\tit's 12 34 .\n\nNew\r\nline ́e ΟΔΟΣ of the\vend\f- 中 文 ".encode()
)


class Encoder:
    """Encodes texts as token ids.

    If the tokenizer drops whitespace and never merges across it, a text's ids are the concatenation
    of its words' ids, which are cached per word. Otherwise, each text is encoded in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: list[pa.RecordBatch] = []
        self._divider = self._ids(_DIVIDER)
        per_word_ids = b"".join(map(self._ids, _PROBE.split()))
        self.works_by_word = bool(self._divider) and per_word_ids == self._ids(_PROBE)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        if not self.works_by_word:
            return [
                np.frombuffer(self._ids(text.encode()), np.uint32)
                for text in texts.to_pylist()
            ]
        words = Words.of(texts)
        dict_encoded = words.as_arrow().dictionary_encode()
        data, offsets = to_utf8_buffers(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return np.split(data.view(np.uint32), offsets[words.first[1:-1]] // 4)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as bytes, encoding only the cache misses."""
        cache = pa.Table.from_batches(self._known, _KNOWN)
        word_indices = pc.index_in(cache["word"], words.cast(pa.string()))
        hit_indices = word_indices.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        batches = batched(
            to_utf8_buffers(words.filter(is_miss))[0].tobytes().split(),
            _WORDS_PER_STRING,
        )
        new_ids = [word_ids for batch in batches for word_ids in self._each(batch)]
        new_entries = pa.record_batch([words.filter(is_miss), new_ids], schema=_KNOWN)
        self._remember(new_entries)
        all_ids = pa.concat_arrays(
            [*cache["ids"].filter(word_indices.is_valid()).chunks, new_entries["ids"]]
        )
        take_indices = np.empty(len(words), np.int32)
        take_indices[np.concatenate([hit_indices, np.flatnonzero(is_miss)])] = (
            np.arange(len(words))
        )
        return all_ids.take(take_indices)

    def _remember(self, new: pa.RecordBatch) -> None:
        if self._known and self._known[-1].nbytes < _CHUNK_BYTES:
            new = pa.concat_batches([self._known.pop(), new])
        self._known.append(new)
        while sum(chunk.nbytes for chunk in self._known) > MAX_REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newest entries.
            del self._known[len(self._known) * 3 // 4 :]

    def _each(self, words: tuple[bytes, ...]) -> list[bytes]:
        segments = self._ids((b" " + _DIVIDER + b" ").join(words)).split(self._divider)
        is_valid_split = len(segments) == len(words) and not any(
            len(segment) % 4 for segment in segments
        )
        return segments if is_valid_split else list(map(self._ids, words))

    def _ids(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return this Python worker's cached encoder, which is reused across tasks."""
    return Encoder(definition)
