"""Pretrained tokenizers, read from their vocabulary files once and broadcast to the executors."""

import base64
import os
from collections.abc import Iterator, Sequence
from itertools import chain
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from quarterclose.llm.words import Words, to_list_array, run_sums

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

# Matching a whitespace run this long could overflow the regex engine's stack, unless the run ends the text.
_LONG_WHITESPACE_LENGTH = 100_000

_MAX_CACHED_WORDS = 1_000_000
_TEXTS_PER_BATCH = 256
_WHITESPACE_PROBE = " It's 12 3 .\n\n- 's\tdéjà  vu,\r\nof the\x0bNew York\x0cEnd. "


def get_tokenizer_path(filename: str) -> Path:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {filename}, or pass a tokenizer's path."
        )
    return Path(os.environ["TOKENIZER_DIR"], filename)


class IdEncoder:
    """Encode texts as token ids using a ``tokenizers`` definition, without adding special tokens.

    If the tokenizer drops whitespace, a text's ids are the concatenated ids of its words. Each distinct word is then
    encoded once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words, self._word_ids = pa.array([], pa.string()), self._encode_each([])
        full_text_ids = self._encode_each([_WHITESPACE_PROBE])
        per_word_ids = self._encode_each(_WHITESPACE_PROBE.split())
        self._drops_white_space = full_text_ids.flatten().equals(per_word_ids.flatten())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._drops_white_space:
            return self._encode_each(texts.to_pylist())
        words = Words.of(texts)
        ids = self._ids_of_words(words.vocabulary.cast(pa.string())).take(words.codes)
        return to_list_array(
            ids.flatten(), run_sums(ids.value_lengths().to_numpy(), words.counts)
        )

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, caching them until the cache is full. Frequent words appear early, so no eviction is needed."""
        # Look up the many cached words in the batch's smaller vocabulary to keep the hash table small.
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_new = cache_indices < 0
        new_words = words.filter(is_new)
        batches = _iter_batches(new_words.to_numpy(zero_copy_only=False).tolist())
        new_ids = pa.concat_arrays(
            [self._word_ids[:0], *map(self._encode_words, batches)]
        )
        combined_ids = pa.concat_arrays(
            [self._word_ids.take(cache_indices[~is_new]), new_ids]
        )
        if len(self._words) < _MAX_CACHED_WORDS:
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        return combined_ids.take(
            np.where(is_new, np.sum(~is_new) + np.cumsum(is_new), np.cumsum(~is_new))
            - 1
        )

    def _encode_words(self, words: Sequence[str]) -> pa.ListArray:
        """Encode the words as one text, which is faster than one call per word, and split the ids by token offset."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        word_ends = np.cumsum(np.fromiter(map(len, words), np.int64) + 1)
        return to_list_array(
            np.array(encoding.ids, np.uint32),
            np.diff(token_starts.searchsorted(word_ends), prepend=0),
        )

    def _encode_each(self, texts: Sequence[str]) -> pa.ListArray:
        encoded = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in _iter_batches(texts)
        )
        return pa.array(
            [encoding.ids for encoding in chain.from_iterable(encoded)],
            pa.list_(pa.uint32()),
        )


class SpanEncoder:
    """Compute the character spans of tokens using a ``tiktoken`` rank file."""

    def __init__(self, rank_file_bytes: bytes, pattern: str = BYTE_BPE_PATTERN):
        entries = (
            line.partition(b" ") for line in rank_file_bytes.splitlines() if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
        self._encoding = tiktoken.Encoding(
            "spans", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._chars_begun = np.zeros(self._encoding.n_vocab, np.int32)
        self._begins_within_char = np.zeros(self._encoding.n_vocab, bool)
        continuation_bytes = bytes(range(0x80, 0xC0))
        for token, rank in ranks.items():
            self._chars_begun[rank] = len(token.translate(None, continuation_bytes))
            self._begins_within_char[rank] = token != token.lstrip(continuation_bytes)

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points. A character split across tokens is in each one's span."""
        parts = (
            regex.split(rf"(?<!\s)(\s{{{_LONG_WHITESPACE_LENGTH},}}(?!\S))", text)
            if len(text) > _LONG_WHITESPACE_LENGTH
            else [text]
        )
        ids = np.concatenate(
            [
                self._encoding.encode_to_numpy(part, disallowed_special=())
                for part in parts
            ]
        )
        n_chars = self._chars_begun[ids]
        ends = np.cumsum(n_chars)
        return ends - n_chars - self._begins_within_char[ids], ends


def _iter_batches(texts: Sequence[str]) -> Iterator[Sequence[str]]:
    return (
        texts[start : start + _TEXTS_PER_BATCH]
        for start in range(0, len(texts), _TEXTS_PER_BATCH)
    )
