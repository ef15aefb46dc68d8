"""Encode texts as token ids, tokenizing each distinct word only once."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from spendcast.llm.batches import flatten_bytes
from spendcast.llm.word_cache import MAX_WORDS, WordCache

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 256
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class Encoder:
    """Caching encoder that returns exactly the tokenizer's ids, without adding special tokens.

    A byte-level tokenizer never merges across the last whitespace before a word, or from a letter or digit into
    punctuation. Texts are split at those boundaries and the ids of each segment are cached. Texts that contain a
    literal special token, and all texts under any other kind of tokenizer, are encoded without splitting.
    """

    def __init__(self, tokenizer: Tokenizer, max_words: int = MAX_WORDS):
        self._tokenizer = tokenizer
        self._max_words = max_words
        self._special = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        pre_tok = tokenizer.pre_tokenizer
        splittable = (
            isinstance(pre_tok, pre_tokenizers.ByteLevel)
            and pre_tok.use_regex
            and not pre_tok.add_prefix_space
        )
        self._may_cut = splittable and tokenizer.normalizer is None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts, returning a flat array of token ids and each text's offsets into it."""
        data, text_offsets = flatten_bytes(texts)
        split_mask = (
            self._safe_cuts(texts) if self._may_cut else np.zeros(len(data) + 1, bool)
        )
        split_mask[text_offsets] = True
        offsets = np.flatnonzero(split_mask)
        segments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        words = segments.dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _safe_cuts(self, texts: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(texts)
        is_space = (data == ord(" ")) | (data == ord("\n"))
        is_space[offsets[offsets > 0] - 1] = (
            False  # The byte after a text's last byte belongs to the next text.
        )
        is_non_space = np.all(
            [data > ord(" "), *(data != lead for lead in _UNICODE_SPACE_LEAD_BYTES)],
            axis=0,
        )
        is_alnum = (
            _in_char_range(data, "a", "z")
            | _in_char_range(data, "A", "Z")
            | _in_char_range(data, "0", "9")
        )
        is_punct = _in_char_range(data, "!", "~") & ~is_alnum

        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[:-2] = is_space[:-1] & is_non_space[1:]
        split_mask[1:-1] |= is_alnum[:-1] & is_punct[1:]
        for token in self._special:
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                split_mask[offsets[row] : offsets[row + 1]] = False
        return split_mask

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as bytes, tokenizing only the cache misses."""
        is_hit, cached_ids = self._remembered.find(words)
        misses = words.filter(~is_hit)
        chunks = [
            self._tokenize(misses[start : start + _WORDS_PER_CALL])
            for start in range(0, len(misses), _WORDS_PER_CALL)
        ]
        new_ids = pa.chunked_array(chunks, pa.large_binary()).combine_chunks()
        self._remembered.add(misses, new_ids)
        indices = (
            np.where(is_hit, is_hit.cumsum(), len(cached_ids) + (~is_hit).cumsum()) - 1
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)

    @cached_property
    def _remembered(self) -> WordCache:
        """The word cache, created lazily so that a new encoder is cheap to serialize."""
        return WordCache(self._max_words)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Encode words as one pre-tokenized sequence, which is far cheaper than per-word calls and starts no threads."""
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * ID_TYPE.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.array(encoding.ids, ID_TYPE)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))
