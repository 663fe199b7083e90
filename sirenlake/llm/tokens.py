"""Batch tokenization with a `tokenizers` definition, encoding each distinct word only once."""

import json
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from sirenlake.llm.arrays import (
    Texts,
    lengths_to_offsets,
    iter_chunk_slices,
    segment_sums,
)

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_MAX_CACHE_BYTES = 48 * 1024 * 1024
_BYTES_PER_ENCODE_CALL = 65_536

# The pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# UTF-8 bytes of line feed, printable ASCII and U+00C0 to U+023F, stable across Unicode versions.
_LATIN_BYTES = {0x0A, *range(0x20, 0x7F), *range(0x80, 0xC0), *range(0xC3, 0xC9)}


class Encoder:
    """Batch encoder that returns the same IDs as `Tokenizer.encode(text, add_special_tokens=False)`.

    In a byte-level tokenizer, no token spans a visible character and the whitespace after it. Texts
    are split into words at those boundaries, and each word's token IDs are cached. Uncached
    Latin-script words are encoded by `tiktoken` with the same vocabulary, which is five times as
    fast. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._latin = (
            _LatinWordEncoder(config) if _is_plain_byte_level(config) else None
        )
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token IDs of each text. Null texts produce an empty list."""
        texts = Texts.of(texts)
        if self._latin is None:
            return self._encode_each(texts.to_arrow())
        word_boundaries = _find_word_boundaries(texts)
        words = Texts(texts.data, word_boundaries).to_arrow().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(word_boundaries, texts.bounds)]
        return pa.LargeListArray.from_arrays(offsets, ids.values)

    def _ids_of(self, words: pa.Array) -> pa.LargeListArray:
        cache_indices = np.full(len(words), -1)
        word_indices = pc.index_in(self._words, words)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )

        cache_misses = np.flatnonzero(cache_indices < 0)
        is_latin = self._latin.accepts(words.take(cache_misses))
        latin_words = words.take(cache_misses[is_latin])
        other_words = words.take(cache_misses[~is_latin])
        insertion_order = np.concatenate(
            [cache_misses[is_latin], cache_misses[~is_latin]]
        )
        cache_indices[insertion_order] = len(self._words) + np.arange(len(cache_misses))

        ids = pa.concat_arrays(
            [self._ids, self._latin.encode(latin_words), self._encode_each(other_words)]
        )
        if self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, latin_words, other_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_each(self, texts: pa.Array) -> pa.LargeListArray:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(
                encode([text.decode(errors="replace")], add_special_tokens=False)[
                    0
                ].ids,
                "u4",
            )
            for text in texts.to_pylist()
        ]
        return pa.array(ids, _TOKEN_IDS_TYPE)


class _LatinWordEncoder:
    """Encodes words in batches, using the vocabulary of a plain byte-level tokenizer."""

    def __init__(self, config: dict) -> None:
        # The vocabulary maps visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, start=256))
        vocabulary = config["model"]["vocab"].items()
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in vocabulary
        }
        self._encoding = tiktoken.Encoding(
            "", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        added_token_first_bytes = {
            ord(token["content"][0]) for token in config["added_tokens"]
        }
        self._is_foreign = ~np.isin(
            np.arange(256), list(_LATIN_BYTES - added_token_first_bytes)
        )

    def accepts(self, words: pa.Array) -> np.ndarray:
        """Return a mask of Latin-script words with leading but no trailing whitespace, which can
        be concatenated without changing their tokenization."""
        texts = Texts.of(words)
        first = texts.bounds[:-1]
        last = texts.bounds[1:] - 1
        has_safe_boundaries = (
            texts.is_space()[first] & _is_visible_char_end(texts.data)[last]
        )
        return has_safe_boundaries & (
            segment_sums(self._is_foreign[texts.data], texts.bounds) == 0
        )

    def encode(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token IDs of each word. All words must pass `accepts`."""
        texts = Texts.of(words)
        chunk_bounds = [
            chunk.start for chunk in iter_chunk_slices(words, _BYTES_PER_ENCODE_CALL)
        ] + [len(words)]
        chunk_texts = (
            Texts(texts.data, texts.bounds[chunk_bounds]).to_arrow().to_pylist()
        )
        encoded = (
            self._encoding.encode_ordinary(text.decode()) for text in chunk_texts
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), texts.bounds
        )
        return pa.LargeListArray.from_arrays(offsets, ids)


def _is_plain_byte_level(config: dict) -> bool:
    """Check that texts are split only by `_PRETOKENIZE_PATTERN` and token IDs follow merge order."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    merges = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in model.get("merges", [])
    )
    merged_ids = [model["vocab"].get("".join(pair), -1) for pair in merges]
    return (
        len(merged_ids) > 0
        and all(
            previous_id < next_id
            for previous_id, next_id in pairwise([-1, *merged_ids])
        )
        and not model.get("dropout")
        and config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            token["content"].isascii()
            and token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _is_visible_char_end(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that end a known non-whitespace character: visible ASCII or
    U+00C0 to U+07FF."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return is_visible


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    is_boundary = np.zeros(len(texts.data) + 1, dtype=bool)
    is_boundary[1:-1] = _is_visible_char_end(texts.data)[:-1] & texts.is_space()[1:]
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)
