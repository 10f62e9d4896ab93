"""Batch tokenization with a ``tokenizers`` file, encoding each distinct word only once."""

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

_BYTES_PER_CALL = 1 << 11
# Lookup table of UTF-8 leading bytes that cannot start a whitespace character.
_IS_VISIBLE_BYTE = np.array(
    [32 < byte and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
# A word whose inner and outer boundaries all match _PLAIN_BOUNDARY_PATTERN, where "Ġ" represents a space.
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ɏ]*[A-Za-z][.,]?$"
_PLAIN_BOUNDARY_PATTERN = re.compile("[A-Za-z][.,Ġ]|[.,]Ġ")


def _encode_texts(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each text."""
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False) for text in texts
    )
    ids = [
        np.array(encoding.ids, np.uint32) for encoding in chain.from_iterable(encodings)
    ]
    return np.concatenate([np.empty(0, np.uint32), *ids]), np.array(
        [len(text_ids) for text_ids in ids], np.int64
    )


def _split_before_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts before each space that is followed by a visible character.

    Returns the segments, a mask of those that start with such a space, and each text's offsets into the segments.
    """
    contiguous = pa.concat_arrays([texts.cast(pa.large_string())])
    offsets = np.frombuffer(contiguous.buffers()[1], np.int64, len(contiguous) + 1)
    data = np.frombuffer(contiguous.buffers()[2], np.uint8, offsets[-1])
    is_word_prefix = np.zeros(len(data) + 1, bool)
    is_word_prefix[:-2] = (data[:-1] == 32) & _IS_VISIBLE_BYTE[data[1:]]
    is_word_prefix[offsets - 1] = False
    is_boundary = is_word_prefix.copy()
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), contiguous.buffers()[2]
    )
    return (
        segments,
        is_word_prefix[boundaries[:-1]],
        np.searchsorted(boundaries, offsets),
    )


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    The byte-level regex always starts a new pre-token at a space before a visible character, and merges never cross
    pre-tokens, so such a tokenizer encodes a word independently of its context. Other tokenizers encode whole texts.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._by_word = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not (
                pre_tokenizer["add_prefix_space"]
                or config["normalizer"]
                or config["model"].get("ignore_merges")
            )
            and all(
                re.fullmatch("<[!-~]+>", t["content"])
                and not (t["lstrip"] or t["rstrip"])
                for t in added_tokens
            )
            and all(
                self._tokenizer.token_to_id(byte) is not None
                for byte in pre_tokenizers.ByteLevel.alphabet()
            )
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        # Regex matching is half of the encoding cost. Plain words can skip it if no token can span their boundaries.
        self._for_plain_words = Tokenizer.from_str(self._tokenizer.to_str())
        if not any(map(_PLAIN_BOUNDARY_PATTERN.search, vocabulary)):
            self._for_plain_words.pre_tokenizer = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )

    def _encode_words(
        self, tokenizer: Tokenizer, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :func:`_encode_texts`, but batch many words per call and map tokens back to words by byte length."""
        byte_ends = np.cumsum(pc.binary_length(words).to_numpy())
        batches = np.split(
            words.to_numpy(zero_copy_only=False),
            np.flatnonzero(np.diff(byte_ends // _BYTES_PER_CALL)) + 1,
        )
        ids, _ = _encode_texts(tokenizer, ["".join(batch) for batch in batches])
        return ids, np.diff(
            np.searchsorted(np.cumsum(self._token_bytes[ids]), byte_ends, "right"),
            prepend=0,
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. Texts must not be null."""
        if not self._by_word:
            ids, counts = _encode_texts(self._tokenizer, texts.to_pylist())
            return np.split(ids, np.cumsum(counts))[:-1]

        segments, has_space_prefix, text_offsets = _split_before_words(texts)
        dict_encoded = segments.dictionary_encode()
        words = dict_encoded.dictionary
        codes = dict_encoded.indices.to_numpy()
        is_leading = np.zeros(len(words), bool)
        is_leading[codes[~has_space_prefix]] = True
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        groups = [
            np.flatnonzero(mask)
            for mask in (is_plain, ~is_plain & ~is_leading, is_leading)
        ]
        encoded_groups = [
            self._encode_words(self._for_plain_words, words.take(groups[0])),
            self._encode_words(self._tokenizer, words.take(groups[1])),
            _encode_texts(self._tokenizer, words.take(groups[2]).to_pylist()),
        ]
        ids, counts = (np.concatenate(arrays) for arrays in zip(*encoded_groups))
        token_ends = np.cumsum(counts)
        position_by_code = np.argsort(np.concatenate(groups), kind="stable")

        def gather_token_ids(positions: np.ndarray) -> np.ndarray:
            shifts = np.repeat(
                token_ends[positions] - np.cumsum(counts[positions]), counts[positions]
            )
            return ids[shifts + np.arange(len(shifts))]

        return [
            gather_token_ids(position_by_code[text_codes])
            for text_codes in np.split(codes, text_offsets[1:])[:-1]
        ]
