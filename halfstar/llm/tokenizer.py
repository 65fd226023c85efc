"""Batch tokenization from a ``tokenizers`` file, several times faster than encoding each text.

A BPE tokenizer pre-tokenizes text with a regex, and no token crosses the resulting boundaries. A
task can therefore split texts at guaranteed boundaries and encode each distinct word only once.
"""

import json
import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from halfstar.llm.arrays import flatten, lengths_to_offsets, to_binary_array

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 200_000
_WORDS_PER_CALL = 256
_SPLIT_PUNCTUATION = b".,;:!?"
# Possible lead bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
# Normalizers and split pattern of tokenizers that use an end-of-word suffix and drop whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``directory`` (default: ``$TOKENIZER_DIR``).

    The definition is returned as a string, so executors don't need access to the file.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def _byte_lookup_table(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


def _uses_default_byte_level_regex(spec: dict) -> bool:
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    return (
        (pre_tokenizer.get("type"), spec["model"].get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not spec.get("normalizer")
        and not any(
            spec["model"].get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
    )


def _drops_whitespace(spec: dict) -> bool:
    first_step, *other_steps = (spec.get("pre_tokenizer") or {}).get(
        "pretokenizers"
    ) or [{}]
    return (
        (spec.get("normalizer") or {}).get("normalizers") == _WORD_NORMALIZERS
        and first_step.get("pattern") == {"Regex": _WORD_PATTERN}
        and (first_step["behavior"], first_step["invert"]) == ("Removed", True)
        and all(step["type"] == "ByteLevel" for step in other_steps)
        and not spec["model"].get("dropout")
    )


def _may_span_split_boundary(token: dict) -> bool:
    """Return whether an added token could span a split at whitespace or punctuation."""
    return (
        any(token[option] for option in ("lstrip", "rstrip", "single_word"))
        or not token["content"].isascii()
        or not set(token["content"].encode()).isdisjoint(
            _SPLIT_PUNCTUATION + _WHITESPACE_LEAD_BYTES
        )
    )


class Encoder:
    """Batch encoder that matches the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Create one instance per task.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism, since Spark allocates the other cores to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        self._keeps_every_byte = _uses_default_byte_level_regex(spec)
        has_known_splits = self._keeps_every_byte or _drops_whitespace(spec)
        self._by_word = has_known_splits and not any(
            map(_may_span_split_boundary, spec["added_tokens"])
        )
        self._remembered: dict[bytes, bytes] = {}

        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._ends_a_word = np.zeros(len(self._token_bytes), bool)
        if suffix := spec["model"].get("end_of_word_suffix"):
            self._ends_a_word[list(vocabulary.values())] = [
                t.endswith(suffix) for t in vocabulary
            ]
        added_lead_bytes = b"".join(
            token["content"].encode()[:1] for token in spec["added_tokens"]
        )
        self._takes_a_space = ~_byte_lookup_table(
            _WHITESPACE_LEAD_BYTES + added_lead_bytes
        )
        self._is_letter = _byte_lookup_table(string.ascii_letters.encode())
        self._is_stop = _byte_lookup_table(_SPLIT_PUNCTUATION)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the concatenated token ids and each text's offset."""
        if not self._by_word:
            return self._encode_whole(texts)
        data, offsets = flatten(texts)
        is_split = self._sure_splits(data)
        is_split[offsets] = True
        word_offsets = np.flatnonzero(is_split)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten(self._look_up(words.dictionary).take(words.indices))
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, offsets)] // ID_TYPE.itemsize,
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.string()).to_pylist()
        ids = [
            e.ids
            for e in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            list(map(len, ids))
        )

    def _sure_splits(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed splits: a space before a word or punctuation after one.

        The mask has one extra entry for the end of ``data``.
        """
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = (data[:-1] == ord(" ")) & self._takes_a_space[data[1:]]
        before_punctuation = np.flatnonzero(self._is_stop[data[1:]])
        is_split[before_punctuation[self._is_letter[data[before_punctuation]]] + 1] = (
            True
        )
        return is_split

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, encoding any cache misses.

        Only the first words seen are cached, as these tend to be the most frequent.
        """
        keys = words.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._remembered.get, keys), object, len(keys))
        misses = np.flatnonzero(np.equal(ids, None))
        encode = (
            self._encode_words if self._keeps_every_byte else self._encode_marked_words
        )
        ids[misses] = encode(words.take(misses)).to_numpy(zero_copy_only=False)
        if len(self._remembered) < _WORD_CACHE_SIZE:
            self._remembered.update(zip(keys[misses], ids[misses], strict=True))
        return pa.array(ids, pa.large_binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in bulk, concatenating them wherever the pre-tokenizer will split again."""
        data, offsets = flatten(words)
        can_concat = self._sure_splits(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        can_concat[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_whole(
            to_binary_array(data, offsets[np.append(~can_concat, True)])
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_marked_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating alphabetic ones and splitting ids at end-of-word tokens."""
        is_alpha = np.array(
            pc.match_substring_regex(words.cast(pa.string()), r"^ \pL+\z")
        )
        alpha_idx = np.flatnonzero(is_alpha)
        other_idx = np.flatnonzero(~is_alpha)
        data, offsets = flatten(words.take(alpha_idx))
        batch_offsets = np.append(offsets[:-1:_WORDS_PER_CALL], offsets[-1])
        ids, _ = self._encode_whole(to_binary_array(data, batch_offsets))
        id_offsets = np.flatnonzero(np.append(True, self._ends_a_word[ids]))
        if len(id_offsets) != len(offsets):
            # Normalization expands a few letters into a letter and a combining mark, which splits
            # the word in two. Fall back to encoding each word separately.
            return to_binary_array(*self._encode_whole(words))
        parts = [
            to_binary_array(ids, id_offsets),
            to_binary_array(*self._encode_whole(words.take(other_idx))),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.concatenate([alpha_idx, other_idx]))
        )
