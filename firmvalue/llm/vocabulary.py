"""Byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file, with pre-tokenization, merging and decoding."""

from __future__ import annotations

import heapq
import json
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from firmvalue.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    to_code_points,
    flatten_to_bytes,
    to_list_array,
)

# Words longer than this are rare. They are encoded individually and never stored in a lexicon.
LONG_WORD_BYTES = 48
# English contraction suffixes that the byte-level pre-tokenizer treats as separate words after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Vocabulary files map these bytes to the same code point, and all other bytes to code points starting at 256.
_PRINTABLE_BYTES = (
    *range(ord("!"), ord("~") + 1),
    *range(ord("¡"), ord("¬") + 1),
    *range(ord("®"), ord("ÿ") + 1),
)
_UNKNOWN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tok = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tok.get("type"), pre_tok.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or pre_tok.get("add_prefix_space")
        or config.get("normalizer")
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config.get("added_tokens", ())
            for option in token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary.

    ``byte_ids`` maps each byte to its token id, ``merges`` holds ``left, right, merged`` rows in rank order, and
    ``spellings`` maps each token id to its bytes.
    """

    byte_ids: np.ndarray
    merges: np.ndarray
    spellings: pa.Array
    special_ids: dict[str, int]

    @classmethod
    def from_json(cls, content: str | bytes) -> Vocabulary:
        """Parse a vocabulary from the contents of a tokenizer JSON file."""
        config = json.loads(content)
        _check_supported(config)
        vocab = config["model"]["vocab"]
        unprintable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        char_to_byte = {chr(b): b for b in _PRINTABLE_BYTES} | {
            chr(256 + i): b for i, b in enumerate(unprintable)
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merged_ids = {
            (vocab[left], vocab[right]): vocab[left + right] for left, right in pairs
        }
        special_ids = {
            token["content"]: token["id"] for token in config.get("added_tokens", ())
        }
        id_to_bytes = {
            vocab[token]: bytes(map(char_to_byte.get, token))
            for token in vocab.keys() - special_ids.keys()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        return cls(
            byte_ids=np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            merges=np.array(
                [(*pair, token_id) for pair, token_id in merged_ids.items()], np.int32
            ).reshape(-1, 3),
            spellings=pa.array(
                [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
                pa.large_binary(),
            ),
            special_ids=special_ids,
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        ids = encoded.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        data, token_offsets = flatten_to_bytes(
            self.spellings.take(valid_ids).fill_null(b"")
        )
        offsets = token_offsets[
            sizes_to_offsets(pc.list_value_length(encoded).fill_null(0).to_numpy())
        ]
        return pa.array(
            [
                str(data[start:end], "utf-8", "replace")
                for start, end in zip(offsets, offsets[1:])
            ]
        )


class WordSplitter:
    """Pre-tokenizer that splits texts into words exactly as the byte-level regex does. Merges never span words.

    A word is a special token, a contraction, or a run of letters, digits, symbols or whitespace. A single space is
    attached to the word that follows it.
    """

    def __init__(self, vocabulary: Vocabulary):
        longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Split a batch of texts into words."""
        data, text_offsets = flatten_to_bytes(texts)
        joined = str(data, "utf-8")
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        special_spans = [match.span() for match in self._special.finditer(joined)]
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[np.searchsorted(byte_offsets, text_offsets)] = True
        special_spans = [
            (start, end)
            for start, end in special_spans
            if not is_boundary[start + 1 : end].any()
        ]
        is_boundary[np.array(special_spans, np.int64)] = True
        is_word_start = self._word_begins(to_code_points(joined), is_boundary)
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        word_starts = byte_offsets[is_word_start]
        return TokenizedTexts.cut(
            data, word_starts, np.searchsorted(word_starts, text_offsets)
        )

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Uncached code points are classified by the tokenizers library, whose Unicode version differs from Python's.
        """
        char_classes = self._kinds.take(code_points)
        if char_classes.all():
            return char_classes
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for cp in np.unique(code_points[char_classes == _UNKNOWN]):
            probes = ((_LETTER, "a"), (_NUMBER, "1"), (_SIGN, "!"))
            self._kinds[cp] = next(
                (kind for kind, probe in probes if len(split(probe + chr(cp))) == 1),
                _SPACE,
            )
        return self._kinds.take(code_points)

    def _word_begins(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a mask of word starts. ``is_boundary`` marks positions no word may span, including the end."""
        char_classes = self._kinds_of(code_points)
        is_space = char_classes == _SPACE
        is_word_start = is_boundary.copy()
        is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_word_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
        apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, char in enumerate(suffix, start=1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(char)]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_word_start[:-1]


class BpeMerger:
    """BPE encoder that repeatedly merges the lowest-rank pair in a word (leftmost on ties) until no merge applies."""

    def __init__(self, vocabulary: Vocabulary):
        self._byte_ids = vocabulary.byte_ids
        self._merged = vocabulary.merges[:, 2]
        self._pairs = pd.Index(
            vocabulary.merges[:, 0].astype(np.int64) << 32 | vocabulary.merges[:, 1]
        )
        self._ranks = dict(zip(self._pairs.tolist(), range(len(self._pairs))))
        self._special_ids = {
            token.encode(): token_id
            for token, token_id in vocabulary.special_ids.items()
        }

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each word, given as bytes, into a list of token ids."""
        is_special = pc.is_in(words, pa.array(self._special_ids, words.type))
        use_fallback = pc.or_(
            is_special, pc.greater(pc.binary_length(words), LONG_WORD_BYTES)
        ).to_numpy(zero_copy_only=False)
        fallback_ids = pa.array(
            map(self._encode_one, words.filter(use_fallback).to_pylist()),
            pa.list_(pa.int32()),
        )
        return interleave(
            use_fallback,
            fallback_ids,
            self._encode_together(words.filter(~use_fallback)),
        )

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Encode words as a vectorized batch, applying one merge to every unfinished word per iteration."""
        data, word_offsets = flatten_to_bytes(words)
        result = self._byte_ids[data]
        keep_mask = np.ones(len(data), bool)
        no_merge_rank = len(self._merged)
        positions = np.arange(len(data))
        sizes = np.diff(word_offsets)
        while len(positions):
            ids = result[positions].astype(np.int64)
            offsets = sizes_to_offsets(sizes)
            ranks = np.append(self._pairs.get_indexer(ids[:-1] << 32 | ids[1:]), -1)
            ranks[ranks < 0] = ranks[offsets[1:] - 1] = no_merge_rank
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best >> 32 < no_merge_rank
            left = best[has_merge] & 0xFFFFFFFF
            result[positions[left]], keep_mask[positions[left + 1]] = (
                self._merged[ranks[left]],
                False,
            )
            is_active = np.repeat(has_merge, sizes)
            is_active[left + 1] = False
            positions = positions[is_active]
            sizes = sizes[has_merge] - 1
        return to_list_array(
            result[keep_mask], sizes_to_offsets(keep_mask)[word_offsets]
        )

    def _encode_one(self, word: bytes) -> list[int]:
        """Encode one word using a heap of candidate pairs, which takes near-linear time even for millions of bytes."""
        if word in self._special_ids:
            return [self._special_ids[word]]
        # The trailing -1 is a sentinel for both ends of the linked list and never matches a merge pair.
        ids = [*self._byte_ids[np.frombuffer(word, np.uint8)].tolist(), -1]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        heap = []

        def push_pair(left: int, right: int) -> None:
            if (rank := self._ranks.get(ids[left] << 32 | ids[right])) is not None:
                heapq.heappush(heap, (rank, left))

        for left in range(len(word)):
            push_pair(left, left + 1)
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_pos[left]
            if self._ranks.get(ids[left] << 32 | ids[right]) == rank:
                ids[left], ids[right] = int(self._merged[rank]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_pair(prev_pos[left], left)
                push_pair(left, next_pos[left])
        return [token_id for token_id in ids if token_id >= 0]


def interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Recombine two arrays that were split by a boolean ``mask``, restoring the original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)
