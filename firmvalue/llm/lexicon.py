"""A read-only word-to-token-ids map, stored as a minimal acyclic finite-state transducer (FST) in one flat array.

Words with a common prefix share states, as in a trie. Each id is emitted as early as possible, so words with a common
suffix and the same remaining output share their suffix states too (Mihov and Maurel, "Direct Construction of Minimal
Acyclic Subsequential Transducers", 2001).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from firmvalue.llm.arrays import sizes_to_offsets, flatten_to_bytes, to_list_array

# An arc's label is either a byte or this end-of-word marker.
_END_LABEL = 256
_LABEL_BITS = 9
_CELL_DTYPE = np.dtype("<i4")

_Entry = tuple[tuple[int, ...], tuple[int, ...]]


def compile_lexicon(encodings: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the FST that maps each word to its token ids.

    The layout is: start state, arc count, arc keys (state and label, ascending), arc target states, output offsets,
    and output values.
    """
    # States are keyed by their outgoing arcs, so registering a finished state deduplicates equivalent ones.
    state_ids: dict[tuple, int] = {(): 0}

    def build_state(entries: list[_Entry], depth: int, num_emitted: int) -> int:
        arcs = []
        for label, group in groupby(entries, key=lambda entry: entry[0][depth]):
            subtree = list(group)
            output_prefix = (
                subtree[0][1]
                if len(subtree) == 1
                else commonprefix([ids for _, ids in subtree])
            )
            arcs.append(
                (
                    label,
                    (
                        0
                        if label == _END_LABEL
                        else build_state(subtree, depth + 1, len(output_prefix))
                    ),
                    output_prefix[num_emitted:],
                )
            )
        return state_ids.setdefault(tuple(arcs), len(state_ids))

    start_state = build_state(
        [((*word, _END_LABEL), tuple(ids)) for word, ids in sorted(encodings.items())],
        0,
        0,
    )
    arcs = sorted(
        (state_id << _LABEL_BITS | arc[0], *arc[1:])
        for state, state_id in state_ids.items()
        for arc in state
    )
    keys, targets, outputs = zip(*arcs) if arcs else ((), (), ())
    output_offsets = sizes_to_offsets([len(ids) for ids in outputs]).tolist()
    return np.array(
        [start_state, len(arcs), *keys, *targets, *output_offsets, *chain(*outputs)],
        _CELL_DTYPE,
    ).tobytes()


class Lexicon:
    """A compiled FST, read directly from its serialized buffer."""

    def __init__(self, content: bytes | np.ndarray):
        cells = np.frombuffer(content, _CELL_DTYPE)
        self._start, self.arc_count = cells[:2].tolist()
        sections = np.split(
            cells[2:], [self.arc_count, 2 * self.arc_count, 3 * self.arc_count + 1]
        )
        self._keys, self._targets, output_offsets, outputs = sections
        self._outputs = to_list_array(outputs, output_offsets)

    @classmethod
    def open(cls, path: str) -> Lexicon:
        """Memory-map a lexicon file, so all processes on a machine share one copy without parsing it."""
        return cls(np.memmap(path, np.uint8, mode="r"))

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of the known words and their token ids. Vectorized across words, one byte per step."""
        data, offsets = flatten_to_bytes(words)
        labels = np.insert(data.astype(_CELL_DTYPE), offsets[1:], _END_LABEL)
        offsets = offsets + np.arange(len(offsets))
        arc_indices = np.full(len(labels), -1)
        positions = offsets[:-1] if self.arc_count else offsets[:0]
        states = np.full(len(positions), self._start, _CELL_DTYPE)
        while len(positions):
            search_keys = states << _LABEL_BITS | labels[positions]
            candidate_arcs = np.minimum(
                np.searchsorted(self._keys, search_keys), self.arc_count - 1
            )
            has_arc = self._keys[candidate_arcs] == search_keys
            arc_indices[positions[has_arc]] = candidate_arcs[has_arc]
            is_active = has_arc & (labels[positions] != _END_LABEL)
            positions = positions[is_active] + 1
            states = self._targets[candidate_arcs[is_active]]
        is_known = arc_indices[offsets[1:] - 1] >= 0
        lengths = np.diff(offsets)
        outputs = self._outputs.take(arc_indices[np.repeat(is_known, lengths)])
        return is_known, to_list_array(
            outputs.values,
            outputs.offsets.to_numpy()[sizes_to_offsets(lengths[is_known])],
        )
