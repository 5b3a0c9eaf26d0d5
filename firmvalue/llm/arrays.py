"""Arrow and NumPy helpers for work inside tasks, on runs of whole texts laid end to end."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Working arrays are tens of times the size of their text, so a task handles about this much text at once.
CHUNK_BYTES = 2**20


def iter_chunk_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut items into consecutive runs whose sizes add up to at most ``budget``. A larger item is a run by itself."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + budget, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def iter_array_chunks(values: pa.Array) -> Iterator[pa.Array]:
    """Cut an array of texts or lists into runs of about :data:`RUN_BYTES` bytes or elements."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return (
        values[run]
        for run in iter_chunk_slices(
            measure(values).fill_null(0).to_numpy(), CHUNK_BYTES
        )
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], column: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``column`` so that no value spans two, gathering ``min_rows`` before a cut."""
    held, size = [], 0
    for batch in batches:
        held, size = [*held, batch], size + len(batch)
        if size >= min_rows:
            rows = pa.concat_batches(held)
            values = rows[column].to_numpy()
            last = int(np.searchsorted(values, values[-1]))
            if last:
                yield rows[:last]
            held, size = [rows[last:]], size - last
    if size:
        yield pa.concat_batches(held)


def make_chunked_udf(
    prepare: Callable[[], Callable[[pa.Array], pa.Array]], result_type: str
) -> Callable[[Column], Column]:
    """A column function that calls ``prepare`` once per task, and the function it returns on each short run."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = prepare()
        for batch in batches:
            yield from map(work, iter_array_chunks(batch))

    return F.arrow_udf(apply, result_type)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each position, the number of the item that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists at ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and the texts' bounds in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def make_byte_mask(members: bytes) -> np.ndarray:
    """A table that says for each byte value whether it is among ``members``."""
    return np.isin(np.arange(256), list(members))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a run of texts. Each is a code into ``distinct``, so a spelling needs looking up only once."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, starts: np.ndarray, bounds: np.ndarray
    ) -> TokenizedTexts:
        """Words that follow each other in ``data`` without gaps. ``bounds`` says which of them make up each text."""
        buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
        coded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        return cls(coded.dictionary, coded.indices.to_numpy(), bounds)

    @classmethod
    def split(
        cls, data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray
    ) -> TokenizedTexts:
        """Each text's longest stretches of the bytes that the :func:`byte_set` ``word_bytes`` holds."""
        inside = word_bytes.take(data)
        after_gap = np.concatenate([[True], ~inside])
        after_gap[bounds] = True
        first = inside & after_gap[:-1]
        return cls.cut(
            data[inside],
            np.flatnonzero(first[inside]),
            np.searchsorted(np.flatnonzero(first), bounds),
        )
