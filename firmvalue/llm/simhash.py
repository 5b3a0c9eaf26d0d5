"""Near-duplicate detection with SimHash: similar texts get 64-bit fingerprints with a small Hamming distance.

Candidate pairs match on a subset of bit blocks (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web
Crawling", 2007) and are compared in bit-sliced form, where one machine word holds the same bit of 64 fingerprints.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmvalue.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    make_chunked_udf,
    iter_chunk_slices,
)
from firmvalue.llm.buckets import link_within_buckets
from firmvalue.llm.components import UnionFind, min_over_component
from firmvalue.llm.frames import pack_rows, row_key, store, unpack_rows, sanitize_text
from firmvalue.llm.lookup import SkewAwareLookup

_BITS = 64
_HASH_SEED = 42
# Largest batch whose per-bit counts fit in a uint16.
_SHINGLES_PER_BATCH = 2**16 - 1
_COMPARISONS_PER_BATCH = 2**13
_PLANES_BETWEEN_CHECKS = 8
# Add hash tables until the expected bucket size for random fingerprints drops to this target, up to the table limit.
_CHANCE_BUCKET_ROWS, _MAX_TABLES = 256, 256
# Entry i is the bit mask that selects lanes i and above, for i from 0 to 64.
_LANE_SUFFIX_MASKS = np.array(
    [2**_BITS - 2**lane for lane in range(_BITS + 1)], np.uint64
)


@dataclass(frozen=True)
class SimHash:
    """Configuration for SimHash near-duplicate detection.

    Texts are near-duplicates if their fingerprints, computed over shingles of ``shingle_words`` words, differ in at
    most ``max_distance`` bits. ``tile_rows`` limits the work per task and does not affect the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    tile_rows: int = 8192

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < _BITS:
            raise ValueError(
                f"shingle_words must be positive and max_distance from 0 to {_BITS - 1}"
            )


def _fingerprint(text: bytes, shingle_words: int) -> np.int64:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0]


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of each text as a long column.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting repeated shingles. Text is
    lowercased (A to Z only) and split on ASCII whitespace, and each shingle joins consecutive words with spaces. A text
    with fewer than ``shingle_words`` words forms one shingle. Null texts and texts without words get fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return make_chunked_udf(lambda: compute_fingerprints, "long")(
        sanitize_text(text).cast("binary")
    )


def build_table_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build signed bit masks such that any two fingerprints within ``max_distance`` match under at least one mask.

    Bits are assigned to blocks round-robin, and each mask excludes ``max_distance`` blocks. More blocks produce more
    masks, each with more bits set, which keeps buckets small as ``num_fingerprints`` grows.
    """
    num_blocks = max_distance + 1
    while (
        num_fingerprints
        > _CHANCE_BUCKET_ROWS * 2 ** (_BITS * (num_blocks - max_distance) / num_blocks)
        and comb(num_blocks + 1, max_distance) <= _MAX_TABLES
    ):
        num_blocks += 1
    bit_to_block = np.arange(_BITS) % num_blocks
    block_subsets = combinations(range(num_blocks), num_blocks - max_distance)
    return [
        int(np.packbits(np.isin(bit_to_block, subset)).view(np.int64)[0])
        for subset in block_subsets
    ]


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: lane ``i`` of ``planes[bit, block]`` is that bit of fingerprint ``64 * block + i``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _BITS)).astype("<i8")
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, _BITS)
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view("<u8")


def find_hamming_matches(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the comparison index and lane of every match within Hamming distance ``radius``.

    Each comparison checks one probe against the selected ``lanes`` of one block. Its 64 distance counters are also
    bit-sliced, with one word per binary digit, and a carry-save adder accumulates two planes at a time. The counters
    are initialized to overflow when the distance exceeds the radius, which clears the lane. Comparisons with no active
    lanes are pruned early.
    """
    num_digits = max(radius.bit_length(), 1)
    bias = 2**num_digits - 1 - radius
    counters = np.array(
        [np.full(len(probes), -(bias >> digit & 1)) for digit in range(num_digits)]
    ).view(np.uint64)
    comparisons = np.arange(len(probes))
    lanes = lanes.copy()
    for plane in range(0, _BITS, 2):
        diff_a, diff_b = (
            planes[bit, blocks] ^ (-(probes >> bit & 1)).view(np.uint64)
            for bit in (plane, plane + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (counters[0] & partial_sum)
        counters[0] ^= partial_sum
        for digit in counters[1:]:
            digit[:], carry = digit ^ carry, digit & carry
        lanes &= ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lanes)
            comparisons, probes, blocks, lanes = (
                comparisons[active],
                probes[active],
                blocks[active],
                lanes[active],
            )
            counters = counters[:, active]
    matches = np.flatnonzero(
        np.unpackbits(lanes.astype("<u8").view(np.uint8), bitorder="little")
    )
    return comparisons[matches // _BITS], matches % _BITS


def _link_similar_fingerprints(
    rows: pa.RecordBatch, tile_ends: np.ndarray, forest: UnionFind, radius: int
) -> None:
    """Compare each fingerprint with later ones in its tile, 64 at a time, and union the matches in ``forest``."""
    hashes = rows["node"].to_numpy()
    planes = to_bit_planes(hashes)
    first_block = np.arange(1, len(hashes) + 1) // _BITS
    block_counts = (tile_ends - 1) // _BITS - first_block + 1
    for chunk in iter_chunk_slices(block_counts, _COMPARISONS_PER_BATCH):
        offsets = sizes_to_offsets(block_counts[chunk])
        parent_indices = offsets_to_parent_indices(offsets)
        row = chunk.start + parent_indices
        blocks = first_block[row] + np.arange(len(row)) - offsets[parent_indices]
        low, high = (
            np.clip(bound - blocks * _BITS, 0, _BITS)
            for bound in (row + 1, tile_ends[row])
        )
        match, lane = find_hamming_matches(
            planes,
            hashes[row],
            blocks,
            _LANE_SUFFIX_MASKS[low] & ~_LANE_SUFFIX_MASKS[high],
            radius,
        )
        forest.unite(row[match], blocks[match] * _BITS + lane)


def _cluster_fingerprints(
    docs: DataFrame, config: SimHash, id_col: str, text_col: str
) -> tuple[DataFrame, SkewAwareLookup]:
    """Fingerprint the documents and cluster the fingerprints into connected components.

    Returns a DataFrame with each row's ``key`` and fingerprint (``node``), and a lookup from each distinct fingerprint
    to the smallest key in its component (``leader``).
    """
    node = fingerprint(text_col, config.shingle_words)
    fingerprints = store(
        docs.select(row_key(id_col, text_col).alias("key"), node.alias("node"))
    )
    nodes = store(
        fingerprints.groupBy("node").agg(
            F.min("key").alias("key"), F.count("*").alias("copies")
        )
    )
    masks = [
        F.lit(mask).cast("long")
        for mask in build_table_masks(nodes.count(), config.max_distance)
    ]
    buckets = F.array(
        *(F.xxhash64(mask, mask.bitwiseAND(F.col("node"))) for mask in masks)
    )
    bucket_members = nodes.select("node", "copies", F.explode(buckets).alias("bucket"))
    link_fn = partial(_link_similar_fingerprints, radius=config.max_distance)
    min_keys = min_over_component(
        nodes, link_within_buckets(bucket_members, link_fn, config.tile_rows), "key"
    )
    leaders = nodes.join(min_keys, "node", "left").withColumn(
        "leader", F.coalesce("least", "key")
    )
    return fingerprints, SkewAwareLookup(
        leaders.selectExpr("node", "leader", "copies AS uses"), "node"
    )


def near_duplicate_groups(
    docs: DataFrame,
    config: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, :func:`fingerprint` and ``component_id``, the smallest id in its connected component.

    Texts are never truncated. Null and empty texts get fingerprint zero and are clustered like any other. Duplicate
    rows are preserved. Rows with a null id are included, but ``component_id`` is null only if all ids in the group are.
    """
    fingerprints, leaders = _cluster_fingerprints(docs, config, id_col, text_col)
    return leaders.attach(fingerprints).select(
        F.col("key.id").alias(id_col),
        F.col("node").alias("fingerprint"),
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each of the :func:`near_duplicate_groups`, with all columns.

    Ties on id are broken by the row values, and exact duplicates are reduced to a single row.
    """
    _, leaders = _cluster_fingerprints(docs, config, id_col, text_col)
    row_num = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    # Matching the stored key type exactly and using an inner join lets the join below reuse the window's shuffle.
    key = row_key(id_col, text_col).cast(leaders.table.schema["leader"].dataType)
    deduplicated = pack_rows(docs, key).withColumn("copy", row_num).filter("copy = 1")
    return unpack_rows(
        deduplicated.join(leaders.table.selectExpr("leader AS key").distinct(), "key")
    )
