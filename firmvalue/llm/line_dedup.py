"""Remove exact and near-duplicate lines across a corpus, such as menus, footers, notices and copied text.

Near duplicates are found with a partition-based edit distance join (Li, Deng, Wang and Feng, "Pass-Join", 2011). Each
line has ``max_edits + 1`` segments, so any near duplicate contains one of them unchanged, at almost the same position.
Candidate generation shuffles only hashes; text is fetched and verified for the few lines that share a segment.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmvalue.llm.arrays import (
    CHUNK_BYTES,
    sizes_to_offsets,
    to_code_points,
    offsets_to_parent_indices,
    make_chunked_udf,
    iter_chunk_slices,
)
from firmvalue.llm.buckets import link_within_buckets
from firmvalue.llm.components import UnionFind, min_over_component
from firmvalue.llm.edit_distance import MAX_LIMIT, EditDistanceMatcher
from firmvalue.llm.frames import pack_rows, row_key, store, unpack_rows, sanitize_text
from firmvalue.llm.lookup import SkewAwareLookup

_PAIRS_PER_BATCH = 2**14


@dataclass(frozen=True)
class LineMatching:
    """Settings for matching duplicate lines. Leading and trailing spaces, tabs and carriage returns are ignored.

    Lines of at least ``min_length`` characters match within ``max_edits`` edits. Shorter lines must match exactly, as
    that many edits would change their meaning. ``tile_rows`` limits the work per task and does not affect the result.
    """

    max_edits: int = 3
    min_length: int = 32
    tile_rows: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits <= min(MAX_LIMIT, self.min_length - 1):
            raise ValueError(
                f"max_edits must be from 0 to {MAX_LIMIT}, and less than min_length"
            )


def _trim_line(line: Column) -> Column:
    """Trim spaces, tabs and carriage returns. ``btrim`` reads the whole line, so prefer the cheaper ``trim``."""
    trimmed = F.trim(line)
    needs_btrim = (
        trimmed.startswith("\t")
        | trimmed.startswith("\r")
        | trimmed.endswith("\t")
        | trimmed.endswith("\r")
    )
    return F.when(needs_btrim, F.btrim(line, F.lit(" \t\r"))).otherwise(trimmed)


def _explode_lines(split_docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its location (``place``) and a 128-bit ``digest``."""
    return (
        split_docs.select("key", F.posexplode("lines").alias("line_no", "line"))
        .select(
            F.struct("key", "line_no").alias("place"),
            _trim_line(F.col("line")).alias("line"),
        )
        .filter("line != ''")
        .withColumn(
            "digest",
            F.struct(
                F.xxhash64("line").alias("high"),
                F.xxhash64(F.lit(1), "line").alias("low"),
            ),
        )
    )


def _segment_width(length: Column, num_segments: int) -> Column:
    """Return ``length / num_segments`` rounded down to three significant bits, so similar lengths share an index."""
    width = (length / num_segments).cast("int")
    step = F.pow(2, F.greatest(F.length(F.bin(width)) - 3, F.lit(0))).cast("int")
    return width - width % step


def _substring_keys(width: Column, max_edits: int) -> Column:
    """Return the index keys of a line's segments at this width, followed by the probe keys of shifted substrings.

    A near duplicate has an unchanged segment with no more edits than segments before it, and likewise after it. Each
    segment is positioned from the nearer end of the line, so its shift is at most the number of segments on that side.
    """
    index_keys, probe_keys = [], []
    for segment in range(max_edits + 1):
        segments_after = max_edits - segment
        start = (
            segment * width
            if segment <= segments_after
            else F.col("length") - (segments_after + 1) * width
        )
        max_shift = min(segment, segments_after)
        for shift in range(-max_shift, max_shift + 1):
            key = F.xxhash64(
                F.lit(segment), F.col("line").substr(start + shift + 1, width)
            )
            (probe_keys if shift else index_keys).append(key)
    return F.array(*index_keys, *probe_keys)


def _distinct_lines(occurrences: DataFrame, config: LineMatching) -> DataFrame:
    """Return one ``node`` per distinct line with its ``first`` location, ``copies`` and ``buckets``, but no text."""
    max_edits = config.max_edits
    length = F.col("length")
    min_match_length = F.greatest(length - max_edits, F.lit(config.min_length))
    widths = {
        "width": _segment_width(length, max_edits + 1),
        "narrower": _segment_width(min_match_length, max_edits + 1),
    }
    narrower_keys = F.when(
        F.expr("narrower < width"), _substring_keys(F.col("narrower"), max_edits)
    ).otherwise(F.array())
    buckets = F.array_union(_substring_keys(F.col("width"), max_edits), narrower_keys)
    return store(
        occurrences.withColumn("length", F.length("line"))
        .withColumns(widths)
        .select(
            "digest",
            "place",
            F.when(length >= config.min_length, buckets).alias("buckets"),
        )
        .groupBy("digest")
        .agg(
            F.min("place").alias("first"),
            F.count("*").alias("copies"),
            F.any_value("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_candidate_lines(lines: DataFrame, config: LineMatching) -> DataFrame:
    """Find lines that share index ``buckets``. Oversized buckets are omitted and set the ``crowded`` flag instead."""
    entries = lines.select("node", F.posexplode("buckets").alias("position", "bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(
            F.count("*").alias("uses"),
            F.bool_or(F.col("position") <= config.max_edits).alias("indexed"),
        )
        .filter("uses > 1 AND indexed")
        .select("bucket", "uses", (F.col("uses") > config.tile_rows).alias("crowded"))
    )
    hits_by_node = (
        SkewAwareLookup(shared_buckets, "bucket")
        .attach(entries, hashed=True)
        .groupBy("node")
    )
    candidates = hits_by_node.agg(
        F.expr("collect_list(IF(crowded, NULL, bucket)) AS buckets"),
        F.expr("bool_or(crowded) AS crowded"),
    )
    return store(
        lines.select("node", "copies", "first.*").join(
            candidates.hint("shuffle_hash"), "node"
        )
    )


def _with_line_text(candidates: DataFrame, split_docs: DataFrame) -> DataFrame:
    """Fetch each candidate's ``line`` text from the document where it first occurs."""
    joined = split_docs.join(candidates.hint("shuffle_hash"), "key")
    line = _trim_line(F.col("lines")[F.col("line_no")])
    return joined.select(
        "node", "copies", "buckets", "crowded", line.alias("line")
    ).dropDuplicates(["node"])


def _alphabet_keys(lines: pa.Array, max_edits: int) -> pa.Array:
    """Compute blocking keys that split an oversized bucket (e.g. templated lines) without separating near duplicates.

    The alphabet is partitioned into groups, and each key hashes the line's characters from one group. An edit affects
    at most two groups, so near duplicates share at least one key.
    """
    num_groups = 2 * max_edits + 1

    def compute_keys(line: str) -> list[int]:
        code_points = to_code_points(line)
        group_ids = code_points % num_groups
        return [
            xxhash.xxh64_intdigest(code_points[group_ids == group].tobytes(), group)
            >> 1
            for group in range(num_groups)
        ]

    return pa.array(
        [compute_keys(line) if line else [] for line in lines.to_pylist()],
        pa.list_(pa.int64()),
    )


def _link_similar_lines(
    rows: pa.RecordBatch, tile_ends: np.ndarray, forest: UnionFind, max_edits: int
) -> None:
    """Union the near duplicates in each tile, skipping pairs that fail the length filter or are already connected."""
    tile_offsets = np.append(0, np.unique(tile_ends))
    tile_bytes = np.add.reduceat(
        pc.binary_length(rows["line"]).to_numpy(), tile_offsets[:-1]
    )
    for tiles in iter_chunk_slices(tile_bytes, CHUNK_BYTES):
        start = tile_offsets[tiles.start]
        stop = tile_offsets[tiles.stop]
        matcher = EditDistanceMatcher(rows["line"][start:stop].to_pylist(), max_edits)
        sort_keys = (tile_ends[start:stop] << 32) + matcher.lengths
        order = np.argsort(sort_keys, kind="stable")
        pair_counts = (
            np.searchsorted(
                sort_keys[order], sort_keys[order] + max_edits, side="right"
            )
            - np.arange(len(order))
            - 1
        )
        for chunk in iter_chunk_slices(pair_counts, _PAIRS_PER_BATCH):
            pair_offsets = sizes_to_offsets(pair_counts[chunk])
            left = offsets_to_parent_indices(pair_offsets)
            right = left + 1 + np.arange(len(left)) - pair_offsets[left]
            shorter = order[chunk.start + left]
            longer = order[chunk.start + right]
            should_link = forest.apart(start + longer, start + shorter)
            should_link[should_link] = matcher.within_limit(
                longer[should_link], shorter[should_link]
            )
            forest.unite(start + longer[should_link], start + shorter[should_link])


def _find_near_duplicate_edges(
    lines: DataFrame, split_docs: DataFrame, config: LineMatching
) -> DataFrame:
    alphabet_keys_udf = make_chunked_udf(
        lambda: partial(_alphabet_keys, max_edits=config.max_edits), "array<long>"
    )
    buckets = F.concat(
        "buckets", alphabet_keys_udf(F.when(F.col("crowded"), F.col("line")))
    )
    candidates = store(
        _with_line_text(_find_candidate_lines(lines, config), split_docs).withColumn(
            "buckets", buckets
        )
    )
    bucket_members = candidates.select(
        "node", "copies", "line", F.explode("buckets").alias("bucket")
    )
    return link_within_buckets(
        bucket_members,
        partial(_link_similar_lines, max_edits=config.max_edits),
        config.tile_rows,
    )


def _find_lines_to_remove(
    split_docs: DataFrame, config: LineMatching
) -> SkewAwareLookup:
    """Build a lookup from document ``key`` to ``removed_lines``: all but the first occurrence in each cluster."""
    occurrences = _explode_lines(split_docs)
    lines = _distinct_lines(occurrences, config)
    cluster_minima = min_over_component(
        lines, _find_near_duplicate_edges(lines, split_docs, config), "first"
    )
    duplicates = (
        lines.join(cluster_minima, "node", "left")
        .filter("copies > 1 OR least < first")
        .selectExpr(
            "digest",
            "coalesce(least, first) AS kept",
            "coalesce(least, first) = first AS exact",
            "copies AS uses",
        )
    )
    removal = F.expr(
        "struct(place.line_no, exact, kept.key.id AS kept_id, kept.line_no AS kept_line_no)"
    )
    removals = (
        SkewAwareLookup(duplicates, "digest")
        .attach(occurrences, hashed=True)
        .filter("place != kept")
        .groupBy(F.col("place.key").alias("key"))
        .agg(
            F.sort_array(F.collect_set(removal)).alias("removed_lines"),
            F.count("*").alias("found"),
        )
    )
    return SkewAwareLookup(
        removals.selectExpr(
            "key", "removed_lines", "found DIV size(removed_lines) AS uses"
        ),
        "key",
    )


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    # Bind the split to a lambda variable so it runs once. As a column, a later filter would re-evaluate it per line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]


def remove_duplicate_lines(
    docs: DataFrame,
    config: LineMatching = LineMatching(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping every row of ``docs`` and adding a ``removed_lines`` column.

    Texts are split on line feeds. Matching lines are clustered transitively, and only the first occurrence in each
    cluster is kept, ordered by id (nulls last) and then by line number. Each ``removed_lines`` entry has a zero-based
    ``line_no``, the ``kept_id`` and ``kept_line_no`` of the retained line, and whether it is an ``exact`` copy of it.

    Blank lines are kept, so null and empty texts are unchanged. Texts and lines are never truncated for comparison.
    Rows that share an id are ordered by a hash of their text; if the texts are equal too, they are treated as one
    document and get the same result.
    """
    key = row_key(id_col, text_col)
    removals = _find_lines_to_remove(
        docs.select(
            key.alias("key"), F.split(sanitize_text(text_col), "\n").alias("lines")
        ),
        config,
    )
    text = F.col("row")[text_col]
    removed = F.col("removed_lines")
    return unpack_rows(
        removals.attach(pack_rows(docs, key), "left", hashed=True),
        **{
            text_col: F.when(removed.isNull(), text).otherwise(
                _drop_lines(text, removed["line_no"])
            )
        },
        removed_lines=F.coalesce(removed, F.array()),
    )
