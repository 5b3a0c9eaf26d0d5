"""Tests for SimHash clustering against a brute-force pairwise comparison of fingerprints."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from firmvalue.llm import queries, simhash
from firmvalue.llm.simhash import SimHash, drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    components,
    make_documents,
    clashing_columns_preserved,
    add_typos,
    random_sentence,
    with_clashing_columns,
)
from tests.plans import physical_plan


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_clusters(rows: list[tuple], max_distance: int = 4) -> list[tuple]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= max_distance
    )
    return sorted(
        (doc_id, fingerprints[doc_id], min(group))
        for doc_id, group in components(fingerprints, edges).items()
    )


def collect_clusters(docs, config=SimHash()):
    rows = near_duplicate_groups(docs, config).orderBy("doc_id").collect()
    return [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in rows
    ]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20])
def test_bit_sliced_hamming_comparison_matches_popcount(radius):
    rng = random.Random(radius)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1)))
        for _ in range(128)
    ]
    fingerprints = (
        np.array(flip_masks, np.uint64) ^ np.uint64(rng.getrandbits(64))
    ).view(np.int64)
    probes = np.repeat(np.arange(128), 2)
    blocks = np.tile([0, 1], 128)
    all_lanes_mask = np.full(256, 2**64 - 1, np.uint64)
    match, lane = simhash.find_hamming_matches(
        simhash.to_bit_planes(fingerprints),
        fingerprints[probes],
        blocks,
        all_lanes_mask,
        radius,
    )
    expected = {
        (i, j)
        for i in range(128)
        for j in range(128)
        if (flip_masks[i] ^ flip_masks[j]).bit_count() <= radius
    }
    assert set(zip(probes[match], 64 * blocks[match] + lane)) == expected


@pytest.mark.parametrize(
    ("fingerprints", "tables"), [(10**3, 5), (10**8, 15), (10**10, 35), (10**12, 70)]
)
def test_near_duplicates_collide_in_some_hash_table_at_every_corpus_size(
    fingerprints, tables
):
    masks = simhash.build_table_masks(fingerprints, 4)
    rng = random.Random(0)
    differences = [
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000)
    ]
    assert len(masks) == tables and all(
        any(not mask & bits for mask in masks) for bits in differences
    )


def test_sample_clusters_match_brute_force(spark, tiny):
    rows = (
        queries.read_table(spark, tiny.path, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in brute_force_clusters(rows)
    ]
    assert sorted(queries.simhash_groups(spark, tiny.path).collect()) == expected


def test_handles_skew_from_exact_and_near_duplicates(spark, at_scale):
    rng = random.Random(5)
    duplicate_text = random_sentence(rng, 50)
    base_text = random_sentence(rng, 150)
    texts = [
        text
        for _ in range(120)
        for text in (
            duplicate_text,
            add_typos(rng, base_text, 2),
            random_sentence(rng, 20),
        )
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert collect_clusters(
        make_documents(spark, rows), SimHash(tile_rows=16)
    ) == brute_force_clusters(rows)


def test_clusters_edge_case_texts(spark):
    long_text = random_sentence(random.Random(6), 70_000)
    rows = list(
        enumerate(
            [
                None,
                "",
                " \t\x0b\x0c\r\n",
                "One TWO",
                "one\ntwo",
                "É\xa0é",
                "é\xa0é",
                long_text,
            ]
        )
    )
    actual = collect_clusters(make_documents(spark, rows))
    assert actual == brute_force_clusters(rows)
    assert [component for _, _, component in actual] == [0, 0, 0, 3, 3, 5, 6, 7]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids_and_clashing_columns(
    spark,
):
    rows = [
        (None, "a b"),
        (7, "a b"),
        (7, "a b"),
        (8, "a b"),
        (7, "c d"),
        (None, "e f"),
        (None, "e f"),
        (9, None),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    assert sorted(
        row.component_id or -1 for row in near_duplicate_groups(docs).collect()
    ) == [-1, -1, 7, 7, 7, 7, 7, 9]
    deduplicated_df = drop_near_duplicates(docs)
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == [
        rows[1],
        rows[4],
        rows[7],
        rows[5],
    ]
    assert clashing_columns_preserved(deduplicated_df)


def test_deduplication_shuffles_text_once(spark, tiny, at_scale):
    plan = physical_plan(
        drop_near_duplicates(queries.read_table(spark, tiny.path, "documents"))
    )
    assert len(re.findall(r"\) Exchange\nInput .*\b(?:row|text)#", plan)) == 1


def test_empty_input_yields_no_clusters(spark):
    assert collect_clusters(make_documents(spark, [])) == []
