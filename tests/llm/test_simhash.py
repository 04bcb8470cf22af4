import itertools
import random
from functools import partial

import numpy as np
import pytest
import xxhash

from daypart.llm import queries, simhash
from daypart.llm.buckets import find_bucket_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_prose,
    min_component_ids,
    replace_random_words,
)
from tests.support import NO_BROADCASTS, to_multiset, make_df, settings


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups(texts):
    fingerprints = [fingerprint(text) for text in texts]
    component_ids = min_component_ids(
        len(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4,
    )
    return list(zip(fingerprints, component_ids, strict=True))


def test_query_matches_brute_force(spark, corpus_dir, corpus_texts):
    rows = collect_sorted(queries.simhash_groups(spark, corpus_dir))
    assert [(row["fingerprint"], row["component_id"]) for row in rows] == [
        (f"{bits:016x}", component_id) for bits, component_id in groups(corpus_texts)
    ]


def test_multi_tile_buckets_match_brute_force(spark):
    near_duplicates = [
        replace_random_words(generate_prose(0, 300), 1 + seed % 15, seed)
        for seed in range(400)
    ]
    texts = [
        *near_duplicates,
        *EDGE_CASE_TEXTS,
        *[generate_prose(1, 60)] * 200,
        generate_prose(2, 100_000),
    ]
    with settings(spark, NO_BROADCASTS):
        rows = collect_sorted(
            simhash.near_duplicate_groups(documents(spark, texts), tile_size=24)
        )
    expected = groups(texts)
    assert [
        (row["fingerprint"] % 2**64, row["component_id"]) for row in rows
    ] == expected
    assert 10 < len({component_id for _, component_id in expected[:400]}) < 390


def test_chain_spanning_all_bucket_tiles_forms_one_component(spark):
    def build_adjacency_matrix(step, members, n):
        nodes = members.field("node").to_numpy()
        return abs(nodes[:n, None] - nodes) == step

    rows = [(7, {"node": node}, 1) for node in [*range(300), 1000]]
    members_df = make_df(
        spark, "bucket long, member struct<node: long>, weight int", rows
    )
    component_rows = find_bucket_components(
        members_df, partial(build_adjacency_matrix, 1), tile_size=20
    ).collect()
    assert sorted(row.node for row in component_rows) == list(range(300))
    assert len({row.component for row in component_rows}) == 1


@pytest.mark.parametrize("corpus_size", [1, 10**7, 10**9, 10**12])
def test_fingerprints_within_hamming_distance_share_bucket_at_any_corpus_size(
    corpus_size,
):
    masks = simhash._bucket_masks(4, corpus_size)
    rng = random.Random(0)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)
    assert corpus_size / 2 ** min(mask.bit_count() for mask in masks) < 256


def test_pivot_pairs_differ_in_half_their_bits():
    assert {
        (a ^ b).bit_count()
        for a, b in itertools.combinations(simhash._hadamard_pivots(32), 2)
    } == {32}


def test_dedup_keeps_one_row_per_group(spark):
    a, b, c = (generate_prose(seed, 80) for seed in range(3))
    rows = [
        (5, a),
        (2, a),
        (2, a),
        (None, a),
        (3, b),
        (None, c),
        (None, c),
        (8, None),
        (9, ""),
    ]
    assert to_multiset(
        simhash.drop_near_duplicates(documents(spark, rows))
    ) == to_multiset([(2, a), (3, b), (None, c), (8, None)])


def test_dedup_with_duplicate_or_null_ids_is_order_independent(spark):
    a, b, c = (generate_prose(seed, 2000) for seed in range(3))
    near_a = replace_random_words(a, 1, 0)
    near_b = replace_random_words(b, 1, 0)
    assert [component_id for _, component_id in groups([a, near_a, b, near_b, c])] == [
        0,
        0,
        2,
        2,
        4,
    ]
    rows = [(1, a), (1, near_a), (1, c), (None, b), (None, near_b)]
    deduped = to_multiset(simhash.drop_near_duplicates(documents(spark, rows)))
    assert deduped.total() == 3
    assert (
        deduped[1, a] + deduped[1, near_a]
        == deduped[None, b] + deduped[None, near_b]
        == deduped[1, c]
        == 1
    )
    assert (
        to_multiset(simhash.drop_near_duplicates(documents(spark, rows[::-1])))
        == deduped
    )
