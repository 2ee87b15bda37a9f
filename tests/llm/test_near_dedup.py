import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    read_parquet_rows,
    random_words,
)
from tillhouse.llm import near_dedup, queries
from tillhouse.llm.near_dedup import near_duplicates, similar_pairs
from tillhouse.llm.prefixes import prefix_signatures
from tillhouse.llm.shingles import parity_bitmap


def build_shingle_sets(rows, width=5) -> dict[int, set[bytes]]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            b" ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
        } - {b""}
    return shingle_sets


def brute_force_components(rows, percent=80, width=5) -> list[tuple]:
    shingle_sets = build_shingle_sets(rows, width)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        if left_set and 100 * min(len(left_set), len(right_set)) >= percent * max(
            len(left_set), len(right_set)
        ):
            overlap = len(left_set & right_set)
            if (
                100 * overlap >= percent * (len(left_set) + len(right_set) - overlap)
                and left_id not in components[right_id]
            ):
                merged = components[left_id] | components[right_id]
                components |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    )


def collect_components(spark, rows, **options) -> list[tuple]:
    return sorted(
        row[:3]
        for row in near_duplicates(make_documents_df(spark, rows), **options).collect()
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of distinct candidate pairs verified at each step of the similarity join."""
    pair_counts = []
    original_verify = near_dedup._verified

    def verify_spy(candidates, *args):
        pair_counts.append(candidates.select("anchor", "doc_id").distinct().count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(near_dedup, "_verified", verify_spy)
    return pair_counts


def make_near_duplicate_rows(seed: int) -> list[tuple[int, str]]:
    """Generate texts by replacing, deleting and inserting words, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    word_lists = [
        random_words(length, seed + length, vocabulary=30)
        for length in (3, 6, 9, 14, 25, 40, 70, 140)
    ]
    while len(word_lists) < 300:
        words = list(rng.choice(word_lists))
        for _ in range(rng.randrange(4)):
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(3)] = random_words(
                rng.randrange(3), rng.random(), vocabulary=30
            )
        word_lists.append(words)
    return list(
        zip(rng.sample(range(-500, 500), len(word_lists)), map(" ".join, word_lists))
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_similar_sets_share_signature_that_passes_positional_filter(threshold):
    rng = random.Random(0)
    for _ in range(1500):
        union_size = rng.randrange(1, 90)
        level_by_token = {
            rng.getrandbits(62): rng.choice([1, 2, 3, 3]) for _ in range(union_size)
        }
        tokens, overlap = list(level_by_token), math.ceil(threshold * union_size)
        split_index = rng.randint(overlap, union_size)
        eligible_signatures = []
        for members in (tokens[:split_index], tokens[:overlap] + tokens[split_index:]):
            levels, sorted_tokens = np.array(
                sorted((level_by_token[token], token) for token in members)
            ).T
            signatures = prefix_signatures(
                sorted_tokens, levels, len(members), threshold, (2, 3)
            )
            eligible_signatures.append(
                {
                    signature
                    for signature, num_missing in signatures.items()
                    if len(members) - num_missing >= overlap
                }
            )
        assert eligible_signatures[0] & eligible_signatures[1]


def test_frequent_tokens_are_indexed_only_in_pairs():
    tokens = np.random.default_rng(0).integers(2**62, size=100)
    rare_signatures = prefix_signatures(
        tokens, np.full(100, 1), 100, Fraction(4, 5), (5, 10)
    )
    frequent_signatures = prefix_signatures(
        tokens, np.full(100, 6), 100, Fraction(4, 5), (5, 10)
    )
    assert list(rare_signatures) == tokens[:21].tolist()
    assert frequent_signatures and frequent_signatures.keys() <= {
        left ^ right for left, right in combinations(tokens.tolist(), 2)
    }


@pytest.mark.parametrize(
    "percent, width, class_levels", [(80, 5, (2, 4)), (60, 3, (5, 10))]
)
def test_components_match_brute_force_near_threshold(
    spark, percent, width, class_levels
):
    rows = make_near_duplicate_rows(percent)
    options = {
        "threshold": percent / 100,
        "shingle_words": width,
        "class_levels": class_levels,
    }
    assert collect_components(
        spark, rows, stripe_rows=4, chunk_bytes=5_000, **options
    ) == brute_force_components(rows, percent, width)


def test_similarity_join_returns_each_edge_between_distinct_sets_once(spark):
    rows = [
        *make_near_duplicate_rows(1),
        (600, None),
        (601, " "),
        (602, "twice"),
        (602, "twice"),
    ]
    shingle_sets = build_shingle_sets(rows)
    canonical_ids = {
        doc_id: (
            min(
                other_id
                for other_id in shingle_sets
                if shingle_sets[other_id] == shingles
            )
            if shingles
            else doc_id
        )
        for doc_id, shingles in shingle_sets.items()
    }
    expected_edges = []
    for left_id, right_id in combinations(sorted(set(canonical_ids.values())), 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        union_size = len(shingle_sets[left_id] | shingle_sets[right_id])
        if overlap and 100 * overlap >= 80 * union_size:
            expected_edges.append((left_id, right_id, overlap, overlap / union_size))

    members, edges = similar_pairs(
        make_documents_df(spark, [*rows, (None, "twice")]),
        class_levels=(2, 4),
        stripe_rows=4,
    )
    assert len(expected_edges) > 100 and sorted(edges.collect()) == expected_edges
    expected_members = [
        (doc_id, len(shingle_sets[doc_id]), canonical_ids[doc_id]) for doc_id, _ in rows
    ]
    assert Counter(row[:3] for row in members.collect()) == Counter(
        [*expected_members, (None, 1, None)]
    )


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force_components(
        read_parquet_rows(data_dir, "documents", "doc_id", "text")
    )
    assert sorted(queries.near_copies(spark, data_dir).collect()) == expected


def test_avoids_all_pairs_comparison_for_large_clusters_and_common_passages(
    spark, compared
):
    base_words = random_words(150, 1)
    edited_texts = [
        " ".join([*base_words[: i % 150], f"edit{i}", *base_words[i % 150 + 1 :]])
        for i in range(1000)
    ]
    shared_prefix_texts = [
        f"{random_text(100, 2)} {random_text(16, 10 + i)}" for i in range(1000)
    ]
    actual = collect_components(
        spark, list(enumerate(edited_texts + shared_prefix_texts))
    )
    assert [component for *_, component in actual] == [0] * 1000 + list(
        range(1000, 2000)
    )
    assert sum(compared) < 10_000


def test_bitmap_hamming_distance_is_lower_bound_on_symmetric_difference():
    rng = np.random.default_rng(0)
    for diff_size in (0, 1, 2, 30, 3000):
        shingles = rng.integers(2**64, size=100 + diff_size, dtype=np.uint64)
        left_bitmap, right_bitmap = parity_bitmap(
            shingles[: 100 + diff_size // 2]
        ), parity_bitmap(shingles[diff_size // 2 :])
        hamming_distance = sum(
            ((left ^ right) % 2**64).bit_count()
            for left, right in zip(left_bitmap, right_bitmap)
        )
        assert min(diff_size, 400) / 2 <= hamming_distance <= diff_size


def test_avoids_all_pairs_comparison_for_templated_texts(spark, compared):
    rng = random.Random(0)
    template = random_words(150, 1)
    edit_positions = [rng.sample(range(150), 3) for _ in range(800)]
    rows = [
        (
            doc_id,
            " ".join(
                f"own{doc_id}" if pos in positions else word
                for pos, word in enumerate(template)
            ),
        )
        for doc_id, positions in enumerate(edit_positions)
    ]
    assert collect_components(spark, rows) == brute_force_components(rows)
    assert sum(compared) < 10_000


def test_edge_case_rows_and_threshold_boundary(spark):
    extra_rows = [
        (8, "TWICE the\tsame row"),
        (9, random_text(59_000, 0)),
        (10, random_text(14, 1)),
        (11, random_text(12, 1)),
    ]
    extra_rows += [
        (12, random_text(13, 2)),
        (13, random_text(11, 2)),
        (14, "É"),
        (15, "é"),
        (16, "no id at all"),
    ]
    actual = near_duplicates(
        make_documents_df(spark, EDGE_CASE_ROWS + extra_rows)
    ).collect()
    assert Counter(row[:4] for row in actual) == Counter(
        [
            (1, 0, 1, True),
            (2, 0, 2, True),
            (3, 0, 3, True),
            (4, 1, 4, True),
            (None, 1, None, True),
        ]
        + [
            (5, 59_996, 5, True),
            (9, 58_996, 5, False),
            (7, 1, 7, True),
            (7, 1, 7, True),
        ]
        + [
            (6, 1, 6, True),
            (6, 1, 6, True),
            (8, 1, 6, False),
            (10, 10, 10, True),
            (11, 8, 10, False),
        ]
        + [
            (12, 9, 12, True),
            (13, 7, 13, True),
            (14, 1, 14, True),
            (15, 1, 15, True),
            (16, 1, 16, True),
        ]
    )


def test_empty_input(spark):
    assert collect_components(spark, []) == []
    assert [df.collect() for df in similar_pairs(make_documents_df(spark, []))] == [
        [],
        [],
    ]
