from collections import Counter

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, random_text
from tillhouse.llm import queries
from tillhouse.llm.corpus import WHITESPACE_PATTERN
from tillhouse.llm.exact_dedup import exact_duplicates
from tillhouse.llm.radix_trie import RadixTrie


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.text("ab", max_size=6), st.integers(0, 9), st.booleans()),
        max_size=40,
    )
)
def test_trie_key_is_either_fully_in_memory_or_fully_spilled(insertions):
    trie, spilled, owners = RadixTrie(), Counter(), {}
    for text, owner, should_spill in insertions:
        key = text.encode()
        owners.setdefault(key, []).append((owner,))
        if not trie.insert(key, (owner,), 1):
            spilled[key] += 1
        for key, _, count in trie.spill() if should_spill else ():
            spilled[key] += count
    in_memory = {key: (owner, count) for key, owner, count in trie.terminals()}
    assert in_memory == {
        key: (min(key_owners), len(key_owners))
        for key, key_owners in owners.items()
        if key not in spilled
    }
    assert all(count == len(owners[key]) for key, count in spilled.items())
    assert in_memory or not insertions


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.expected_sql("exact_copies")).fetchall()
    assert sorted(queries.exact_copies(spark, data_dir).collect()) == sorted(expected)


def test_spilling_does_not_change_results(spark):
    rows = [
        (doc_id, random_text(30, 0 if doc_id % 3 == 0 else doc_id % 100))
        for doc_id in range(600)
    ]
    group_sizes = Counter(text for _, text in rows)
    first_ids = {text: doc_id for doc_id, text in reversed(rows)}
    actual = exact_duplicates(make_documents_df(spark, rows), trie_bytes=4_000).select(
        "doc_id", "keep_id", "group_size"
    )
    assert sorted(actual.collect()) == [
        (doc_id, first_ids[text], group_sizes[text]) for doc_id, text in rows
    ]


def test_edge_case_rows(spark):
    docs = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (8, "noidatall   "), (9, "No id at all")]
    )
    actual = exact_duplicates(docs, ignore=WHITESPACE_PATTERN, prefer_longest=True)
    assert Counter(row[:4] for row in actual.collect()) == {
        (1, 3, 3, False): 1,
        (2, 3, 3, False): 1,
        (3, 3, 3, True): 1,
        (4, 4, 1, True): 1,
        (5, 5, 1, True): 1,
        (6, 6, 2, True): 2,
        (7, 7, 1, True): 2,
        (None, 8, 2, False): 1,
        (8, 8, 2, True): 1,
        (9, 9, 1, True): 1,
    }


def test_empty_input(spark):
    assert exact_duplicates(make_documents_df(spark, [])).collect() == []
