import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    physical_plan,
    random_text,
    read_parquet_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.packing import (
    Piece,
    assemble_sequences,
    solve_subset_sum,
    pack_sequences,
    pack_documents,
)
from tillhouse.llm.tokens import broadcast_vocabulary


def packed_piece_lengths(
    lengths, capacity, max_slack, pool_pieces=100
) -> list[list[int]]:
    pieces = (Piece(i, length, 0, np.zeros(length)) for i, length in enumerate(lengths))
    return [
        [len(piece.ids) for piece in sequence]
        for sequence in pack_sequences(pieces, capacity, max_slack, pool_pieces)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=12), st.integers(0, 100))
def test_subset_sum_solution_is_optimal(lengths, capacity):
    reachable_sums = {0}
    for length in lengths:
        reachable_sums |= {
            total + length for total in reachable_sums if total + length <= capacity
        }
    solution = solve_subset_sum(Counter(lengths).items(), capacity)
    assert sum(solution.elements()) == max(reachable_sums) and solution <= Counter(
        lengths
    )


def test_fills_sequences_where_greedy_longest_first_would_leave_padding():
    assert packed_piece_lengths([5, 4, 4, 3, 2, 2], 10, max_slack=10) == [
        [5, 2, 3],
        [4, 2, 4],
    ]


def test_splits_piece_only_when_padding_would_exceed_max_slack():
    assert packed_piece_lengths([6, 6, 6], 10, max_slack=4) == [[6], [6], [6]]
    assert packed_piece_lengths([6, 6, 6], 10, max_slack=1) == [[6, 4], [6, 2]]
    assert {
        sum(sequence)
        for sequence in packed_piece_lengths([7] * 100, 10, max_slack=0, pool_pieces=1)
    } == {10}


def test_fast_encoder_matches_reference_tokenizer(spark, tokenizer):
    vocabulary = broadcast_vocabulary(spark)()
    characters = [
        chr(code_point) for code_point in (*range(0x3000), *range(0xE000, 0x20000, 7))
    ]
    samples = [
        "".join(f"a{c}'s 1{c}  {c}.\n" for c in characters),
        random_text(40_000, 0).replace("1 ", "1 \n  "),
    ]
    samples += ["", " " * 300_000, "a <|endoftext|> b"]
    for text in samples:
        assert (
            vocabulary.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_supports_other_tokenizer_types(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = (
        Tokenizer.from_file(path).encode("Some  Words", add_special_tokens=False).ids
    )
    assert (
        broadcast_vocabulary(spark, path)().encode("Some  Words").tolist() == expected
    )


def test_query_packs_every_token_once_with_low_padding(spark, data_dir, tokenizer):
    packed = queries.packed_pieces(spark, data_dir)
    pieces_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in sorted(packed.collect()):
        pieces_by_doc[piece.doc_id].append(piece)
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for doc_id, text in read_parquet_rows(data_dir, "documents", "doc_id", "text"):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        start = 0
        for piece in pieces_by_doc[doc_id]:
            assert piece[1:5] == (
                start,
                piece.length,
                zlib.crc32(token_ids[start : start + piece.length]),
                len(token_ids),
            )
            start += piece.length
        assert start == len(token_ids)
    padding = 0
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert (*offsets, sum(lengths)) == (0, *accumulate(lengths)) and sum(
            lengths
        ) <= 1024
        padding += 1024 - sum(lengths)
    assert padding < 0.005 * 1024 * len(spans_by_sequence)
    assert "Exchange" not in physical_plan(packed)


def test_padded_sequences_contain_all_tokens_from_edge_case_rows(spark, tokenizer):
    pieces = pack_documents(
        make_documents_df(spark, EDGE_CASE_ROWS), capacity=512, end_id=60_000
    )
    sequences = assemble_sequences(pieces, capacity=512, pad_id=-1).collect()
    assert {len(row.input_ids) for row in sequences} == {512}
    token_counts = Counter(
        token for row in sequences for token in row.input_ids[: sum(row.piece_lengths)]
    )
    assert token_counts == Counter(
        token
        for _, text, _ in EDGE_CASE_ROWS
        for token in [*tokenizer.encode(text or "").ids, 60_000]
    )


def test_empty_input(spark):
    assert (
        assemble_sequences(pack_documents(make_documents_df(spark, []))).collect() == []
    )
