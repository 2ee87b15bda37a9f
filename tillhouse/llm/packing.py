"""Packing of tokenized documents into fixed-length sequences using the minimum bin slack heuristic."""

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, spark_partition_id, struct

from tillhouse.llm.corpus import DOC_KEY, select_texts, encode_utf8
from tillhouse.llm.tasks import Rows, map_rows
from tillhouse.llm.tokens import TOKEN_ID_DTYPE, Vocabulary, broadcast_vocabulary

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> "Piece":
        return self._replace(start=self.start + start, ids=self.ids[start:end].copy())


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 0,
    max_slack: int = 8,
    pool_pieces: int = 8192,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id, start, length, ids, doc_tokens, sequence_id, offset` for every piece.

    Each document is tokenized and terminated with the EOS token `end_id`; `ids` stores a piece's token
    ids as little-endian 32-bit integers. Full chunks of `capacity` tokens become their own sequences,
    and each document's remainder is buffered in a pool of `pool_pieces` pieces. A sequence starts with
    the longest buffered piece, and a subset-sum search adds those that best fill it. An extra piece is
    split to fill the gap only if more than `max_slack` positions would be unused, so at most one
    sequence per task has more padding than that.

    Requires no shuffle. Each task packs its own partition in id order, so task retries produce the
    same sequences. Sequence ids are unique but not consecutive.

    Null or empty text produces only `end_id`. Every row is packed, including duplicates and rows with
    a null id. Empty input produces an empty result.
    """
    if capacity < 1 or pool_pieces < 1 or max_slack < 0:
        raise ValueError(
            "The capacity and the pool must be positive, and the slack not negative"
        )
    load_vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def pack_partition(rows: Rows) -> Rows:
        for partition_id, partition_rows in groupby(rows, itemgetter(0)):
            documents = _tokenize_documents(partition_rows, load_vocabulary(), end_id)
            sequences = pack_sequences(documents, capacity, max_slack, pool_pieces)
            for sequence_id, sequence in enumerate(sequences, partition_id << 32):
                offset = 0
                for doc_id, doc_tokens, start, token_ids in sequence:
                    yield doc_id, start, len(
                        token_ids
                    ), token_ids.tobytes(), doc_tokens, sequence_id, offset
                    offset += len(token_ids)

    sorted_docs = select_texts(docs, id_col, text_col).sortWithinPartitions(*DOC_KEY)
    input_df = sorted_docs.select(
        spark_partition_id().alias("task"), "doc_id", encode_utf8("text")
    )
    return map_rows(input_df, pack_partition, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return `sequence_id, input_ids, piece_lengths`, with the pieces concatenated and padded to `capacity`."""

    def concat_and_pad(rows: Rows) -> Rows:
        for sequence_id, parts in rows:
            token_ids = np.frombuffer(b"".join(parts), TOKEN_ID_DTYPE).tolist()
            piece_lengths = [len(part) // TOKEN_ID_DTYPE.itemsize for part in parts]
            yield sequence_id, token_ids + [pad_id] * (
                capacity - len(token_ids)
            ), piece_lengths

    sorted_parts = sort_array(collect_list(struct("offset", "ids")))["ids"].alias(
        "parts"
    )
    grouped = pieces.groupBy("sequence_id").agg(sorted_parts)
    return map_rows(
        grouped,
        concat_and_pad,
        "sequence_id long, input_ids array<int>, piece_lengths array<int>",
    )


def pack_sequences(
    documents: Iterable[Piece], capacity: int, max_slack: int, pool_pieces: int
) -> Iterator[list[Piece]]:
    """Yield each packed sequence as a list of pieces."""
    pool = _PiecePool()
    for document in documents:
        for start in range(0, len(document.ids), capacity):
            piece = document.part(start, start + capacity)
            if len(piece.ids) == capacity:
                yield [piece]
            else:
                pool.add(piece)
        while pool.pieces > pool_pieces and pool.tokens >= capacity:
            yield pool.take_window(capacity, max_slack)
    while pool.pieces:
        yield pool.take_window(capacity, max_slack)


def solve_subset_sum(length_counts: Iterable[tuple[int, int]], target: int) -> Counter:
    """Return the piece counts by length whose total is closest to `target` without exceeding it.

    `length_counts` contains `(length, count)` pairs; earlier lengths are preferred. Bit s of the bitset
    is set if the lengths seen so far can sum to s. The search stops early once `target` is reachable.
    """
    reachable = 1
    mask = (2 << target) - 1
    history = []
    for length, count in length_counts:
        history.append((length, reachable))
        for _ in range(min(count, target // length)):
            reachable |= (reachable << length) & mask
        if reachable >> target:
            break
    selected_counts = Counter()
    remaining = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not (prev_reachable >> remaining) & 1:
            selected_counts[length] += 1
            remaining -= length
    return selected_counts


class _PiecePool:
    """Buffer of pieces not yet packed, indexed by length."""

    def __init__(self):
        self.pieces = self.tokens = 0
        self._lengths: list[int] = []
        self._by_length: dict[int, list[Piece]] = {}

    def add(self, piece: Piece) -> None:
        length = len(piece.ids)
        if length not in self._by_length:
            insort(self._lengths, length)
        self._by_length.setdefault(length, []).append(piece)
        self.pieces, self.tokens = self.pieces + 1, self.tokens + length

    def take_window(self, capacity: int, max_slack: int) -> list[Piece]:
        sequence = [self._take(self._lengths[-1])]
        slack = capacity - len(sequence[0].ids)
        candidate_lengths = reversed(
            self._lengths[: bisect_right(self._lengths, slack)]
        )
        for length in solve_subset_sum(
            ((n, len(self._by_length[n])) for n in candidate_lengths), slack
        ).elements():
            sequence.append(self._take(length))
            slack -= length
        if slack > max_slack and self.pieces:
            piece_to_split = self._take(self._lengths[-1])
            sequence.append(piece_to_split.part(0, slack))
            self.add(piece_to_split.part(slack))
        return sequence

    def _take(self, length: int) -> Piece:
        piece = self._by_length[length].pop()
        if not self._by_length[length]:
            del (
                self._by_length[length],
                self._lengths[bisect_right(self._lengths, length) - 1],
            )
        self.pieces, self.tokens = self.pieces - 1, self.tokens - length
        return piece


def _tokenize_documents(
    rows: Rows, vocabulary: Vocabulary, end_id: int
) -> Iterator[Piece]:
    eos = np.array([end_id], TOKEN_ID_DTYPE)
    for _, doc_id, text in rows:
        token_ids = np.concatenate(
            [vocabulary.encode(text.decode(errors="replace")), eos]
        )
        yield Piece(doc_id, len(token_ids), 0, token_ids)
