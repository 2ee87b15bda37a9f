"""Encode conversations as token ids with a loss mask, and decode them back into turns.

Turns use the ChatML format `<|im_start|>role\\ntext<|im_end|>\\n`. The two special tokens have reserved
ids after the tokenizer's vocabulary, so no text can encode to them. Text is also escaped to keep the
formatted string unambiguous: `<|` becomes `<\\|`, and `<\\|` gains another backslash.
"""

import hashlib
import re
from collections.abc import Collection, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
    when,
)

from tillhouse.llm.corpus import coalesce_text, encode_utf8
from tillhouse.llm.tasks import Rows, map_rows, materialize_and_free_shuffles
from tillhouse.llm.tokens import TOKEN_ID_DTYPE, Vocabulary, broadcast_vocabulary

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_PART_SCHEMA = "conv_id long, section long, part int, whole boolean"
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_LAST_TURN = 2**63 - 1

Turn = tuple[str, str]


def escape(text: str) -> str:
    """Escape special-token syntax in `text`. Use `unescape` to restore it."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def format_conversations(
    turns: DataFrame,
    trained_roles: Collection[str] = ("assistant",),
    train_on_end: bool = False,
    section_turns: int = 256,
    part_bytes: int = 4 << 20,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return `conv_id, section, part, whole, text, input_ids, loss_mask` for `conv_id, turn, role, text`.

    Role, text and newlines are tokenized separately and placed between the special tokens, so no token
    crosses a text boundary. `input_ids` holds little-endian 32-bit integers. `loss_mask` has one byte
    per token: 1 for the text of `trained_roles` and, with `train_on_end`, their end-of-turn tokens.

    A conversation usually fits in one row, with `whole` set. Long ones are distributed across tasks in
    sections of `section_turns` turn numbers, and each section is split at turn boundaries into parts of
    about `part_bytes`. Concatenating the rows in `section, part` order gives the full conversation.

    Turns are ordered by number (nulls last), then role and text; duplicates are kept. A null role or
    text is treated as empty. Rows with a null `conv_id` form one conversation. Empty input yields no rows.
    """
    load_vocabulary = broadcast_vocabulary(turns.sparkSession, tokenizer_path)

    def format_partition(rows: Rows) -> Rows:
        vocabulary = load_vocabulary()
        for (conv_id, section, is_only_section), section_rows in groupby(
            rows, itemgetter(0, 1, 2)
        ):
            for part, (part_turns, is_last) in enumerate(
                _parts(section_rows, part_bytes)
            ):
                text, ids, mask = assemble_turns(
                    part_turns, vocabulary, trained_roles, train_on_end
                )
                is_whole = is_only_section and is_last and part == 0
                yield conv_id, section, part, is_whole, text, ids.tobytes(), mask.tobytes()

    schema = f"{_PART_SCHEMA}, text string, input_ids binary, loss_mask binary"
    return map_rows(
        _partition_by_section(turns, section_turns), format_partition, schema
    )


def assemble_turns(
    turns: list[Turn],
    vocabulary: Vocabulary,
    trained_roles: Collection[str],
    train_on_end: bool,
) -> tuple[str, np.ndarray, np.ndarray]:
    """Return the formatted text, token ids and loss mask for the given turns."""
    start_token, end_token = (
        np.array([vocabulary.size + offset], TOKEN_ID_DTYPE) for offset in range(2)
    )
    newline_ids = vocabulary.encode("\n")
    segments = []
    for role, text in turns:
        header = quote(role, safe=" ") + "\n"
        content = escape(text)
        is_trained_role = role in trained_roles
        segments += [
            (TURN_START, start_token, False),
            (header, vocabulary.encode(header), False),
            (content, vocabulary.encode(content), is_trained_role),
            (TURN_END, end_token, is_trained_role and train_on_end),
            ("\n", newline_ids, False),
        ]
    strings, ids, is_trained = zip(*segments)
    bounds = np.cumsum([0, *map(len, ids)])
    is_trained = np.array(is_trained)
    # Build the mask from a difference array: +1 where a trained segment starts, -1 where it ends.
    deltas = np.zeros(bounds[-1] + 1, np.int8)
    np.add.at(deltas, bounds[:-1][is_trained], 1)
    np.add.at(deltas, bounds[1:][is_trained], -1)
    return "".join(strings), np.concatenate(ids), np.cumsum(deltas[:-1], dtype=np.int8)


def parse_conversations(
    formatted: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return `conv_id, section, part, whole, turns, loss_text, formatted_chars`, decoding only ids and masks.

    `turns` is an array of `role, text`, and `loss_text` is all text with a mask of 1. Both are unescaped.
    """
    load_vocabulary = broadcast_vocabulary(formatted.sparkSession, tokenizer_path)

    def parse_partition(rows: Rows) -> Rows:
        vocabulary = load_vocabulary()
        for *metadata, ids, mask in rows:
            yield *metadata, *_decode_turns(
                np.frombuffer(ids, TOKEN_ID_DTYPE),
                np.frombuffer(mask, bool),
                vocabulary,
            )

    schema = f"{_PART_SCHEMA}, turns array<struct<role string, text string>>, loss_text string, formatted_chars long"
    parts = formatted.select(
        "conv_id", "section", "part", "whole", "input_ids", "loss_mask"
    )
    return map_rows(parts, parse_partition, schema)


def conversation_digests(parsed: DataFrame) -> DataFrame:
    """Return `conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars`.

    Use the digests to audit a formatted dataset against its source. `turns_sha256` covers each turn's
    role and text, each followed by a newline. SHA-256 must be computed sequentially, so the parts of a
    long conversation are streamed through a single task. No other text is shuffled.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    hash_inputs = array(array_join(lines, ""), "loss_text")
    digests = transform(hash_inputs, lambda text: sha2(text, 256))
    parts = materialize_and_free_shuffles(
        parsed.withColumns(
            {
                "n_turns": size("turns").cast("long"),
                "loss_chars": length("loss_text").cast("long"),
                "digests": when(col("whole"), digests),
                "texts": when(~col("whole"), hash_inputs),
            }
        ).drop("turns", "loss_text")
    )
    multipart = (
        parts.filter(~col("whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
    )
    schema = f"conv_id long, digests array<string>, {', '.join(f'{name} long' for name in _COUNT_COLUMNS)}"
    multipart_digests = map_rows(
        multipart.select("conv_id", "texts", *_COUNT_COLUMNS), _digest_parts, schema
    )
    return (
        parts.filter("whole")
        .select(*multipart_digests.columns)
        .union(multipart_digests)
        .select(
            "conv_id",
            "n_turns",
            col("digests")[0].alias("turns_sha256"),
            "loss_chars",
            col("digests")[1].alias("loss_sha256"),
            "formatted_chars",
        )
    )


def _partition_by_section(turns: DataFrame, section_turns: int) -> DataFrame:
    """Return `conv_id, section, alone, role, text`, with each section sorted within a single partition."""
    turn = coalesce(turns["turn"].cast("long"), lit(_LAST_TURN))
    section = call_function("div", turn, lit(section_turns)).alias("section")
    rows = turns.select(
        struct(turns["conv_id"].cast("long").alias("id")).alias("conversation"),
        section,
        turn.alias("turn"),
        coalesce_text(turns["role"]).alias("role"),
        coalesce_text(turns["text"]).alias("text"),
    )
    key_cols = ["conversation", "section"]
    sections = rows.select(*key_cols).distinct()
    single_section_flags = sections.groupBy("conversation").agg(
        (count("*") == 1).alias("alone")
    )
    return (
        rows.repartition(*key_cols)
        .join(
            sections.join(single_section_flags, "conversation").hint("shuffle_hash"),
            key_cols,
            "left",
        )
        .sortWithinPartitions(*key_cols, "turn", "role", "text")
        .select(
            "conversation.id",
            "section",
            "alone",
            encode_utf8("role"),
            encode_utf8("text"),
        )
    )


def _parts(rows: Rows, part_bytes: int) -> Iterator[tuple[list[Turn], bool]]:
    """Split a section into parts of about `part_bytes`, yielding `(turns, is_last)` for each."""
    turns, size_bytes = [], 0
    for *_, role, text in rows:
        if turns and size_bytes >= part_bytes:
            yield turns, False
            turns, size_bytes = [], 0
        turns.append((role.decode(errors="replace"), text.decode(errors="replace")))
        size_bytes += len(TURN_START) + len(role) + len(text) + len(TURN_END)
    yield turns, True


def _decode_turns(
    ids: np.ndarray, mask: np.ndarray, vocabulary: Vocabulary
) -> tuple[list[Turn], str, int]:
    starts, ends = (
        np.flatnonzero(ids == vocabulary.size + offset) for offset in range(2)
    )
    turns, loss_texts, num_chars = [], [], 0
    for start, end, next_start in zip(
        starts, ends, [*starts[1:], len(ids)], strict=True
    ):
        body_span = slice(start + 1, end)
        body = vocabulary.decode(ids[body_span])
        header, _, content = body.partition("\n")
        turns.append((unquote(header), unescape(content)))
        loss_texts.append(unescape(vocabulary.decode(ids[body_span][mask[body_span]])))
        num_chars += len(
            TURN_START + body + TURN_END + vocabulary.decode(ids[end + 1 : next_start])
        )
    return turns, "".join(loss_texts), num_chars


def _digest_parts(parts: Rows) -> Rows:
    for conv_id, conv_parts in groupby(parts, itemgetter(0)):
        digests, totals = (hashlib.sha256(), hashlib.sha256()), np.zeros(
            len(_COUNT_COLUMNS), np.int64
        )
        for _, texts, *counts in conv_parts:
            totals += counts
            for digest, text in zip(digests, texts):
                digest.update(text.encode())
        yield conv_id, [digest.hexdigest() for digest in digests], *totals.tolist()
