"""Load a tokenizer file once and broadcast it to Spark tasks."""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

# Pre-tokenization pattern for byte-level BPE. The atomic group avoids backtracking.
_SPLIT_PATTERN = r"""(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
_CHUNK_CHARS = 100_000
# Safe split point: no token spans a transition from non-whitespace to whitespace.
_CHUNK_BOUNDARY = re.compile(r"(?<=\S)[ \n]")


class Vocabulary:
    """Tokenizer that produces the same IDs as the `tokenizers` library, without adding special tokens.

    Standard byte-level BPE uses `tiktoken`, which is four times as fast. Other tokenizer types, texts
    containing a special token and long chunks with no safe split point fall back to `tokenizers`.
    """

    def __init__(
        self,
        tokenizer_json: str,
        ranks: dict[bytes, int] | None,
        special_tokens: list[str],
        size: int,
    ):
        self.size = size
        self._definition = tokenizer_json
        self._specials = special_tokens
        self._fast = ranks and tiktoken.Encoding(
            "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token IDs, without truncation."""
        if not self._fast or any(token in text for token in self._specials):
            return self._encode_generally(text)
        parts, start = [np.empty(0, TOKEN_ID_DTYPE)], 0
        while start < len(text):
            boundary = _CHUNK_BOUNDARY.search(text, start + _CHUNK_CHARS)
            chunk = text[start : boundary.start() if boundary else None]
            if len(chunk) > 2 * _CHUNK_CHARS:
                parts.append(self._encode_generally(chunk))
            else:
                parts.append(self._fast.encode_to_numpy(chunk, disallowed_special=()))
            start += len(chunk)
        return np.concatenate(parts, dtype=TOKEN_ID_DTYPE)

    def decode(self, ids: np.ndarray) -> str:
        """Decode non-special token IDs to text."""
        return (self._fast or self._general).decode(ids.tolist())

    def _encode_generally(self, text: str) -> np.ndarray:
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )


def broadcast_vocabulary(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Vocabulary]:
    """Broadcast a `tokenizers` file and return a factory that builds a `Vocabulary` in a task.

    The file only needs to exist on the driver. `path` defaults to `byte_bpe_50k.json` in the
    directory set by the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text(encoding="utf-8")
    spec = json.loads(tokenizer_json)
    special_tokens = [token["content"] for token in spec["added_tokens"]]
    size = max(
        [
            len(spec["model"]["vocab"]),
            *(token["id"] + 1 for token in spec["added_tokens"]),
        ]
    )
    broadcast = spark.sparkContext.broadcast(
        (tokenizer_json, _byte_ranks(spec), special_tokens, size)
    )
    return lambda: Vocabulary(*broadcast.value)


def _byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """Map token bytes to IDs for a standard byte-level BPE with IDs in merge order, else return None."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_standard_split = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        model["type"] != "BPE"
        or spec["normalizer"]
        or not is_standard_split
        or pre_tokenizer["add_prefix_space"]
    ):
        return None
    merged_tokens = [
        "".join(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    # The file stores printable bytes as Latin-1 characters. Space and the rest map to U+0100 onwards.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    codepoint_to_byte = {256 + index: byte for index, byte in enumerate(remapped_bytes)}
    alphabet = [
        chr(code)
        for code in (*range(256), *codepoint_to_byte)
        if code not in remapped_bytes
    ]
    vocab = model["vocab"]
    if not vocab.keys() >= set(alphabet) or any(
        vocab[prev] >= vocab[curr] for prev, curr in pairwise(merged_tokens)
    ):
        return None
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): vocab[token]
        for token in alphabet + merged_tokens
    }
