"""Prefix filtering with token combinations, based on Wang et al., "Local Similarity Search for
Unstructured Text" (2016).

Tokens are processed in ascending frequency order. A rare token is a signature by itself; frequent
tokens are combined into pairs or triples, which are far more selective. Given c tokens combined k at
a time, a set that shares no combination is missing at least c - k + 1 of them. The prefix is extended
until the total missing count exceeds what the similarity threshold allows, so two similar sets always
share a signature.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np


def prefix_signatures(
    shared_tokens: np.ndarray,
    levels: np.ndarray,
    size: int,
    threshold: Fraction,
    class_levels: Sequence[int],
) -> dict[int, int]:
    """Return a set's prefix signatures, each mapped to a lower bound on missing tokens.

    The bound applies to any candidate set that shares no earlier signature.

    The set has `size` tokens; `shared_tokens` lists those that also occur in other sets, in global
    order. Tokens whose frequency level reaches the first of `class_levels` are combined in pairs,
    those that reach the second in triples, and so on.

    To keep the number of combinations proportional to the set size, each class is hashed into groups
    and tokens are only combined within a group. The group count depends on the smaller set's size
    rounded down to a power of two, so signatures are generated once for each such power that a
    matching pair can have.
    """
    min_overlap = math.ceil(threshold * size)
    tokens = shared_tokens.tolist()
    widths = (1 + np.searchsorted(class_levels, levels, side="right")).tolist()
    signatures: dict[int, int] = {}
    for power in range(min_overlap.bit_length() - 1, size.bit_length()):
        num_groups = _group_count(1 << power, threshold, len(class_levels))
        batches = _iter_token_signatures(
            tokens, widths if num_groups else [1] * len(tokens), num_groups
        )
        for num_missing, batch in zip(
            range(size - len(tokens), size - min_overlap + 1), batches
        ):
            for signature in batch:
                signatures[signature] = min(
                    num_missing, signatures.get(signature, num_missing)
                )
    return signatures


def _group_count(size: int, threshold: Fraction, num_classes: int) -> int:
    """Return a group count that targets a few prefix tokens per group, capped so every prefix can complete."""
    overhead_per_group = max(num_classes * (num_classes + 1) // 2, 1)
    max_groups = (math.ceil(threshold * size) - 1) // overhead_per_group
    return min(max_groups, max(1, math.floor((1 - threshold) * size * 2 / 3)))


def _iter_token_signatures(
    tokens: list[int], widths: list[int], num_groups: int
) -> Iterator[list[int]]:
    """Yield the new signatures for each token, skipping tokens that do not complete a combination."""
    tokens_by_group = defaultdict(list)
    for token, width in zip(tokens, widths):
        if width == 1:
            yield [token]
            continue
        group = tokens_by_group[width, token % num_groups]
        if len(group) >= width - 1:
            yield [
                reduce(xor, others, token) for others in combinations(group, width - 1)
            ]
        group.append(token)
