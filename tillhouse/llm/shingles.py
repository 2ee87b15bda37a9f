"""Build each document's set of word shingles, ordered by document frequency."""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from tillhouse.llm.corpus import DOC_KEY, encode_utf8
from tillhouse.llm.tasks import (
    Rows,
    arrow_schema,
    batches_to_rows,
    rows_to_table,
    materialize_and_free_shuffles,
)
from tillhouse.session import shuffle_partitions

BITMAP_WORDS = 8

_FREQUENCY_REQUEST_SCHEMA = "chunk long, bucket long, prints binary, counts binary"
_FREQUENCY_RESPONSE_SCHEMA = "chunk long, bucket long, prints binary, levels binary"
_PROFILE_SCHEMA = "doc_id long, text_hash long, size long, digest binary, shared binary, levels binary, bitmap array<long>"
# An odd number with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words has one shingle, and a text without words has none.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    num_shingles = max(len(word_hashes) - width, 0) + 1
    hashes = word_hashes[:num_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + num_shingles]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def parity_bitmap(shingles: np.ndarray) -> list[int]:
    """Return a bitmap of `BITMAP_WORDS` 64-bit integers, built by toggling one bit per shingle.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference. See Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise
    Operations" (2017).
    """
    num_bits = 64 * BITMAP_WORDS
    flip_counts = np.bincount(
        (shingles % np.uint64(num_bits)).astype(np.intp), minlength=num_bits
    )
    return np.packbits(flip_counts & 1).view(np.int64).tolist()


def shingle_profiles(
    docs: DataFrame, width: int, threshold: Fraction, chunk_bytes: int
) -> DataFrame:
    """Return `doc_id, text_hash, size, digest, shared, levels, bitmap` for `doc_id, text_hash, text`.

    `size` is the document's shingle count and `digest` is a hash of its shingle set. `shared` lists
    the shingles that also occur in other documents, rarest first, `levels` holds floor(log2) of their
    document frequencies, and `bitmap` is their `parity_bitmap`. The last four columns are null when
    too few shingles are shared for any similarity to reach `threshold`.

    Frequencies are counted over all documents without exploding to one row per shingle. Documents are
    hash-partitioned into chunks of about `chunk_bytes`, and shingles into a similar number of buckets.
    Each chunk sends each bucket one packed list of 32-bit fingerprints with pre-aggregated counts, so
    even a very frequent shingle is sent only once per chunk. The bucket returns the fingerprints seen
    more than once. A rare fingerprint collision inflates a shingle's frequency equally for all
    documents, so it does not affect correctness.
    """
    total_bytes = docs.agg(F.sum(octet_length("text") + 64)).first()[0] or 0
    num_chunks = max(
        shuffle_partitions(docs.sparkSession), math.ceil(total_bytes / chunk_bytes)
    )
    shift = np.uint64(32 - num_chunks.bit_length())
    request_schema, response_schema, profile_schema = map(
        arrow_schema,
        (_FREQUENCY_REQUEST_SCHEMA, _FREQUENCY_RESPONSE_SCHEMA, _PROFILE_SCHEMA),
    )

    def build_requests(chunk: pa.Table) -> pa.Table:
        shingle_sets = [
            shingle_set(text, width) for (text,) in _iter_table_rows(chunk, "text")
        ]
        return rows_to_table(
            _build_frequency_requests(
                chunk["chunk"][0].as_py(), np.concatenate(shingle_sets) >> shift
            ),
            request_schema,
        )

    def count_frequencies(bucket: pa.Table) -> pa.Table:
        return rows_to_table(
            _build_frequency_responses(
                list(_iter_table_rows(bucket, *request_schema.names))
            ),
            response_schema,
        )

    def build_profiles(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        frequencies = _FrequencyLookup(
            _iter_table_rows(responses, "bucket", "prints", "levels")
        )
        profiles = []
        for *doc_key, text in _iter_table_rows(chunk, *DOC_KEY, "text"):
            shingles = shingle_set(text, width)
            profiles.append(
                (
                    *doc_key,
                    *_build_profile(
                        shingles, frequencies.levels(shingles >> shift), threshold
                    ),
                )
            )
        return rows_to_table(profiles, profile_schema)

    chunk_id = pmod(xxhash64(*DOC_KEY), lit(num_chunks)).alias("chunk")
    by_chunk = docs.select(chunk_id, *DOC_KEY, encode_utf8("text")).groupBy("chunk")
    responses = (
        by_chunk.applyInArrow(build_requests, _FREQUENCY_REQUEST_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(count_frequencies, _FREQUENCY_RESPONSE_SCHEMA)
    )
    return materialize_and_free_shuffles(
        by_chunk.cogroup(responses.groupBy("chunk")).applyInArrow(
            build_profiles, _PROFILE_SCHEMA
        )
    )


def _iter_table_rows(table: pa.Table, *columns: str) -> Rows:
    return batches_to_rows(table.select(columns).to_batches())


def _build_frequency_requests(chunk_id: int, fingerprints: np.ndarray) -> Rows:
    """Yield one request per bucket. A fingerprint's high bits select the bucket; only the low 32 are sent."""
    fingerprints, counts = np.unique(fingerprints, return_counts=True)
    bucket_ids = (fingerprints >> np.uint64(32)).astype(np.int64)
    low_bits = fingerprints.astype(np.uint32)
    counts = counts.astype(np.uint32)
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(bucket_ids, prepend=-1)), len(bucket_ids)]
    ):
        yield chunk_id, int(bucket_ids[start]), low_bits[start:end].tobytes(), counts[
            start:end
        ].tobytes()


def _build_frequency_responses(requests: list[tuple]) -> Rows:
    chunk_ids, bucket_ids, packed_fingerprints, counts = zip(*requests)
    fingerprints = np.frombuffer(b"".join(packed_fingerprints), np.uint32)
    _, inverse_indices = np.unique(fingerprints, return_inverse=True)
    frequencies = np.bincount(
        inverse_indices, np.frombuffer(b"".join(counts), np.uint32)
    )
    levels = np.log2(frequencies).astype(np.uint8)[inverse_indices]
    offsets = np.cumsum([0, *map(len, packed_fingerprints)]) // fingerprints.itemsize
    for chunk_id, bucket_id, (start, end) in zip(
        chunk_ids, bucket_ids, pairwise(offsets)
    ):
        shared_indices = start + np.flatnonzero(levels[start:end])
        if len(shared_indices):
            yield chunk_id, bucket_id, fingerprints[shared_indices].tobytes(), levels[
                shared_indices
            ].tobytes()


class _FrequencyLookup:
    """A lookup from fingerprint to frequency level, built from the responses for one chunk."""

    def __init__(self, responses: Rows):
        responses = sorted(responses)
        fingerprints = [
            np.frombuffer(low_bits, np.uint32) + np.uint64(bucket_id << 32)
            for bucket_id, low_bits, _ in responses
        ]
        # A sentinel larger than every fingerprint keeps binary search results in bounds.
        self._fingerprints = np.concatenate(
            [*fingerprints, np.array([2**64 - 1], np.uint64)]
        )
        self._levels = np.frombuffer(
            b"".join(levels for *_, levels in responses) + b"\0", np.uint8
        )

    def levels(self, fingerprints: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._fingerprints, fingerprints)
        return self._levels[indices] * (self._fingerprints[indices] == fingerprints)


def _build_profile(
    shingles: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> tuple:
    num_shared = np.count_nonzero(levels)
    if (
        not num_shared
        or num_shared * threshold.denominator < len(shingles) * threshold.numerator
    ):
        return len(shingles), None, None, None, None
    order = np.argsort(levels, kind="stable")[-num_shared:]
    digest = xxhash.xxh3_128_digest(shingles.tobytes())
    return (
        len(shingles),
        digest,
        shingles[order].tobytes(),
        levels[order].tobytes(),
        parity_bitmap(shingles[order]),
    )
