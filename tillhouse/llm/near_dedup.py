"""Exact Jaccard similarity join over word shingles, returning similar pairs or near-duplicate clusters."""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrays_zip,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import DOC_KEY, select_texts
from tillhouse.llm.prefixes import prefix_signatures
from tillhouse.llm.shingles import BITMAP_WORDS, shingle_profiles
from tillhouse.llm.tasks import Rows, map_rows, materialize_and_free_shuffles
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import empty_frame
from tillhouse.operators.joins import salted_lookup_join


class SimilarPairs(NamedTuple):
    """Similarity join result. Documents with identical shingle sets form a class, identified by its smallest id."""

    members: DataFrame
    """`doc_id, n_shingles, class_id, text_hash` for every row."""

    links: DataFrame
    """`class_id, other_id, shared_shingles, similarity` for each pair of similar classes, smaller id first."""


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    class_levels: Sequence[int] = (5, 10),
    stripe_rows: int = 128,
    chunk_bytes: int = 8 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, kept, text_hash` for every row.

    Two documents match if the Jaccard similarity of their shingle sets is at least `threshold`.
    `component_id` is the smallest id in the connected component, and that document is marked `kept`.
    There are no false negatives or false positives; shingles are compared by 64-bit hashes.

    1. Count shingle frequencies across the corpus and deduplicate identical sets.
    2. Index each set by its prefix signatures: single shingles when rare, pairs and triples once log2
       of their frequency reaches the `class_levels`.
    3. For each signature, verify the most central set against the others. This connects a cluster of
       near-duplicates with a few comparisons per member instead of one per pair.
    4. Verify the remaining pairs that share a signature but are still in different components.

    Each signature's sets are salted into stripes of about `stripe_rows` rows, so no task receives a
    large group. Size, position and bitmap filters prune candidate pairs in the task that generates
    them, so pairs of texts that only share a template are neither shuffled nor verified.

    Text shorter than `shingle_words` words forms a single shingle. Text that is null or has no words
    has no shingles and matches nothing. Rows with a null id are kept, unmatched, with a null component.
    Duplicate rows get the same result, and different texts with the same id may share a component.
    Empty input produces an empty result.
    """
    min_similarity = _validate_threshold(threshold, shingle_words)
    profiles = shingle_profiles(
        select_texts(docs, id_col, text_col), shingle_words, min_similarity, chunk_bytes
    )
    sets = _distinct_sets(profiles)
    postings = _with_signature_centres(
        _postings(sets, min_similarity, class_levels), stripe_rows
    )

    centre_edges = _verified(_pairs_with_centres(postings), sets, min_similarity)
    roots = connected_components(centre_edges.select("anchor", "doc_id"))
    cross_edges = _verified(
        _pairs_across_components(postings, sets, roots, min_similarity, stripe_rows),
        sets,
        min_similarity,
    )
    if not cross_edges.isEmpty():
        roots = connected_components(
            roots.union(cross_edges.select("anchor", "doc_id"))
        )

    components = _with_component_id(sets.select("digest", "doc_id"), roots).drop(
        "doc_id"
    )
    is_representative = col("component_id").eqNullSafe(col("doc_id")).alias("kept")
    labelled_docs = _assign_group_ids(profiles, components, "component_id")
    return labelled_docs.select(
        "doc_id", "n_shingles", "component_id", is_representative, "text_hash"
    )


def similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    class_levels: Sequence[int] = (5, 10),
    stripe_rows: int = 128,
    chunk_bytes: int = 8 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarPairs:
    """Return each row's class and all similar pairs of distinct shingle sets, with their similarity.

    Exact duplicates belong to one class and are never paired, however many there are. The output is
    still quadratic in the number of distinct, mutually similar sets, so use `near_duplicates` if only
    the clusters are needed. Both functions use the same parameters, index and salting.

    Text that is null or has no words forms its own class, and rows with a null id have a null class;
    neither appears in `links`. Duplicate rows get the same class, and different texts with the same id
    share that class id. Empty input produces two empty DataFrames.
    """
    min_similarity = _validate_threshold(threshold, shingle_words)
    profiles = shingle_profiles(
        select_texts(docs, id_col, text_col), shingle_words, min_similarity, chunk_bytes
    )
    sets = _distinct_sets(profiles)
    postings = _with_signature_centres(
        _postings(sets, min_similarity, class_levels), stripe_rows
    )

    empty_roots = empty_frame(docs.sparkSession, "node long, root long")
    non_centre_pairs = _pairs_across_components(
        postings, sets, empty_roots, min_similarity, stripe_rows
    )
    candidates = _pairs_with_centres(postings).union(non_centre_pairs)
    ordered_ids = {
        "anchor": least("anchor", "doc_id"),
        "doc_id": greatest("anchor", "doc_id"),
    }
    links = _verified(
        candidates.withColumns(ordered_ids).filter("anchor < doc_id"),
        sets,
        min_similarity,
    )
    return SimilarPairs(
        _assign_group_ids(profiles, sets.select("digest", "doc_id"), "class_id"),
        links.toDF("class_id", "other_id", "shared_shingles", "similarity"),
    )


def _validate_threshold(threshold: float, shingle_words: int) -> Fraction:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _assign_group_ids(profiles: DataFrame, groups: DataFrame, name: str) -> DataFrame:
    """Look up each row's group id by digest and return it as column `name`, defaulting to the row's own id."""
    rows = profiles.select(*DOC_KEY, "size", "digest")
    rows = salted_lookup_join(
        rows, groups.toDF("digest", name), ["digest"], DOC_KEY, "left"
    )
    group_id = when(isnotnull("doc_id"), coalesce(name, "doc_id"))
    return rows.select(
        "doc_id", col("size").alias("n_shingles"), group_id.alias(name), "text_hash"
    )


def _distinct_sets(profiles: DataFrame) -> DataFrame:
    """Deduplicate the shingle sets that may have a match, keeping the smallest id for each."""
    profile_aggs = (
        any_value(name).alias(name) for name in ("size", "shared", "levels", "bitmap")
    )
    eligible = profiles.dropna(subset=["doc_id", "digest"])
    return materialize_and_free_shuffles(
        eligible.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *profile_aggs)
    )


def _postings(
    sets: DataFrame, threshold: Fraction, class_levels: Sequence[int]
) -> DataFrame:
    """Build an inverted index of `signature, doc_id, size, room`.

    `room` is the maximum size of a set that can still meet the threshold, assuming this is the first
    signature the two sets share.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def compute_signatures(rows: Rows) -> Rows:
        for doc_id, size, shared, levels in rows:
            tokens = np.frombuffer(shared, np.int64), np.frombuffer(levels, np.uint8)
            skipped_by_signature = prefix_signatures(
                *tokens, size, threshold, class_levels
            )
            size_bounds = [
                (size - n_skipped) * (numerator + denominator) // numerator - size
                for n_skipped in skipped_by_signature.values()
            ]
            yield doc_id, size, list(skipped_by_signature), size_bounds

    schema = "doc_id long, size long, signature array<long>, room array<long>"
    signatures = map_rows(
        sets.select("doc_id", "size", "shared", "levels"), compute_signatures, schema
    )
    return materialize_and_free_shuffles(
        signatures.select("doc_id", "size", inline(arrays_zip("signature", "room")))
    )


def _with_signature_centres(postings: DataFrame, stripe_rows: int) -> DataFrame:
    """Filter to postings that may have a match, and add their signature's `centre` and `stripes`."""
    centrality = struct(
        (col("size") - col("room")).alias("remoteness"), "doc_id", "size", "room"
    )
    signature_stats = postings.groupBy("signature").agg(
        count("*").alias("sets"),
        F.min("size").alias("least_size"),
        F.max("room").alias("most_room"),
        F.min(centrality).alias("centre"),
    )
    matched = salted_lookup_join(
        postings, signature_stats.filter(col("sets") > 1), ["signature"], ["doc_id"]
    )
    candidates = matched.filter(
        _passes_position_filter(col("least_size"), col("most_room"))
        & (centrality != col("centre"))
    )
    centre = when(
        _passes_position_filter(col("centre.size"), col("centre.room")),
        col("centre.doc_id"),
    )
    n_stripes = ceil(col("sets") / stripe_rows)
    return materialize_and_free_shuffles(
        candidates.select(
            *postings.columns, centre.alias("centre"), n_stripes.alias("stripes")
        )
    )


def _pairs_with_centres(postings: DataFrame) -> DataFrame:
    return postings.filter(isnotnull("centre")).select(
        col("centre").alias("anchor"), "doc_id", "stripes"
    )


def _pairs_across_components(
    postings: DataFrame,
    sets: DataFrame,
    roots: DataFrame,
    threshold: Fraction,
    stripe_rows: int,
) -> DataFrame:
    """Pair each set outside its signature's largest component with the sets of other components."""
    labelled_postings = _with_component_id(
        postings.select("signature", "doc_id", "size", "room"), roots
    )
    component_counts = labelled_postings.groupBy("signature", "component").count()
    signature_stats = component_counts.groupBy("signature").agg(
        ceil(F.sum("count") / stripe_rows).alias("stripes"),
        ceil((F.sum("count") - F.max("count")) / stripe_rows).alias("outer_stripes"),
        F.max(struct("count", "component"))["component"].alias("largest"),
    )
    signature_stats = signature_stats.filter(col("outer_stripes") > 0)
    unresolved = salted_lookup_join(
        postings.drop("centre", "stripes"), signature_stats, ["signature"], ["doc_id"]
    )
    n_unshared = col("size") - length("levels")
    bitmaps = sets.select("doc_id", "bitmap", n_unshared.alias("unshared"))
    unresolved = materialize_and_free_shuffles(
        _with_component_id(unresolved, roots).join(bitmaps, "doc_id")
    )

    salted_postings = unresolved.withColumns(
        {"stripe": _hash_salt("stripes"), "outer": _explode_salts("outer_stripes")}
    )
    minority_postings = unresolved.filter(col("component") != col("largest")).select(
        "signature",
        _explode_salts("stripes").alias("stripe"),
        _hash_salt("outer_stripes").alias("outer"),
        struct("doc_id", "size", "room", "component", "bitmap", "unshared").alias(
            "other"
        ),
    )
    is_canonical_pair = (col("component") == col("largest")) | (
        col("component") < col("other.component")
    )
    pairs = salted_postings.join(minority_postings, ["signature", "stripe", "outer"])
    candidates = pairs.filter(
        is_canonical_pair
        & _passes_position_filter(col("other.size"), col("other.room"))
        & _passes_bitmap_filter(threshold)
    )
    return candidates.select(col("other.doc_id").alias("anchor"), "doc_id", "stripes")


def _verified(candidates: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `anchor, doc_id, overlap, similarity` for pairs that meet `threshold`. `anchor` may be highly skewed."""
    numerator, denominator = threshold.as_integer_ratio()

    def verify_pairs(rows: Rows) -> Rows:
        for anchor, doc_id, total_size, doc_shingles, anchor_shingles in rows:
            merged = np.sort(np.frombuffer(doc_shingles + anchor_shingles, np.int64))
            overlap = np.count_nonzero(merged[1:] == merged[:-1])
            if overlap * denominator >= (total_size - overlap) * numerator:
                yield anchor, doc_id, overlap, overlap / (total_size - overlap)

    distinct_pairs = candidates.groupBy("anchor", "doc_id").agg(
        F.max("stripes").alias("stripes")
    )
    pairs = materialize_and_free_shuffles(
        distinct_pairs.select("anchor", "doc_id", _hash_salt("stripes").alias("stripe"))
    )
    doc_sets = sets.select("doc_id", "size", "shared")
    anchors = pairs.select("anchor", "stripe").distinct()
    anchors = doc_sets.toDF("anchor", "anchor_size", "anchor_shared").join(
        anchors.hint("shuffle_hash"), "anchor"
    )
    joined = doc_sets.join(pairs.hint("shuffle_hash"), "doc_id").join(
        anchors.hint("merge"), ["anchor", "stripe"]
    )
    total_size = (col("size") + col("anchor_size")).alias("sizes")
    set_pairs = joined.select("anchor", "doc_id", total_size, "shared", "anchor_shared")
    return materialize_and_free_shuffles(
        map_rows(
            set_pairs,
            verify_pairs,
            "anchor long, doc_id long, overlap long, similarity double",
        )
    )


def _with_component_id(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.select(*rows.columns, coalesce("root", "doc_id").alias("component"))


def _passes_position_filter(size: Column, size_bound: Column) -> Column:
    """Return whether a posting and a candidate with this `size` and `size_bound` satisfy each other's bounds."""
    return (size <= col("room")) & (col("size") <= size_bound)


def _passes_bitmap_filter(threshold: Fraction) -> Column:
    """Return whether a set and `other` can meet `threshold`, given a lower bound on their symmetric difference."""
    numerator, denominator = threshold.as_integer_ratio()
    xor_words = (
        col("bitmap")[i].bitwiseXOR(col("other.bitmap")[i]) for i in range(BITMAP_WORDS)
    )
    min_difference = sum(
        map(bit_count, xor_words), col("unshared") + col("other.unshared")
    )
    return min_difference * (denominator + numerator) <= (
        col("size") + col("other.size")
    ) * (denominator - numerator)


def _hash_salt(n_salts_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(n_salts_col))


def _explode_salts(n_salts_col: str) -> Column:
    return explode(sequence(lit(0), col(n_salts_col) - 1))
