"""Exact deduplication using radix tries to select a canonical row for each distinct text."""

import hashlib
import math
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import DOC_KEY, select_texts
from tillhouse.llm.radix_trie import NODE_BYTES, RadixTrie
from tillhouse.llm.tasks import Rows, map_rows, materialize_and_free_shuffles
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import salted_lookup_join

TRIE_BYTES = 96 << 20

# Candidates with the same text are compared by these fields; the smallest becomes the canonical row.
_OWNER_SCHEMA = "rank long, unnamed boolean, doc_id long, text_hash long"
_CANDIDATE_SCHEMA = f"content binary, {_OWNER_SCHEMA}, copies long"


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ignore: str | None = None,
    prefer_longest: bool = False,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return `doc_id, keep_id, group_size, kept, text_sha256, text_hash` for every row.

    Texts are duplicates if they are byte-identical after removing matches of the `ignore` regex;
    `text_sha256` is the digest of those bytes. Each group keeps its smallest id or, with
    `prefer_longest`, the smallest id among the texts with the most code points before removal.

    Duplicates are first combined map-side, so even a text that makes up a third of the corpus is
    shuffled only about once per task. Texts are then partitioned by length and content hash and
    inserted in full into one trie per partition. A trie that exceeds `trie_bytes` spills subtrees to
    shared storage, and these are repartitioned to fit in memory on a later pass.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text each count
    towards `group_size` and get the same result. Empty input yields no rows.
    """
    content = regexp_replace("text", ignore, "") if ignore else col("text")
    rows = select_texts(docs, id_col, text_col).withColumn(
        "content", content.cast("binary")
    )
    candidates = rows.select(
        "content",
        (-length("text") if prefer_longest else lit(0)).alias("rank"),
        isnull("doc_id").alias("unnamed"),
        coalesce("doc_id", lit(0)).alias("doc_id"),
        "text_hash",
    )
    canonical_docs = _select_canonical_docs(
        map_rows(
            candidates, partial(_combine_duplicates, trie_bytes), _CANDIDATE_SCHEMA
        ),
        trie_bytes,
    )
    doc_digests = materialize_and_free_shuffles(
        rows.select(*DOC_KEY, sha2("content", 256).alias("text_sha256"))
    )
    is_canonical = col("doc_id").eqNullSafe(col("keep_id")) & (
        col("text_hash") == col("keep_hash")
    )
    return salted_lookup_join(
        doc_digests, canonical_docs, ["text_sha256"], DOC_KEY
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        is_canonical.alias("kept"),
        "text_sha256",
        "text_hash",
    )


def _select_canonical_docs(claims: DataFrame, trie_bytes: int) -> DataFrame:
    """Return the canonical document and group size for each distinct text, keyed by its digest."""
    passes = []
    partitioned = claims.repartition(length("content"), xxhash64("content"))
    for seed in count():
        passes.append(
            materialize_and_free_shuffles(
                map_rows(
                    partitioned,
                    partial(_resolve_duplicates, trie_bytes),
                    f"{_CANDIDATE_SCHEMA}, text_sha256 string",
                )
            )
        )
        spilled = passes[-1].filter(isnull("text_sha256")).drop("text_sha256")
        spilled_bytes = spilled.agg(F.sum(length("content") + NODE_BYTES)).first()[0]
        if spilled_bytes is None:
            break
        content_hash = xxhash64("content", lit(seed))
        partitioned = spilled.repartition(
            math.ceil(2 * spilled_bytes / trie_bytes), length("content"), content_hash
        )
    return (
        union_by_name(passes)
        .filter(isnotnull("text_sha256"))
        .select(
            "text_sha256",
            when(~col("unnamed"), col("doc_id")).alias("keep_id"),
            col("text_hash").alias("keep_hash"),
            col("copies").alias("group_size"),
        )
    )


def _combine_duplicates(trie_bytes: int, claims: Rows) -> Rows:
    trie = RadixTrie()
    for candidate in claims:
        trie.insert(candidate[0], candidate[1:], 1)
        if trie.weight > trie_bytes:
            yield from (
                (content, *canonical, copies)
                for content, canonical, copies in trie.terminals()
            )
            trie = RadixTrie()
    yield from (
        (content, *canonical, copies) for content, canonical, copies in trie.terminals()
    )


def _resolve_duplicates(trie_bytes: int, claims: Rows) -> Rows:
    """Yield resolved rows with a digest instead of content, and spilled rows with content but no digest."""
    trie = RadixTrie()
    for candidate in claims:
        if not trie.insert(candidate[0], candidate[1:-1], candidate[-1]):
            yield *candidate, None
        while trie.weight > trie_bytes and (subtree := trie.spill()):
            yield from (
                (content, *canonical, copies, None)
                for content, canonical, copies in subtree
            )
    for content, canonical, copies in trie.terminals():
        yield None, *canonical, copies, hashlib.sha256(content).hexdigest()
