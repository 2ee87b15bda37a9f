"""Corpus pipeline: filter, deduplicate, mix and pack raw documents into training sequences.

Each stage takes `(spark, docs, sf_dir)`. All stages except the last return rows of `docs` with the schema
unchanged, and inherit null and duplicate handling from their operators. Deduplication keeps one row
when several have the same id and text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from tillhouse.llm import queries
from tillhouse.llm.corpus import DOC_KEY, WHITESPACE_PATTERN, select_matching_rows
from tillhouse.llm.exact_dedup import exact_duplicates
from tillhouse.llm.mixing import mix_sources, resample_documents
from tillhouse.llm.near_dedup import near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import score_quality
from tillhouse.llm.tasks import materialize_and_free_shuffles


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in `sf_dir`."""
    labels = queries.training_labels(spark, sf_dir)
    scores = score_quality(docs, labels, queries.QUALITY_CUTOFF, carry=struct("*"))
    return scores.filter(col("predicted") == 1).select("carry.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and keeping the longest in each group."""
    return _filter_kept_docs(
        docs, exact_duplicates(docs, ignore=WHITESPACE_PATTERN, prefer_longest=True)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return _filter_kept_docs(
        docs, near_duplicates(docs, threshold=0.8, shingle_words=5)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Upsampled rows keep their original id."""
    sampling_plan = mix_sources(
        docs,
        queries.cyclic_source_weights(docs),
        queries.MIX_BUDGET,
        queries.MIX_EPOCHS,
    )
    return resample_documents(docs, sampling_plan)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every document, returning its pieces with their token ids and sequence positions."""
    return pack_documents(docs, queries.SEQUENCE_TOKENS, end_id=0).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_filter", keep_good),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing intermediate results as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize_and_free_shuffles(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _filter_kept_docs(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    return select_matching_rows(
        docs, dedup_results.filter("kept").select(*DOC_KEY).distinct()
    )
