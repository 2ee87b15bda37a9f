"""Queries that apply each operator to a full table, all with the signature `(spark, data_dir)`.

`data_dir` contains `documents`, `labels`, `pages` and `embeddings`, each stored as `<name>.parquet`.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, crc32, lit, octet_length, struct

from tillhouse.llm.capture_index import build_capture_index
from tillhouse.llm.corpus import WHITESPACE_PATTERN, coalesce_text
from tillhouse.llm.exact_dedup import exact_duplicates
from tillhouse.llm.extraction import extract_pages
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_dedup import near_duplicates
from tillhouse.llm.neighbours import nearest_neighbours
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import score_quality
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.warc import read_archives, write_archives
from tillhouse.operators.numbering import number_rows
from tillhouse.scratch import new_folder

QUALITY_CUTOFF = 0.3
WEIGHT_CYCLE = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2
SEQUENCE_TOKENS = 1024
SHARDS = 40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def expected_sql(name: str) -> str:
    """Return the DuckDB SQL that computes the expected result of the named query."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def is_held_out() -> Column:
    """Return whether a row is in the 20% test split, based on a hash of `doc_id`."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def cyclic_source_weights(docs: DataFrame) -> DataFrame:
    """Return `source, weight`, assigning `WEIGHT_CYCLE` round-robin to the sorted sources (nulls last)."""
    sources = number_rows(
        docs.select("source").distinct(), "place", [asc_nulls_last("source")], start=0
    )
    weight_index = (col("place") % len(WEIGHT_CYCLE)).cast("int")
    return sources.select(
        "source", lit(list(WEIGHT_CYCLE))[weight_index].alias("weight")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the longest document with the same text, ignoring whitespace."""
    docs = read_table(spark, data_dir, "documents")
    return exact_duplicates(docs, ignore=WHITESPACE_PATTERN, prefer_longest=True).drop(
        "text_hash"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a mix 1.5 times the corpus size, in at most two epochs."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, cyclic_source_weights(docs), MIX_BUDGET, MIX_EPOCHS).drop(
        "text_hash", "rest_hash"
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and return each page's capture index entry."""
    archive_dir = new_folder(spark, "archives")
    write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=100
    )
    captures = build_capture_index(read_archives(spark, archive_dir, payloads=False))
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return captures.select(
        *record_cols, "position", "url_key", "timestamp", "capture_no"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates(docs, threshold=0.8, shingle_words=5).select(
        "doc_id", "n_shingles", "component_id"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_quality(docs, training_labels(spark, data_dir), QUALITY_CUTOFF)
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), SEQUENCE_TOKENS, end_id=0
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_pages(read_table(spark, data_dir, "pages"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 40 shards, balanced by row count and stratified by source."""
    docs = read_table(spark, data_dir, "documents")
    text = coalesce_text(docs["text"])
    metrics = struct(
        (octet_length(text).cast("long") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_shards(docs, SHARDS, carry=metrics).select(
        "doc_id",
        "carry.*",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )
