import zlib
from collections import Counter

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    physical_plan,
    read_parquet_rows,
    make_partitioned_df,
)
from tillhouse.llm import queries
from tillhouse.llm.sharding import assign_shards, write_shards
from tillhouse.session import session_settings


def test_shards_are_balanced_and_stratified_by_source(spark):
    source_counts = {"hot": 1501, "small": 70, None: 300, "other": 633}
    rows = [
        (doc_id, "text", source)
        for doc_id, source in enumerate(Counter(source_counts).elements())
    ]
    assignments = assign_shards(make_documents_df(spark, rows), 7).collect()
    assert sorted(row.doc_id for row in assignments) == list(range(len(rows)))
    for shard in range(7):
        shard_rows = [row for row in assignments if row.shard == shard]
        assert len(shard_rows) in (357, 358) and sorted(
            row.slot for row in shard_rows
        ) == list(range(len(shard_rows)))
        shard_source_counts = Counter(row.source for row in shard_rows)
        assert all(
            abs(shard_source_counts[source] - count / 7) < 2
            for source, count in source_counts.items()
        )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert set(
            assign_shards(make_documents_df(spark, rows, 5), 7).collect()
        ) == set(assignments)
    assert set(
        assign_shards(make_documents_df(spark, rows), 7, seed=1).collect()
    ) != set(assignments)


def test_query_computes_sizes_and_checksums_without_python_udfs(spark, data_dir):
    shards = queries.document_shards(spark, data_dir)
    encoded_rows = [
        (doc_id, text.encode())
        for doc_id, text in read_parquet_rows(data_dir, "documents", "doc_id", "text")
    ]
    actual = shards.collect()
    assert sorted(row[:4] for row in actual) == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in encoded_rows
    )
    assert Counter(row.shard for row in actual) == dict.fromkeys(
        range(40), len(encoded_rows) // 40
    )
    assert "Python" not in physical_plan(shards) and "Arrow" not in physical_plan(
        shards
    )


def test_writes_edge_case_rows_once_with_more_shards_than_rows(spark, tmp_path):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    output_dir = str(tmp_path / "shards")
    write_shards(docs, assign_shards(docs, 40), output_dir)
    written_rows = spark.read.parquet(output_dir).collect()
    assert Counter(row.row[:3] for row in written_rows) == Counter(EDGE_CASE_ROWS)
    assert len({row.shard for row in written_rows}) == len(EDGE_CASE_ROWS) and {
        row.slot for row in written_rows
    } == {0}


def test_write_preserves_columns_for_duplicate_doc_keys(spark, tmp_path):
    rows = [
        (doc_id, "one text", source, url)
        for doc_id in (1, None)
        for source in ("a", None)
        for url in "xyy"
    ]
    docs = make_partitioned_df(
        spark, rows, "doc_id long, text string, source string, url string"
    )
    output_dir = str(tmp_path / "shards")
    write_shards(docs, assign_shards(docs, 3), output_dir)
    assert Counter(
        row.row[:4] for row in spark.read.parquet(output_dir).collect()
    ) == Counter(rows)


def test_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 40).collect() == []
