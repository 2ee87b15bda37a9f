from collections import Counter

import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    physical_plan,
    random_text,
    split_words,
    read_parquet_rows,
    make_partitioned_df,
)
from tillhouse.llm import queries
from tillhouse.llm.mixing import mix_sources, resample_documents
from tillhouse.operators.frames import small_frame
from tillhouse.session import session_settings


def make_weights_df(spark, *rows):
    return small_frame(spark, rows, "source string, weight double")


def test_redistributes_excess_budget_until_no_source_exceeds_epoch_cap(spark):
    rows = [
        (doc_id, random_text(10, doc_id), source)
        for doc_id, source in enumerate("a" + "b" * 15 + "c" * 84)
    ]
    weights = make_weights_df(
        spark, ("a", 4.0), ("b", 1.0), ("c", 1.0), ("absent", 9.0)
    )
    sampling_plan = mix_sources(
        make_documents_df(spark, rows), weights, budget=1.5, max_epochs=2
    )
    totals = sampling_plan.groupBy("source", "source_size", "target").sum("taken")
    assert sorted(totals.collect()) == [
        ("a", 10, 20, 20),
        ("b", 150, 300, 300),
        ("c", 840, 1180, 1180),
    ]
    assert "Python" not in physical_plan(
        sampling_plan
    ) and "Arrow" not in physical_plan(sampling_plan)


def test_query_meets_source_targets_regardless_of_partitioning(spark, data_dir):
    word_counts = Counter()
    for text, source in read_parquet_rows(data_dir, "documents", "text", "source"):
        word_counts[source] += len(split_words(text))
    remaining_weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(word_counts))
    }, {}
    while remaining_weights:
        scale = (1.5 * word_counts.total() - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped_targets = {
            source: 2 * word_counts[source]
            for source, weight in remaining_weights.items()
            if weight * scale > 2 * word_counts[source]
        }
        targets |= capped_targets or {
            source: weight * scale for source, weight in remaining_weights.items()
        }
        remaining_weights = {
            source: weight
            for source, weight in remaining_weights.items()
            if source not in targets
        }

    sampling_plan = queries.source_mix(spark, data_dir).collect()
    for source, target in targets.items():
        source_rows = [row for row in sampling_plan if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.taken <= 2 * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert sorted(queries.source_mix(spark, data_dir).collect()) == sorted(
            sampling_plan
        )


def test_cyclic_weights_order_null_source_last(spark):
    assert dict(
        queries.cyclic_source_weights(
            make_documents_df(spark, EDGE_CASE_ROWS)
        ).collect()
    ) == {"a": 3, "b": 1, "c": 2, None: 3}


def test_upsamples_edge_case_rows_unchanged_up_to_epoch_cap(spark):
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, (8, "no weight", "d")])
    weights = make_weights_df(
        spark, ("a", 1.0), ("b", 1.0), ("c", 0.5), ("c", 0.5), (None, 1.0), ("d", None)
    )
    resampled = resample_documents(
        docs, mix_sources(docs, weights, budget=9, max_epochs=2)
    )
    assert resampled.columns == docs.columns
    assert Counter(row[:3] for row in resampled.collect()) == Counter(
        EDGE_CASE_ROWS[2:] * 2
    )


def test_preserves_source_and_columns_for_duplicate_doc_keys(spark):
    rows = [
        (doc_id, "one text", source, url)
        for doc_id in (1, None)
        for source in ("a", "b", None)
        for url in "xy"
    ]
    docs = make_partitioned_df(
        spark, rows, "doc_id long, text string, source string, url string"
    )
    sampling_plan = mix_sources(
        docs, make_weights_df(spark, ("b", 1.0), (None, 1.0)), budget=9, max_epochs=2
    )
    expected = [row for row in rows if row[2] != "a"] * 2
    assert Counter(
        row[:4] for row in resample_documents(docs, sampling_plan).collect()
    ) == Counter(expected)


def test_empty_input(spark):
    assert (
        mix_sources(make_documents_df(spark, []), make_weights_df(spark)).collect()
        == []
    )
