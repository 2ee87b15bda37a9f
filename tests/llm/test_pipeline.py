from collections import Counter

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    physical_plan,
    split_words,
    read_parquet_rows,
    make_partitioned_df,
)
from tests.llm.test_near_dedup import brute_force_components
from tillhouse.llm.corpus import select_matching_rows, select_texts
from tillhouse.llm.queries import read_table
from tillhouse.scratch import materialize


def run_pipeline(spark, input_dir, rows) -> list:
    make_documents_df(spark, rows).write.parquet(str(input_dir / "documents.parquet"))
    make_partitioned_df(spark, [], "doc_id long, quality int").write.parquet(
        str(input_dir / "labels.parquet")
    )
    return corpus_pipeline.run(spark, str(input_dir)).collect()


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    raw_docs = docs = read_table(spark, data_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == raw_docs.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        stage_outputs.append(docs.collect())
    filtered, exact_deduped, near_deduped, mixed, pieces = stage_outputs

    labels = read_parquet_rows(data_dir, "labels", "doc_id", "quality")
    passed_ids = {row.doc_id for row in filtered}
    assert sum(
        (doc_id in passed_ids) == label for doc_id, label in labels
    ) >= 0.98 * len(labels)
    by_preference = sorted(filtered, key=lambda row: (len(row.text), -row.doc_id))
    assert sorted(exact_deduped) == sorted(
        {"".join(split_words(row.text)): row for row in by_preference}.values()
    )
    component_ids = {
        component
        for *_, component in brute_force_components([row[:2] for row in exact_deduped])
    }
    assert sorted(near_deduped) == sorted(
        row for row in exact_deduped if row.doc_id in component_ids
    ) and len(near_deduped) < len(exact_deduped)
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert 1.45 < words_after / words_before < 1.55 and Counter(mixed) <= Counter(
        near_deduped * 2
    )
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_select_matching_rows_shuffles_documents_once(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    join_keys = materialize(select_texts(docs, "doc_id", "text").drop("text"))
    assert physical_plan(select_matching_rows(docs, join_keys)).count("Exchange") == 2


def test_edge_case_rows_end_to_end(spark, tmp_path):
    rows = [
        (doc_id, text, "small") for doc_id, text, _ in EDGE_CASE_ROWS if doc_id != 5
    ]
    rows += [(100 + i, f"filler text number {i}", "large") for i in range(50)]
    doc_counts = Counter(
        piece.doc_id
        for piece in run_pipeline(spark, tmp_path, rows)
        if piece.start == 0
    )
    assert {
        doc_id: count for doc_id, count in doc_counts.items() if (doc_id or 0) < 100
    } == {4: 2, 6: 2, 7: 4, None: 2}


def test_empty_input(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == []
