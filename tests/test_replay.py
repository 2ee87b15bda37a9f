"""Test replaying stored tables as streaming micro-batches."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support.compare import collect_sorted_rows
from tests.support.plans import capture_parquet_writes
from tests.support.rows import make_arrow_table, make_landing_row, write_dataset
from tillhouse.queries.streams import stream_customer_country, stream_staging_clean
from tillhouse.schemas import RAW_SCHEMA
from tillhouse.streaming.sources import replay


def replay_and_detect_sorts(
    spark, monkeypatch, tables: int, deliveries: int
) -> list[bool]:
    """Replay tables and return, for each, whether a partitioned write would sort under the settings then active."""
    sort_flags = []
    original_write = DataFrameWriter.parquet
    spark.sql(
        "CREATE TABLE IF NOT EXISTS dealt (id bigint, part bigint) USING parquet PARTITIONED BY (part)"
    )

    def explain_and_write(writer, path):
        plan = spark.sql(
            "EXPLAIN INSERT INTO dealt SELECT id, id % 3 FROM range(9)"
        ).first()[0]
        max_writers = int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        sort_flags.append("Sort" in plan or max_writers <= deliveries)
        original_write(writer, path)
        assert spark.read.parquet(path).count() == 100

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    replay(
        [spark.range(100)] * tables,
        "id",
        lambda _: SimpleNamespace(awaitTermination=lambda: None),
        deliveries,
    )
    return sort_flags


def test_rows_are_split_into_batches_without_a_sort(spark, monkeypatch):
    assert replay_and_detect_sorts(spark, monkeypatch, tables=1, deliveries=3) == [
        False
    ]


def test_single_batch_tables_are_replayed_without_a_sort(spark, monkeypatch):
    assert replay_and_detect_sorts(spark, monkeypatch, tables=2, deliveries=1) == [
        False,
        False,
    ]


def write_files(directory: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, directory / name)
    return str(directory)


def collect_replay_batches(
    tables, checkpoint_dir: Path, deliveries: int
) -> list[list[tuple]]:
    """Replay plain file scans and return the rows of each micro-batch."""
    batches = []

    def start_query(stream_df):
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(collect_sorted_rows(batch_df))
        )
        return writer.trigger(availableNow=True).start(
            checkpointLocation=str(checkpoint_dir)
        )

    replay(tables, "id", start_query, deliveries, plain_scans=True)
    return batches


def test_source_files_are_replayed_exactly_once_and_left_in_place(
    spark, monkeypatch, tmp_path
):
    paths = [
        write_files(
            tmp_path / name,
            {f"{n}.parquet": pa.table({"id": [first_id + n]}) for n in range(3)},
        )
        for name, first_id in [("load 1", 10), ("load 100%", 20)]
    ]
    written_dfs = capture_parquet_writes(monkeypatch)
    batches = collect_replay_batches(
        [spark.read.parquet(path) for path in paths], tmp_path / "checkpoint", 2
    )
    assert batches == [[(10,), (12,)], [(11,)], [(20,), (22,)], [(21,)]]
    assert not written_dfs and spark.read.parquet(*paths).count() == 6


@pytest.mark.parametrize(
    "names", [["only"], ["a,b", "c"], ["year=2020/a", "year=2021/a"]]
)
def test_replay_preserves_data_when_files_cannot_be_streamed_directly(
    spark, tmp_path, names
):
    files = {f"{name}.parquet": pa.table({"id": range(20)}) for name in names}
    df = spark.read.parquet(write_files(tmp_path / "load", files))
    first_batch, second_batch = collect_replay_batches([df], tmp_path / "checkpoint", 2)
    assert sorted(first_batch + second_batch) == sorted(collect_sorted_rows(df))


def test_customer_stream_does_not_copy_landing_rows(spark, monkeypatch, tmp_path):
    sheets = [
        [make_landing_row(country="A")],
        [make_landing_row(country="B"), make_landing_row(country="A ")],
        [make_landing_row(country="B", invoice="late")],
    ]
    files = {
        f"{n}.parquet": make_arrow_table(rows, RAW_SCHEMA)
        for n, rows in enumerate(sheets)
    }
    write_files(tmp_path / "invoice_raw.parquet", files)
    written_dfs = capture_parquet_writes(monkeypatch)
    assert collect_sorted_rows(
        stream_customer_country(spark, tmp_path),
        "country_name",
        "countries",
        "clean_rows",
    ) == [("B", 2, 3)]
    assert not any("description" in df.columns for df in written_dfs)


def test_cleaning_two_loads_writes_only_clean_and_rejected_rows(
    spark, monkeypatch, tmp_path
):
    data_dir = write_dataset(
        tmp_path,
        invoice_raw=[make_landing_row(invoice="1")],
        invoice_raw_next=[make_landing_row(invoice=n) for n in "12"],
    )
    written_dfs = capture_parquet_writes(monkeypatch)
    assert collect_sorted_rows(stream_staging_clean(spark, data_dir), "invoice_no") == [
        ("1",),
        ("2",),
    ]
    assert [df.columns[-1] for df in written_dfs] == ["country", "reason"] * 2
