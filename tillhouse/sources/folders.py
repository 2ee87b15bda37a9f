"""Discover and load the XLSX files in a directory tree.

Spark's file scans skip empty files and names that start with `_` or `.`. Source files must never
be silently dropped, so this module lists them explicitly.
"""

import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit, substr

from tillhouse.operators.frames import small_frame, union_by_name
from tillhouse.schemas import WORKBOOK_SCHEMA
from tillhouse.session import register_pickle_by_value
from tillhouse.sources.files import FileEntry, HadoopFileSystem


def list_workbooks(spark: SparkSession, source: str) -> DataFrame:
    """Load the workbooks from a file, directory or glob; raise `FileNotFoundError` if there are none."""
    if entries := find_workbooks(spark, source):
        return load_workbooks(spark, entries)
    raise FileNotFoundError(f"No workbook in {source}")


def find_workbooks(spark: SparkSession, source: str) -> list[FileEntry]:
    """Recursively list all XLSX files at `source`, including empty and hidden files."""
    return [
        entry
        for entry in HadoopFileSystem(spark).walk(source)
        if entry.name.lower().endswith(".xlsx")
    ]


def load_workbooks(spark: SparkSession, entries: Sequence[FileEntry]) -> DataFrame:
    """Return `file_name, modified_at, file_bytes` for files from one source; contents are read on executors.

    `file_name` is relative to the source, so same-named files in different directories do not collide.
    """
    empty_file_rows = [
        (entry.name, entry.modified_at, b"") for entry in entries if not entry.size
    ]
    dfs = [small_frame(spark, empty_file_rows, WORKBOOK_SCHEMA)]
    if visible_files := [
        entry for entry in entries if entry.size and not _is_hidden(entry)
    ]:
        dfs.append(_scan(spark, visible_files))
    if hidden_files := [entry for entry in entries if entry.size and _is_hidden(entry)]:
        rows = [
            (entry.name, entry.modified_at, entry.root + entry.name)
            for entry in hidden_files
        ]
        paths_df = small_frame(
            spark, rows, "file_name string, modified_at timestamp_ntz, path string"
        )
        num_partitions = min(len(hidden_files), spark.sparkContext.defaultParallelism)
        dfs.append(
            paths_df.repartition(num_partitions).mapInArrow(
                _read_file_bytes, WORKBOOK_SCHEMA
            )
        )
    return union_by_name(dfs)


def _is_hidden(entry: FileEntry) -> bool:
    return entry.name.rpartition("/")[2].startswith(("_", "."))


def _scan(spark: SparkSession, entries: Sequence[FileEntry]) -> DataFrame:
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", entry.root + entry.name)
        for entry in entries
    ]
    return spark.read.load(
        escaped_paths, format="binaryFile", recursiveFileLookup=True
    ).select(
        substr("path", lit(len(entries[0].root) + 1)).alias("file_name"),
        convert_timezone(None, lit("UTC"), "modificationTime").alias("modified_at"),
        col("content").alias("file_bytes"),
    )


def _read_file_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, path in enumerate(batch["path"].to_pylist()):
            uri = urlsplit(quote(path, safe="/:@"))
            fs, fs_path = FileSystem.from_uri(
                uri._replace(scheme=uri.scheme.replace("s3a", "s3")).geturl()
            )
            with fs.open_input_file(fs_path) as file:
                content = pa.array([file.read()])
            yield batch.slice(row_index, 1).drop_columns("path").append_column(
                "file_bytes", content
            )


register_pickle_by_value(__name__)
