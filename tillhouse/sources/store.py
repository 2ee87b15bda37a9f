"""Parquet table store with atomic multi-table commits.

Plain Parquet has no multi-table transactions, so every write goes to a new folder,
`<root>/<schema>/<table>/<id>`, and a job commits by adding a small manifest, `<root>/_commits/<n>.json`,
that lists the paths of all tables. Readers use the latest manifest, so they never see partial
writes or an inconsistent mix of table versions. Committed files are never modified or deleted.

A table may have a layout (clustering columns): its files are then range-partitioned by a key, and the
manifest records each file's min/max values, so that operations on specific keys can skip other files.

A store supports one writer at a time. A writer fails if another one has committed since it started.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index, xxhash64
from pyspark.sql.types import StructType

from tillhouse.operators import positions
from tillhouse.operators.frames import empty_frame, small_frame
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import run_concurrently, one_file_per_task
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.key_ranges import Range, files_with_keys, compute_file_ranges

# Data file paths have the form <schema>/<table>/<id>/<file>, relative to the root.
_FILE_DEPTH = 4

# After this many writes to a table, its paths smaller than SMALL_BYTES are compacted into one.
WRITES_PER_COMPACTION = 16
SMALL_BYTES = 16 << 20


class MissingTable(LookupError):
    """Raised when the requested table does not exist in the store."""


class Snapshot:
    """A read-only view of a store's tables and job metadata (`notes`) as of one commit."""

    def __init__(
        self, spark: SparkSession, root: str, version: int, tables: dict, notes: dict
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self.notes = notes
        self._tables = tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def paths(self, name: str) -> list[str]:
        """Return the paths of the table's data folders and files."""
        if name not in self._tables:
            raise MissingTable(f"No table {name} in {self.root}")
        return [f"{self.root}/{path}" for path in self._tables[name]["paths"]]

    def read(self, name: str) -> DataFrame:
        """Read the whole table. Later commits do not affect the returned DataFrame."""
        return self._scan(name, self.paths(name))

    def matching(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table with `keys_df`, which is evaluated twice."""
        files = self._files_near(name, keys_df)
        df = self._scan_files(name, files)
        return (
            positions.semi_join(positions.with_row_positions(df), keys_df).select(
                *df.columns
            )
            if files
            else df
        )

    def extent(self, name: str, column: str) -> Range:
        """Return a column's min and max. Layout columns use file statistics instead of a scan."""
        if column not in self._layout(name):
            return tuple(self.read(name).agg(F.min(column), F.max(column)).first())
        bounds = {
            bound for ranges in self._ranges(name).values() for bound in ranges[column]
        } - {None}
        return min(bounds, default=None), max(bounds, default=None)

    def _layout(self, name: str) -> Sequence[str]:
        return self._tables[name].get("layout", ())

    def _ranges(self, name: str) -> dict[str, dict[str, Range]]:
        return self._tables[name].get("ranges", {})

    def _files(self, name: str) -> list[str]:
        return sorted(_relative_path(uri) for uri in self.read(name).inputFiles())

    def _files_near(self, name: str, keys_df: DataFrame) -> list[str]:
        """Return the files that may contain any of the keys, pruning by min/max statistics where possible."""
        for column in self._layout(name):
            if column in keys_df.columns:
                ranges = {
                    path: ranges[column] for path, ranges in self._ranges(name).items()
                }
                return files_with_keys(ranges, keys_df, column)
        return self._files(name)

    def _scan_files(self, name: str, files: Sequence[str]) -> DataFrame:
        return self._scan(name, [f"{self.root}/{path}" for path in files])

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def _scan(self, name: str, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, self._schema(name))
        return self.spark.read.schema(self._schema(name)).parquet(*paths)


class Transaction(Snapshot):
    """A writable snapshot whose changes are invisible to other readers until committed.

    Writes return a DataFrame over the written files for downstream steps to reuse. Different tables
    may be written from different threads.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int, tables: dict, notes: dict
    ):
        super().__init__(spark, root, version, tables, notes)
        self._written: list[str] = []
        self._unmeasured: dict[str, list[str]] = {}

    def clear(
        self, name: str, schema: StructType | str, layout: Sequence[str] = ()
    ) -> None:
        """Make the table, named `schema.table`, empty and give it these columns.

        With a `layout`, all rows written from now on are sorted into files by its first column, and
        the range of each of its columns is kept per file.
        """
        if not all(part.isidentifier() for part in name.partition(".")[::2]):
            raise ValueError(f"A table name has the form schema.table, not {name!r}")
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._tables[name] = {
            "schema": struct_type.jsonValue(),
            "paths": [],
            "layout": list(layout),
            "ranges": {},
        }
        self._unmeasured.pop(name, None)

    def replace(
        self,
        name: str,
        df: DataFrame,
        layout: Sequence[str] = (),
        laid_out: bool = False,
    ) -> DataFrame:
        """Overwrite the table with `df`."""
        self.clear(name, df.schema, layout)
        return self.append(name, df, laid_out)

    def append(self, name: str, df: DataFrame, laid_out: bool = False) -> DataFrame:
        """Append rows, creating the table and its schema folder if they do not exist.

        Set `laid_out` to skip the shuffle when `df` is read from files already clustered by the layout.
        """
        if name not in self._tables:
            self.clear(name, df.schema)
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in self._schema(name)
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"{name} has the columns {expected_dtypes}, not {dict(df.dtypes)}"
            )
        path = f"{name.replace('.', '/')}/v{self.version + 1}-{uuid.uuid4().hex}"
        folder = f"{self.root}/{path}"
        self._written.append(folder)
        layout = self._layout(name)
        if layout and not laid_out:
            # Salt with the row hash so that a skewed key can span multiple files.
            df = df.repartitionByRange(
                layout[0], xxhash64(*df.columns)
            ).sortWithinPartitions(*layout)
        # Spark packs input files into partitions by size, which would mix distant key ranges in one output file.
        with one_file_per_task(self.spark) if laid_out else nullcontext():
            df.write.parquet(folder, compression="snappy")
        table = self._tables[name]
        table["paths"].append(path)
        table["writes"] = table.get("writes", 0) + 1
        if layout:
            self._unmeasured.setdefault(name, []).append(folder)
        return self._scan(name, [folder])

    def delete(self, name: str, keys_df: DataFrame) -> None:
        """Delete the rows that match `keys_df`. Only files containing a match are rewritten."""
        self._rewrite_without(name, self._files_near(name, keys_df), keys_df)

    def upsert(self, name: str, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Insert `df`, replacing existing rows that match on the key columns `on`."""
        existing_files = set(self._files(name)) if name in self._tables else set()
        written_df = self.append(name, df)
        if existing_files:
            keys_df = written_df.select(*on).distinct()
            self._rewrite_without(
                name,
                sorted(existing_files.intersection(self._files_near(name, keys_df))),
                keys_df,
            )
        return written_df

    def fresh(self, name: str) -> DataFrame:
        """Read only the table's files that were written in this transaction."""
        return self._scan(
            name,
            [
                path
                for path in self.paths(name)
                if path.startswith(tuple(self._written))
            ],
        )

    def compact(self, name: str) -> None:
        """Compact the table's small files when due, so that frequent writes do not accumulate paths."""
        table = self._tables[name]
        fs = HadoopFileSystem(self.spark)
        if table.get("writes", 0) < WRITES_PER_COMPACTION:
            return
        small_paths = {
            path
            for path in table["paths"]
            if fs.size(f"{self.root}/{path}") < SMALL_BYTES
        }
        small_files = [
            path
            for path in self._files(name)
            if path in small_paths or _parent_folder(path) in small_paths
        ]
        if len(small_paths) > 1:
            self._retire(name, small_files)
            self.append(name, self._scan_files(name, small_files))
        table["writes"] = 0

    def measure(self) -> None:
        """Compute min/max statistics for all new files now, rather than at commit time."""
        run_concurrently(
            self.spark, *(partial(self._ranges, name) for name in self._unmeasured)
        )

    def _ranges(self, name: str) -> dict[str, dict[str, Range]]:
        """Return per-file min/max statistics, computed lazily for new files to avoid blocking writes."""
        if folders := self._unmeasured.get(name):
            by_uri = compute_file_ranges(
                self._scan(name, folders),
                col("_metadata.file_path"),
                self._layout(name),
            )
            new_ranges = {_relative_path(uri): ranges for uri, ranges in by_uri.items()}
            self._tables[name]["ranges"] = super()._ranges(name) | new_ranges
            self._unmeasured.pop(name, None)
        return super()._ranges(name)

    def _rewrite_without(
        self, name: str, files: Sequence[str], keys_df: DataFrame
    ) -> None:
        """Rewrite files to drop rows matching `keys_df`. Row order is preserved, so no re-sort is needed."""
        if not files:
            return
        candidates_df = positions.with_row_positions(self._scan_files(name, files))
        layout = self._layout(name)
        if layout and layout[0] in keys_df.columns and len(keys_df.columns) > 1:
            candidates_df = positions.semi_join(
                candidates_df, keys_df.select(layout[0]).distinct()
            )
        with scratch_scope(self.spark):
            bitmaps_df = materialize(
                positions.build_match_bitmaps(candidates_df, keys_df),
                f"{self.root}/_scratch",
            )
            # Safe to collect: at most one row per data file, and planning any table scan already lists those files.
            for uris in _bin_pack(
                sorted(bitmaps_df.groupBy("_file").count().collect()),
                positions.BROADCAST_BLOCKS,
            ):
                affected_files = [_relative_path(uri) for uri in uris]
                self._retire(name, affected_files)
                df, bin_bitmaps_df = self._scan_files(
                    name, affected_files
                ), bitmaps_df.filter(col("_file").isin(uris))
                output_df = positions.filter_by_bitmaps(
                    positions.with_row_positions(df), bin_bitmaps_df, marked=False
                )
                self.append(name, output_df.select(*df.columns), laid_out=bool(layout))

    def _retire(self, name: str, files: Sequence[str]) -> None:
        """Remove files from the manifest, replacing each parent folder entry with its remaining files."""
        table = self._tables[name]
        parent_folders = set(map(_parent_folder, files))
        siblings = {
            path for path in self._files(name) if _parent_folder(path) in parent_folders
        }
        table["paths"] = sorted(
            (set(table["paths"]) | siblings) - parent_folders - set(files)
        )
        for path in files:
            self._ranges(name).pop(path, None)

    def _commit(self) -> None:
        manifest = json.dumps({"tables": self._tables, "notes": self.notes})
        HadoopFileSystem(self.spark).create_text(
            _commit_path(self.root, self.version + 1), manifest
        )

    def _discard(self) -> None:
        for folder in self._written:
            HadoopFileSystem(self.spark).remove(folder)


class TableStore:
    """A collection of tables under one root folder, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit. Read related tables from the same snapshot."""
        return Snapshot(self.spark, self.root, **self._newest_commit())

    def read(self, name: str) -> DataFrame:
        """Read one table as of the latest commit."""
        return self.snapshot().read(name)

    def publish(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Atomically overwrite the given tables and return the resulting snapshot."""
        with self.transaction() as txn:
            run_concurrently(
                self.spark, *(partial(txn.replace, *table) for table in tables.items())
            )
        return self.snapshot()

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits when the block exits, or rolls back if the block raises."""
        txn = Transaction(self.spark, self.root, **self._newest_commit())
        try:
            yield txn
            txn.measure()
        except BaseException:
            txn._discard()
            raise
        txn._commit()

    def unused_files(self) -> DataFrame:
        """Return `path, size_bytes, modified_at` for data files no longer referenced by any table.

        A retention job can delete them once older snapshots have no readers. Uncommitted files from
        running jobs are also listed, so retention should be based on file age.
        """
        snapshot = self.snapshot()
        fs = HadoopFileSystem(self.spark)
        folders = filter(
            fs.exists, (f"{self.root}/{name.replace('.', '/')}" for name in snapshot)
        )
        files_df = self.spark.read.load(
            list(folders), "binaryFile", recursiveFileLookup=True
        )
        referenced_files = [
            (_relative_path(uri),)
            for name in snapshot
            for uri in snapshot.read(name).inputFiles()
        ]
        is_referenced = substring_index("path", "/", -_FILE_DEPTH) == col("held")
        unused_df = files_df.join(
            small_frame(self.spark, referenced_files, "held string"),
            is_referenced,
            "left_anti",
        )
        return unused_df.selectExpr(
            "path", "length AS size_bytes", "modificationTime AS modified_at"
        )

    def _newest_commit(self) -> dict:
        # Versions are contiguous, so an exponential search finds the latest without listing the folder.
        fs = HadoopFileSystem(self.spark)
        version, step = 0, 1
        while step:
            if fs.exists(_commit_path(self.root, version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version == 0:
            return {"version": 0, "tables": {}, "notes": {}}
        return {
            "version": version,
            **json.loads(fs.read_text(_commit_path(self.root, version))),
        }


def _bin_pack(sizes: Sequence[tuple[str, int]], capacity: int) -> list[list[str]]:
    """Pack names into bins of total size at most `capacity`. An oversized item gets its own bin."""
    bins, remaining = [], 0
    for name, size in sizes:
        if size > remaining:
            bins.append([])
            remaining = capacity
        bins[-1].append(name)
        remaining -= size
    return bins


def _parent_folder(path: str) -> str:
    return path.rpartition("/")[0]


def _relative_path(file_uri: str) -> str:
    return "/".join(file_uri.split("/")[-_FILE_DEPTH:])


def _commit_path(root: str, version: int) -> str:
    return f"{root}/_commits/{version:010d}.json"
