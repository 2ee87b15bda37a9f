"""Streaming file sources that read incoming data from inbox folders."""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from os.path import commonprefix
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.scratch import new_folder
from tillhouse.session import session_settings
from tillhouse.sources.files import HadoopFileSystem

_INBOX_OPTIONS = {
    "recursiveFileLookup": True,
    # Cap the micro-batch size when processing a backlog.
    "maxBytesPerTrigger": 64 * 1024**3,
    # By default Spark ignores files over a week older than the newest, which could skip late-arriving files.
    "maxFileAge": "36500d",
}

# Most of these break glob patterns, and `=` marks a partition column, which is stored in the path, not the files.
_SPECIAL_PATH_CHARS = re.compile(r"[\\*?\[\]{}^,:=]")


def read_parquet_stream(
    spark: SparkSession, inbox: str, schema: StructType | str
) -> DataFrame:
    """Stream the rows of Parquet files found recursively under `inbox`."""
    return spark.readStream.load(inbox, "parquet", schema, **_INBOX_OPTIONS)


def replay(
    tables: Sequence[DataFrame],
    source_file_col: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    deliveries: int = 3,
    plain_scans: bool = False,
) -> None:
    """Backfill a stream by replaying all rows of the stored tables unchanged, one table at a time.

    Each table is split into at most `deliveries` batches of whole source files. `start_query` is called
    once per batch, like a scheduled job, and resumes from its own checkpoint.

    Set `plain_scans` if the tables are direct Parquet scans with no filters or derived columns. If they
    have enough files, those files are grouped into batches and read in place instead of being copied.
    """
    spark = tables[0].sparkSession
    in_place_globs = _delivery_globs(tables, deliveries) if plain_scans else []
    for inbox in in_place_globs or _copy_deliveries_to_inbox(
        tables, source_file_col, deliveries
    ):
        start_query(
            read_parquet_stream(spark, inbox, tables[0].schema)
        ).awaitTermination()


def _delivery_globs(tables: Sequence[DataFrame], deliveries: int) -> list[str]:
    """Return one cumulative file glob per batch, or an empty list if the files cannot be read in place."""
    table_uris = [sorted(table.inputFiles()) for table in tables]
    parsed_uris = [urlsplit(uri) for uris in table_uris for uri in uris]
    if (
        min(map(len, table_uris)) < deliveries
        or len({(parsed.scheme, parsed.netloc) for parsed in parsed_uris}) > 1
        or any(
            _SPECIAL_PATH_CHARS.search(unquote(parsed.path)) for parsed in parsed_uris
        )
    ):
        return []
    batches = [
        [unquote(uri) for uri in uris[n::deliveries]]
        for uris in table_uris
        for n in range(deliveries)
    ]
    root = (
        commonprefix([path for batch in batches for path in batch]).rpartition("/")[0]
        + "/"
    )
    return [
        root + "{" + ",".join(path.removeprefix(root) for path in paths) + "}"
        for paths in accumulate(batches)
    ]


def _copy_deliveries_to_inbox(
    tables: Sequence[DataFrame], source_file_col: str, deliveries: int
) -> Iterator[str]:
    """Copy the tables into a temporary inbox one batch at a time, yielding its path after each batch."""
    spark = tables[0].sparkSession
    fs = HadoopFileSystem(spark)
    inbox = new_folder(spark, "inbox")
    staged_paths = []
    for table in tables:
        folder = new_folder(spark, "deliveries")
        partitioned_df = table.withColumn(
            "part", pmod(xxhash64(source_file_col), deliveries)
        )
        # With one open writer per output partition, tasks do not have to sort by the partition column.
        with session_settings(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": str(deliveries + 1)}
        ):
            partitioned_df.write.partitionBy("part").parquet(folder)
        staged_paths += [
            f"{folder}/{name}"
            for name in fs.names_in(folder)
            if name.startswith("part=")
        ]

    fs.make_folder(inbox)
    for index, staged_path in enumerate(staged_paths):
        fs.move(staged_path, f"{inbox}/{index}")
        yield inbox
    if not staged_paths:
        yield inbox
    fs.remove(inbox)
