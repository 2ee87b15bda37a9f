"""Build a globally sorted index of web archive captures by merging locally sorted runs."""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from io import BytesIO
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import coalesce_text
from tillhouse.llm.tasks import Rows, map_rows, materialize_and_free_shuffles
from tillhouse.operators.frames import small_frame
from tillhouse.operators.numbering import number_rows

_SAMPLES_PER_RANGE = 32


def url_key(url: Column) -> Column:
    """The sort key of a URL: `https://www.Example.com/A?y=1&x=2#top` gives `com,example)/a?x=2&y=1`.

    Scheme, user, `www`, default port and fragment are left out. A null URL has the key `)/`.
    """
    stripped = regexp_replace(
        lower(coalesce_text(url)), r"(?s)\A([a-z][a-z0-9+.-]*://)?([^/?#]*@)?|#.*", ""
    )
    host, path, query = (
        regexp_extract(stripped, r"(?s)\A([^/?]*)/?([^?]*)\??(.*)", group)
        for group in (1, 2, 3)
    )
    labels = split(regexp_replace(host, r"\Awww\d*\.|:\d*\z", ""), r"\.")
    port = regexp_extract(host, r":(?!80\z|443\z)\d+\z", 0)
    sorted_query = when(query != "", array_join(sort_array(split(query, "&")), "&"))
    key = concat(
        array_join(reverse(labels), ","),
        port,
        lit(")/"),
        concat_ws("?", path, sorted_query),
    )
    return regexp_replace(key, r"[\x00-\x20]", "%20")


def build_capture_index(
    records: DataFrame, run_rows: int = 100_000, range_rows: int = 200_000
) -> DataFrame:
    """Return `position, url_key, timestamp, capture_no` and all columns of `records` except `payload`.

    `position` is the 0-based global index ordered by URL key and timestamp, and `capture_no` is the
    1-based index within a key. Ties are broken by the remaining columns, starting with the record id.

    Each capture is serialized as a line of key, timestamp and fields. Tasks sort `run_rows` lines at a
    time and split each run at boundaries sampled to give ranges of about `range_rows` rows. One task
    per range does a k-way merge using a loser tree. Boundaries can fall within a key, so a frequently
    captured URL is spread across tasks. Captures without a URL or date sort first; none are dropped.
    """
    fields = struct(*(name for name in records.columns if name != "payload"))
    timestamp = regexp_replace(coalesce_text(col("date")), r"\D", "")
    line = concat_ws(" ", url_key(col("url")), timestamp, to_json(fields))
    lines = materialize_and_free_shuffles(
        records.select(concat(line, lit("\n")).cast("binary").alias("line"))
    )
    boundaries = records.sparkSession.sparkContext.broadcast(
        _sample_range_boundaries(lines, range_rows)
    )

    def generate_sorted_runs(rows: Rows) -> Rows:
        unsorted = (line for (line,) in rows)
        while run := sorted(islice(unsorted, run_rows)):
            for range_id, range_lines in groupby(
                run, lambda line: bisect_right(boundaries.value, line)
            ):
                yield range_id, b"".join(range_lines)

    runs = map_rows(lines, generate_sorted_runs, "range int, run binary")
    by_range = runs.repartitionById(
        len(boundaries.value) + 1, "range"
    ).sortWithinPartitions("range")
    schema = "range int, place long, capture_no long, url_key string, timestamp string, fields string"
    merged = materialize_and_free_shuffles(map_rows(by_range, _merge_ranges, schema))

    capture_offset = when(
        col("url_key") == col("open_key"), col("open_captures")
    ).otherwise(0)
    indexed = merged.join(broadcast(_compute_range_offsets(merged)), "range").select(
        (col("start") + col("place")).alias("position"),
        "url_key",
        "timestamp",
        (col("capture_no") + capture_offset).alias("capture_no"),
        from_json("fields", records.select(fields).schema[0].dataType).alias("fields"),
    )
    return indexed.select(*indexed.columns[:-1], "fields.*")


def merge_sorted_runs(runs: Sequence[Iterable[bytes]]) -> Iterator[bytes]:
    """Merge k sorted runs with about log2(k) comparisons per line.

    Uses a loser tree: each run is a leaf, and each internal node stores the loser of its comparison.
    After the smallest line is yielded, only the nodes from its leaf to the root are compared again.
    """
    readers = [iter(run) for run in runs]
    heads = [next(reader, None) for reader in readers]
    num_runs = len(readers)

    def sorts_before(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if num_runs else None
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(readers[winner], None)
        node = (winner + num_runs) // 2
        while node:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _sample_range_boundaries(lines: DataFrame, range_rows: int) -> list[bytes]:
    """Return the upper bound of each range, taken from a sample that is sorted on the executors."""
    row_count = max(lines.count(), 1)
    num_ranges = max(
        lines.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / range_rows),
    )
    sample = lines.filter(
        pmod(xxhash64("line"), lit(row_count)) < num_ranges * _SAMPLES_PER_RANGE
    )
    boundaries = number_rows(
        materialize_and_free_shuffles(sample), "place", ["line"]
    ).filter(col("place") % _SAMPLES_PER_RANGE == 0)
    return sorted(bytes(line) for _, line in boundaries.collect())


def _merge_ranges(runs: Rows) -> Rows:
    for range_id, range_runs in groupby(runs, itemgetter(0)):
        prev_key, capture_no = None, 0
        for position, line in enumerate(
            merge_sorted_runs([BytesIO(run) for _, run in range_runs])
        ):
            key, timestamp, fields = line.decode().split(" ", 2)
            prev_key, capture_no = key, capture_no + 1 if key == prev_key else 1
            yield range_id, position, capture_no, key, timestamp, fields


def _compute_range_offsets(merged: DataFrame) -> DataFrame:
    """Return each range's global offset, the preceding URL key and that key's running capture count."""
    last_row = F.max(struct("place", "url_key", "capture_no"))
    offsets = []
    offset = 0
    prev_key = None
    prev_count = 0
    for range_id, (position, key, capture_no) in sorted(
        merged.groupBy("range").agg(last_row).collect()
    ):
        offsets.append((range_id, offset, prev_key, prev_count))
        offset += position + 1
        prev_key, prev_count = key, capture_no + (prev_count if key == prev_key else 0)
    return small_frame(
        merged.sparkSession,
        offsets,
        "range int, start long, open_key string, open_captures long",
    )
