"""Build a globally sorted index of web archive records using an external merge sort.

Each task sorts its partition into a *run*. Boundaries sampled from the runs split the key space into
ranges of bounded size, and one task per range merges the matching run segments with a loser tree.
The sort key ends with the record's file offset, so even one URL's captures can span ranges.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    reverse,
    spark_partition_id,
    split,
    substring,
    when,
)

from assayer.llm.steps import stored_steps
from assayer.llm.words import change_mask
from assayer.operators import slicing
from assayer.operators.skew import look_up
from assayer.sources.sinks import materialize_table

_SORT_COLUMNS = ["url_key", "timestamp", "tie", "file", "offset"]
_PASSTHROUGH_COLUMNS = [
    "length",
    "url",
    "page_id",
    "record_type",
    "payload_bytes",
    "payload_digest",
    "refers_to",
]
_MIN_RANGE_SIZE = 64
# Capture groups: host (without "www"), port, path and query string.
_URL_PATTERN = (
    r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\d*\.)?"
    r"([^/?#]*?)(:\d*)?(/[^?#]*)?(?:\?([^#]*))?(?:#|$)"
)


def url_key(url: Column) -> Column:
    """Canonicalize a URL to the SURT form of web archive indexes: ``com,example)/path?a=1&b=2``.

    Strips the scheme, user info, ``www``, default port, fragment and trailing slash, reverses the
    host, sorts the query parameters and lowercases everything. URLs with no host are only lowercased.
    """
    lower_url = lower(coalesce(url, lit("")))
    host, port, path, query = (
        regexp_extract(lower_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    sorted_params = array_join(array_sort(split(query, "&")), "&")
    key = concat(
        array_join(reverse(split(host, r"\.")), ","),
        when(port.isin(":", ":80", ":443"), "").otherwise(port),
        lit(")/"),
        regexp_replace(path, "^/|/$", ""),
        when(query == "", "").otherwise(concat(lit("?"), sorted_params)),
    )
    return when(host == "", lower_url).otherwise(key)


def build_capture_index(records: DataFrame, path: str | None = None) -> DataFrame:
    """Sort records from :func:`warc.read_archives` by URL key and timestamp, and materialize them.

    Adds ``url_key``, a 14-digit ``timestamp`` and a zero-based global ``position``. Ties are broken
    by ascending page ID, then file and offset. Null URLs, dates and page IDs sort first. Duplicate
    records each get their own position. Payloads are dropped.
    """
    spark = records.sparkSession
    date_digits = regexp_replace(coalesce("date", lit("")), r"\D", "")
    captures = records.select(
        url_key(col("url")).alias("url_key"),
        substring(date_digits, 1, 14).alias("timestamp"),
        coalesce("page_id", lit(np.iinfo(np.int64).min)).alias("tie"),
        coalesce("file", lit("")).alias("file"),
        coalesce("offset", lit(0)).alias("offset"),
        *_PASSTHROUGH_COLUMNS,
    )
    with stored_steps(spark) as materialize:
        run_cols = {"run": spark_partition_id(), "place": monotonically_increasing_id()}
        runs = materialize(
            captures.sortWithinPartitions(*_SORT_COLUMNS).withColumns(run_cols)
        )
        rows_per_partition = runs.count() // int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        rows_per_range = min(
            max(rows_per_partition, _MIN_RANGE_SIZE), slicing.SLICE_ROWS
        )
        ranges = slicing.find_slice_boundaries(
            runs, [], [col(c) for c in (*_SORT_COLUMNS, "place")], rows_per_range
        )
        sliced_runs = ranges.assign(runs).select(*runs.columns, "_slice")

        range_counts = sorted(sliced_runs.groupBy("_slice").count().collect())
        range_offsets = dict(
            zip(
                (i for i, _ in range_counts),
                accumulate((n for _, n in range_counts), initial=0),
            )
        )
        schema = (
            runs.drop("tie", *run_cols)
            .withColumn("position", lit(None).cast("long"))
            .schema
        )

        def merge_range(key: tuple, segments: pa.Table) -> pa.Table:
            merged = _merge_runs(segments).select(schema.names[:-1])
            positions = range_offsets[key[0].as_py()] + np.arange(len(merged))
            return merged.append_column("position", pa.array(positions))

        return materialize_table(
            sliced_runs.groupBy("_slice").applyInArrow(merge_range, schema),
            "capture-index",
            path,
        )


def add_capture_history(index: DataFrame) -> DataFrame:
    """Add a one-based ``capture_no`` within each URL key, and that key's total ``n_captures``."""
    url_stats = index.groupBy("url_key").agg(
        F.min("position").alias("first_position"), count("*").alias("n_captures")
    )
    joined = look_up(index, url_stats.filter("n_captures > 1"), ["url_key"], "left")
    return joined.selectExpr(
        *index.columns,
        "coalesce(position - first_position, 0) + 1 AS capture_no",
        "coalesce(n_captures, 1) AS n_captures",
    )


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """Perform a stable k-way merge of sorted runs, with one comparison per item per tree level.

    Each internal node of the tournament tree stores the loser of its comparison, so replacing the
    winner only repeats the comparisons on its leaf-to-root path.
    """
    iterators = [iter(run) for run in runs]
    n_runs = len(runs)

    def next_entry(run_id: int) -> tuple:
        return next(
            ((False, item, run_id) for item in iterators[run_id]), (True, None, run_id)
        )

    winners = [None] * n_runs + [next_entry(run_id) for run_id in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if n_runs else (True,)
    while not winner[0]:
        _, item, run_id = winner
        yield item
        winner = next_entry(run_id)
        node = (n_runs + run_id) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge_runs(segments: pa.Table) -> pa.Table:
    """Merge the run segments of one range, first restoring the row order lost in the shuffle."""
    segments = segments.sort_by("place")
    keys = list(
        zip(
            *(segments[name].to_pylist() for name in _SORT_COLUMNS),
            range(len(segments)),
        )
    )
    boundaries = [*np.flatnonzero(change_mask(segments["run"].to_numpy())), len(keys)]
    merged = loser_tree_merge(
        [keys[start:stop] for start, stop in pairwise(boundaries)]
    )
    return segments.take([key[-1] for key in merged])
