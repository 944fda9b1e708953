"""Exact substring deduplication: remove long passages that appear in an earlier document.

Shuffling every sliding window of words would move several times the size of the corpus. Instead:

1. Recompression assigns each window an anchor symbol shared by all its copies. Consecutive windows
   with the same anchor form an *anchor run*, and only runs are shuffled: about one per ten words.
2. If an anchor occurs in only one document, all of its windows are pruned.
3. For a shared anchor, a run identical to one in an earlier document is flagged as a duplicate.
   This handles any number of exact copies without comparing their windows.
4. If an anchor's runs differ, the earliest occurrences of each are compared window by window.

Runs and windows are compared by 64-bit hash (the ``name`` column), and only within the same anchor.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, struct
from pyspark.sql.types import StructType

from assayer.functions.columns import quoted
from assayer.llm.recompression import window_anchors
from assayer.llm.steps import stored_steps
from assayer.llm.words import (
    NOT_SPACE,
    Words,
    binary_array,
    change_mask,
    coverage_mask,
    hash_ngrams,
    lists_of,
    map_texts,
    find_marked_runs,
    combine_hashes,
    lengths_to_offsets,
    ranges,
    select_texts,
)
from assayer.operators.skew import look_up
from assayer.sources.sinks import Materializer, materialize_table

WINDOW = 50

# The version column is a hash of the text, which distinguishes rows with the same id.
_TEXT_KEY = ["doc_id", "version"]
_WINDOWS_SCHEMA = "doc_id long, version int, start int, anchor long, name long"
_DEDUPLICATED_SCHEMA = "doc_id long, text string, n_words long, removed array<struct<first_word long, n_words long>>"


def remove_duplicate_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Each output row has
    ``doc_id``, the remaining ``text``, the original ``n_words``, the ``removed`` word spans, and a
    struct ``other`` with all input columns except the text, unchanged. Each span is removed along
    with its trailing whitespace; all other bytes are preserved.

    Windows are matched against the original input. Repeats within a document and texts shorter than
    a window are kept; null text becomes empty. Rows with the same id are processed independently and
    never deduplicated against each other. Rows with a null id are dropped. Texts are never truncated.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    other_columns = struct(
        *(quoted(name) for name in docs.columns if name != "text")
    ).alias("other")
    texts = select_texts(docs, other_columns).withColumn("version", F.hash("text"))
    with stored_steps(docs.sparkSession) as materialize:
        duplicates = _find_duplicate_windows(texts.drop("other"), window, materialize)
        text_ranges = materialize_table(
            _collect_ranges_per_text(duplicates, "start", "n_windows"),
            "repeated-windows",
        )
    joined = texts.join(text_ranges, _TEXT_KEY, "left")
    schema = StructType(
        [*StructType.fromDDL(_DEDUPLICATED_SCHEMA), texts.schema["other"]]
    )
    return map_texts(joined, partial(_remove_ranges, window=window), schema)


def _find_duplicate_windows(
    texts: DataFrame, window: int, materialize: Materializer
) -> DataFrame:
    """Find window ranges (``start``, ``n_windows``) that appear in a document with a smaller id."""
    hash_runs = partial(_hash_anchor_runs, window=window)
    runs = materialize(map_texts(texts, hash_runs, f"{_WINDOWS_SCHEMA}, n_windows int"))
    anchors = runs.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        (F.min("name") < F.max("name")).alias("varied"),
    )
    candidate_runs = materialize(
        look_up(runs, materialize(anchors.filter("shared").drop("shared")), ["anchor"])
    )
    candidate_runs = materialize(_flag_duplicates(candidate_runs, materialize))

    unresolved = _collect_ranges_per_text(
        candidate_runs.filter("varied AND NOT repeated"), "start", "n_windows", "anchor"
    )
    hash_windows = partial(_hash_windows, window=window)
    windows = materialize(
        map_texts(
            texts.join(materialize(unresolved), _TEXT_KEY),
            hash_windows,
            _WINDOWS_SCHEMA,
        )
    )
    flagged_windows = _flag_duplicates(windows, materialize).withColumn(
        "n_windows", lit(1)
    )
    return candidate_runs.drop("varied").unionByName(flagged_windows).filter("repeated")


def _flag_duplicates(df: DataFrame, materialize: Materializer) -> DataFrame:
    """Add a ``repeated`` flag, true if a row with a smaller ``doc_id`` has the same anchor and hash."""
    id_bounds = df.groupBy("anchor", "name").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    first_occurrences = materialize(
        id_bounds.filter("first_id < last_id").drop("last_id")
    )
    joined = look_up(df, first_occurrences, ["anchor", "name"], "left")
    is_duplicate = expr("first_id IS NOT NULL AND first_id < doc_id")
    return joined.withColumn("repeated", is_duplicate).drop("first_id")


def _collect_ranges_per_text(df: DataFrame, *fields: str) -> DataFrame:
    """Collect each text's ranges into an array, whose size is bounded by the text's word count."""
    return df.groupBy(*_TEXT_KEY).agg(collect_set(struct(*fields)).alias("ranges"))


def _hash_anchor_runs(batch: pa.RecordBatch, window: int) -> list:
    words = Words(batch["text"], NOT_SPACE)
    word_hashes = words.names()
    window_counts = np.maximum(words.counts - window + 1, 0)
    starts = ranges(words.bounds[:-1], window_counts)
    rows = np.repeat(np.arange(len(batch)), window_counts)
    anchors = window_anchors(word_hashes, window)[starts]
    run_starts = np.flatnonzero(change_mask(anchors) | change_mask(rows))
    n_windows = np.diff(run_starts, append=len(starts))
    positional_hashes = combine_hashes(
        hash_ngrams(word_hashes, window)[starts],
        ranges(np.zeros_like(run_starts), n_windows),
    )
    run_hashes = np.add.reduceat(positional_hashes, run_starts)
    return [
        *_build_window_columns(
            batch, words, starts[run_starts], anchors[run_starts], run_hashes
        ),
        n_windows,
    ]


def _hash_windows(batch: pa.RecordBatch, window: int) -> list:
    words = Words(batch["text"], NOT_SPACE)
    range_starts, n_windows = _flatten_ranges(batch, words)
    starts = ranges(range_starts, n_windows)
    anchors = np.repeat(batch["ranges"].flatten().field("anchor").to_numpy(), n_windows)
    return _build_window_columns(
        batch, words, starts, anchors, hash_ngrams(words.names(), window)[starts]
    )


def _build_window_columns(
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    anchors: np.ndarray,
    hashes: np.ndarray,
) -> list:
    rows = words.text_of(starts)
    text_key = [batch[column].take(rows) for column in _TEXT_KEY]
    return [
        *text_key,
        starts - words.bounds[rows],
        anchors.view(np.int64),
        hashes.view(np.int64),
    ]


def _flatten_ranges(
    batch: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return each range's starting word index within the batch and its number of windows."""
    range_counts = batch["ranges"].value_lengths().fill_null(0).to_numpy()
    flat_ranges = batch["ranges"].flatten()
    range_starts = (
        np.repeat(words.bounds[:-1], range_counts)
        + flat_ranges.field("start").to_numpy()
    )
    return range_starts, flat_ranges.field("n_windows").to_numpy()


def _remove_ranges(batch: pa.RecordBatch, window: int) -> list:
    words = Words(batch["text"], NOT_SPACE)
    word_starts, n_windows = _flatten_ranges(batch, words)
    removal_mask = coverage_mask(
        len(words), word_starts, word_starts + n_windows + window - 1
    )
    word_starts, word_ends = find_marked_runs(removal_mask, words.bounds)
    rows = words.text_of(word_starts)

    byte_starts = words.starts[word_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[word_ends], words.offsets[rows + 1]
    )
    sizes = np.diff(words.offsets)
    np.subtract.at(sizes, rows, byte_ends - byte_starts)
    remaining_bytes = np.concatenate(
        np.split(words.data, np.column_stack([byte_starts, byte_ends]).ravel())[::2]
    )

    spans = lists_of(
        len(batch),
        rows,
        first_word=word_starts - words.bounds[rows],
        n_words=word_ends - word_starts,
    )
    texts = binary_array(remaining_bytes, lengths_to_offsets(sizes))
    return [batch["doc_id"], texts, words.counts, spans, batch["other"]]
