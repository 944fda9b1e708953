"""Reading texts inside tasks: batches of bounded size, their words, and 64-bit names for words."""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

# A task works on about this much text at a time, or on one text if that is longer.
BATCH_BYTES = 1 << 20
HASH_SEED = 42


def _build_byte_mask(pattern: bytes) -> bytes:
    return bytes(bool(re.match(pattern, bytes([byte]))) for byte in range(256))


# Which bytes belong to words. Characters beyond ASCII always do.
NOT_SPACE = _build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")


def select_texts(docs: DataFrame, *more: Column | str) -> DataFrame:
    """``doc_id``, a ``text`` that is never null, and any more columns, of the rows with an id."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return docs.select(col("doc_id").cast("long"), text, *more).where(
        "doc_id IS NOT NULL"
    )


def map_texts(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Sequence],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``work``, which returns the result's columns, to batches of bounded ``text`` size."""
    layout = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_layout = to_arrow_schema(layout)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_batch_by_bytes(batch):
                yield pa.record_batch(list(work(part)), schema=arrow_layout)

    return rows.mapInArrow(run, layout)


def split_batch_by_bytes(
    batch: pa.RecordBatch, size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows into parts with about ``size`` bytes of text."""
    _, offsets = flatten_bytes(batch["text"])
    firsts = np.flatnonzero(change_mask(offsets[:-1] // size)).tolist()
    for first, stop in zip(firsts, [*firsts[1:], len(batch)]):
        yield batch.slice(first, stop - first)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings back to back, and the offsets of their starts and of the last end."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists_of(
    n_rows: int, owners: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """For each row, a list of the structs that it owns. ``owners`` holds ascending row numbers."""
    offsets = np.searchsorted(owners, np.arange(n_rows + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)


class Words:
    """The words of a batch of texts, numbered straight through.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` begins at byte ``offsets[t]`` and holds
    ``counts[t]`` words, from word ``bounds[t]`` on.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes) -> None:
        self.data, self.offsets = flatten_bytes(texts)
        self._inside = np.frombuffer(self.data.tobytes().translate(alphabet), bool)
        self.starts, self.ends = find_marked_runs(self._inside, self.offsets)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """The text in which each of some words stands."""
        return np.searchsorted(self.bounds, words, side="right") - 1

    def spelled(self) -> pa.Array:
        """Every word's bytes."""
        return binary_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words, and every word's place among them."""
        encoded = self.spelled().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def distinct_names(self) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`vocabulary`, with names in place of spellings."""
        distinct, codes = self.vocabulary()
        data, offsets = flatten_bytes(distinct)
        return hash_spans(data, offsets[:-1], offsets[1:]), codes

    def names(self) -> np.ndarray:
        """For every word a 64-bit hash, which is the same in every task."""
        distinct, codes = self.distinct_names()
        return distinct[codes]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XXH64 of some spans of bytes."""
    raw = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist())
    return np.array([xxh64_intdigest(raw[a:b], HASH_SEED) for a, b in spans], np.uint64)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """A name for each ordered pair of names. The constants are those of SplitMix64."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + np.asarray(second).astype(
        np.uint64, copy=False
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def hash_ngrams(names: np.ndarray, size: int) -> np.ndarray:
    """A name for every sequence of ``size`` consecutive names, by doubling the length covered."""
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        names = combine_hashes(names[:-step], names[step:])
        covered = covered + step
    return names


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of some lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def change_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before. The first always does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in at least one of some half-open ranges."""
    opened = np.zeros(size + 1, np.int32)
    np.add.at(opened, starts, np.int32(1))
    np.add.at(opened, ends, np.int32(-1))
    return np.cumsum(opened[:-1], dtype=np.int32) > 0


def find_marked_runs(
    marked: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the longest runs of marked places that cross none of the bounds."""
    joined = np.zeros(len(marked) + 1, bool)
    joined[1:-1] = marked[:-1] & marked[1:]
    joined[bounds] = False
    return (
        np.flatnonzero(marked & ~joined[:-1]),
        np.flatnonzero(marked & ~joined[1:]) + 1,
    )
