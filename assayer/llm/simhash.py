"""Near-duplicate detection using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least
one segment differs by at most one bit. Replacing that bit with a wildcard makes the segments equal,
so an equi-join on single-wildcard variants finds every match. The segments are about twice as wide
as in an exact segment search, which keeps false-positive candidates rare in a large corpus.

Exact duplicates share a fingerprint and are searched once. Variants are generated from distinct
segment values, so no join key has more than two rows.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline

from assayer.llm.components import propagate_min_labels
from assayer.llm.steps import stored_steps
from assayer.llm.words import (
    NOT_SPACE,
    Words,
    flatten_bytes,
    hash_spans,
    map_texts,
    ranges,
    select_texts,
)
from assayer.operators.skew import look_up
from assayer.sources.sinks import Materializer, materialize_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# A segment value shared by more fingerprints than this is a hot key and skips pairwise comparison.
HOT_SEGMENT_THRESHOLD = 16

_BITS = 64
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint`` for each row with a non-null id.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, after
    ASCII lowercasing. A text shorter than a shingle is one shingle; a null or blank text gives zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_fn = partial(_fingerprint_batch, shingle_words=shingle_words)
    return map_texts(
        select_texts(docs), fingerprint_fn, "doc_id long, fingerprint long"
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``, its connected component's smallest id.

    Documents match if their fingerprints are within Hamming distance ``max_distance`` (0 to 4). Null
    and blank texts have fingerprint zero and match like any other. Duplicate rows are preserved,
    and rows with a null id are dropped. Texts are never truncated.
    """
    return group_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Like :func:`near_duplicates`, but for precomputed fingerprints, e.g. from several crawls."""
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4")
    with stored_steps(fingerprints.sparkSession) as materialize:
        fingerprints = materialize(
            fingerprints.select("doc_id", "fingerprint").dropna()
        )
        nodes = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        edges = materialize(
            _build_edges(nodes.select("fingerprint"), max_distance, materialize)
        )
        components = propagate_min_labels(
            nodes.toDF("node", "label"), edges, materialize
        )
        members = look_up(
            fingerprints,
            components.toDF("fingerprint", "component_id"),
            ["fingerprint"],
        )
        return materialize_table(
            members.select("doc_id", "fingerprint", "component_id"), "near-duplicates"
        )


def _build_edges(
    fingerprints: DataFrame, max_distance: int, materialize: Materializer
) -> DataFrame:
    """Build edges ``(a, b)``, without self-loops, that give the same components as all matching pairs."""
    segments = fingerprints.select(
        "fingerprint", inline(_split_segments(max_distance // 2 + 1))
    )
    values = segments.groupBy("low", "high", "value").agg(
        (F.count("*") > HOT_SEGMENT_THRESHOLD).alias("crowded")
    )
    values = materialize(values)
    flagged = materialize(look_up(segments, values.drop("high"), ["low", "value"]))
    adjacent = materialize(_find_adjacent_values(values))

    cold_segments = flagged.filter("NOT crowded")
    self_pairs = values.selectExpr("low", "value", "value AS other")
    candidates = (
        cold_segments.selectExpr("low", "value", "fingerprint AS a")
        .join(
            adjacent.select(*self_pairs.columns).unionByName(self_pairs),
            ["low", "value"],
        )
        .join(
            cold_segments.selectExpr("low", "value AS other", "fingerprint AS b"),
            ["low", "other"],
        )
    )
    verified = candidates.filter(
        f"(value != other OR a < b) AND bit_count(a ^ b) <= {max_distance}"
    )

    hot_neighbours = adjacent.filter("crowded").selectExpr(
        "low", "explode(array(value, other)) AS value"
    )
    hot_nodes = flagged.filter("crowded").unionByName(
        cold_segments.join(hot_neighbours, ["low", "value"], "left_semi")
    )
    hot_nodes = materialize(hot_nodes.select("fingerprint").distinct())
    return verified.select("a", "b").unionByName(
        _build_hot_segment_edges(hot_nodes, max_distance)
    )


def _split_segments(n_segments: int) -> Column:
    """Split the fingerprint into segments, each with its lowest bit, highest bit and masked value."""
    boundaries = [_BITS * i // n_segments for i in range(n_segments + 1)]
    structs = [
        f"named_struct('low', {low}, 'high', {stop - 1}, "
        f"'value', fingerprint & {_long_literal_sql((1 << stop) - (1 << low))})"
        for low, stop in zip(boundaries, boundaries[1:])
    ]
    return expr(f"array({', '.join(structs)})")


def _find_adjacent_values(values: DataFrame) -> DataFrame:
    """Find pairs of segment values that differ by one bit, and flag those where either is hot."""
    variants = values.withColumn("wildcard", expr("explode(sequence(low, high))"))
    variants = variants.withColumn("variant", expr("value & ~shiftleft(1L, wildcard)"))
    join_keys = ["wildcard", "variant"]
    bit_unset = variants.filter("value = variant").select(*join_keys, "low", "crowded")
    bit_set = variants.filter("value != variant").selectExpr(
        *join_keys, "crowded AS other_crowded"
    )
    return bit_unset.join(bit_set.hint("shuffle_hash"), join_keys).selectExpr(
        "low",
        "variant AS value",
        "variant | shiftleft(1L, wildcard) AS other",
        "crowded OR other_crowded AS crowded",
    )


def _build_hot_segment_edges(hot_nodes: DataFrame, max_distance: int) -> DataFrame:
    """Build edges for fingerprints in or adjacent to hot segments, at a fixed cost per fingerprint.

    Variants here flip bits across the whole fingerprint. Two fingerprints match if and only if some
    midpoint is within half of ``max_distance`` of both, rounded down for one and up for the other.
    Linking all fingerprints that share a midpoint to one hub connects them without enumerating pairs.
    """

    def generate_midpoints(radius: int) -> DataFrame:
        flips = (
            bits
            for count in range(radius + 1)
            for bits in combinations(range(_BITS), count)
        )
        masks = ", ".join(
            _long_literal_sql(sum(1 << bit for bit in bits)) for bits in flips
        )
        with_masks = hot_nodes.selectExpr(
            "fingerprint", f"explode(array({masks})) AS mask"
        )
        return with_masks.selectExpr(
            "fingerprint AS a", "fingerprint ^ mask AS midpoint"
        )

    hubs = (
        generate_midpoints(max_distance // 2)
        .groupBy("midpoint")
        .agg(F.min("a").alias("b"))
    )
    edges = generate_midpoints((max_distance + 1) // 2).join(
        hubs.hint("shuffle_hash"), "midpoint"
    )
    return edges.filter("a != b").select("a", "b")


def _long_literal_sql(bits: int) -> str:
    return f"({bits - (bits >> (_BITS - 1) << _BITS)}L)"


def _fingerprint_batch(batch: pa.RecordBatch, shingle_words: int) -> list:
    words = Words(pc.ascii_lower(batch["text"]), NOT_SPACE)
    word_bytes, offsets = flatten_bytes(words.spelled())
    delimited_bytes = np.insert(word_bytes, offsets[1:], ord(" "))
    starts = offsets + np.arange(len(offsets))

    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = ranges(words.bounds[:-1], n_shingles)
    rows = np.repeat(np.arange(len(batch)), n_shingles)
    hashes = hash_spans(
        delimited_bytes, starts[first_words], starts[first_words + widths[rows]] - 1
    )

    bit_counts = [
        np.bincount(rows * 256 + byte, minlength=len(batch) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    packed_bits = np.packbits(
        2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
    )
    return [batch["doc_id"], packed_bits.view(np.int64).ravel()]
