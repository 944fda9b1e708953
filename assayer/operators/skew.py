"""Many-to-one joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from assayer.functions.columns import quoted

# Maximum number of hot keys, which also caps the number of lookup rows broadcast. Every other key
# accounts for less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 2_000


def look_up(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with unique keys, using an inner, left, semi or anti join.

    Hot keys are detected in one fixed-memory pass and handled with a broadcast join, so only the
    remaining rows are shuffled. ``rows`` is scanned three times, so it should be materialized or
    cheap to compute. Join key types must match on both sides.
    """
    key_hash_sql = f"xxhash64({', '.join(map(quoted, key))})"
    (hot_hashes,) = (
        rows.selectExpr(f"{key_hash_sql} AS key")
        .freqItems(["key"], 1 / HOT_KEYS)
        .first()
    )
    if not hot_hashes:
        return rows.join(lookup_df, list(key), how)
    is_hot = expr(
        f"{key_hash_sql} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
    )
    hot_joined_df = rows.filter(is_hot).join(
        broadcast(lookup_df.filter(is_hot)), list(key), how
    )
    return hot_joined_df.unionByName(
        rows.filter(~is_hot).join(lookup_df.filter(~is_hot), list(key), how)
    )
