"""Profile numeric columns before model fitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from assayer.functions.columns import quoted
from assayer.functions.numeric import finite_or_null
from assayer.operators.sketches import quantiles
from assayer.session import create_local_dataframe


def profile_columns(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute each column's missing counts and the range, moments and ``label_corr`` of its finite values.

    Profiles all columns in one pass and returns one row per column, even for empty input.
    """
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    unpivoted_df = (
        df.select(
            finite_or_null(label).alias("label"),
            expr(f"posexplode(array({values_sql})) AS (place, value)"),
        )
        .withColumn("finite", finite_or_null("value"))
        .selectExpr(
            "*",
            "if(label IS NULL, null, finite) AS x",
            "if(finite IS NULL, null, label) AS y",
        )
    )
    both_non_constant = expr("min(x) < max(x) AND min(y) < max(y)")
    correlation = expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))")
    stats_df = unpivoted_df.groupBy("place").agg(
        expr("count(*) - count(value)").alias("n_null"),
        expr("count(value) - count(finite)").alias("n_nonfinite"),
        count("finite").alias("n_finite"),
        F.min("finite").alias("min_value"),
        F.max("finite").alias("max_value"),
        avg("finite").alias("mean_value"),
        expr("if(min(finite) = max(finite), 0D, stddev_pop(finite))").alias(
            "std_value"
        ),
        when(both_non_constant, correlation).alias("label_corr"),
    )
    names_df = create_local_dataframe(
        df.sparkSession, enumerate(columns), "place int, column_name string"
    )
    profile_df = names_df.join(stats_df, "place", "left").drop("place")
    return profile_df.fillna(0, ["n_null", "n_nonfinite", "n_finite"])


def split_candidates(
    df: DataFrame, columns: Sequence[str], bins: int = 32
) -> DataFrame:
    """Compute equal-frequency bin edges (``cut_no``, ``threshold``) for columns with finite values."""
    levels = [i / bins for i in range(1, bins)]
    sketches = []
    for name in columns:
        value = finite_or_null(name).cast("double")
        fields = {
            "feature": lit(name),
            "n": count(value),
            "cuts": quantiles(value, levels),
        }
        sketches.append(
            struct(*(column.alias(field) for field, column in fields.items()))
        )
    quantiles_df = df.agg(array(*sketches).alias("sketches")).select(inline("sketches"))
    splits_df = quantiles_df.select(
        "feature", "n", posexplode("cuts").alias("place", "threshold")
    )
    return splits_df.select(
        "feature", (col("place") + 1).alias("cut_no"), "n", "threshold"
    )
