from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from assayer.operators import skew
from assayer.operators.stored_models import score_linear
from assayer.session import session_settings
from assayer.sources.tables import read_table, read_wines
from tests.support import LARGE_SCALE_SETTINGS, get_executed_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_join_without_partition_skew(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "HOT_KEYS", 10)
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN null ELSE id END AS `a key`"
    df = spark.range(0, 3_000, 1, 8).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 3_000, 2).selectExpr("id AS `a key`", "-id AS value")
    with session_settings(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        actual = (
            skew.look_up(df, lookup_df, ["a key"], how)
            .select("*", spark_partition_id())
            .collect()
        )
    assert Counter(row[:-1] for row in actual) == Counter(
        df.join(lookup_df, "a key", how).collect()
    )
    assert max(Counter(row[-1] for row in actual).values()) < 400


def test_linear_scoring_uses_skew_join_for_hot_winery(spark, awkward):
    with session_settings(
        spark,
        LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"},
    ):
        scored_df = score_linear(
            read_wines(spark, awkward), read_table(spark, awkward, "linear_models")
        )
        assert "(skew=true) [winery_id" in get_executed_plan(scored_df)
