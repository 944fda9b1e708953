import math
from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, unix_seconds

from assayer.functions import clock, draws, numeric, probability, text
from assayer.operators import evaluation
from assayer.session import session_settings, create_local_dataframe
from assayer.sources.drive_models import PRESETS

NAN, INF = float("nan"), float("inf")


def evaluate(spark, expression, values, data_type="double") -> list:
    df = create_local_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_round_to_class_rounds_half_away_from_zero(spark):
    cases = {
        4.5: 5,
        5.5: 6,
        -0.5: -1,
        -2.5: -3,
        0.49999999999999994: 0,
        13.25: 13,
        1e300: 1e300,
    }
    assert evaluate(spark, numeric.round_to_class("x"), cases) == list(cases.values())
    [zero] = evaluate(spark, numeric.round_to_class("x"), [-0.2])
    assert math.copysign(1, zero) == 1


def test_nan_infinity_and_null_are_not_finite(spark):
    values = [0.0, -1e308, NAN, INF, -INF, None]
    assert (
        evaluate(spark, numeric.all_finite(["x"]), values) == [True] * 2 + [False] * 4
    )
    assert (
        evaluate(spark, numeric.finite_or_null("x"), values) == values[:2] + [None] * 4
    )


def test_fields_are_parsed_strictly(spark):
    valid = {"7": 7, "7.": 7, ".5": 0.5, "-1E-05": -1e-5, " +3\t\r": 3}
    invalid = [
        "",
        ".",
        "e5",
        "1e",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x10",
        "7,1",
        "1 2",
        "٣",
        "7\n",
    ]
    parsed = evaluate(spark, text.parse_number(col("x")), [*valid, *invalid], "string")
    assert parsed == [*valid.values(), *[None] * len(invalid)]

    fields = ["+5", " -2147483648\r", "2147483648", "5.0", "5e0"]
    parsed = evaluate(spark, text.parse_integer(col("x")), fields, "string")
    assert parsed == [5, -(1 << 31), None, None, None]


def test_calendar_buckets_ignore_the_session_time_zone(spark):
    timestamps = [
        datetime(2025, 1, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        days = evaluate(spark, clock.utc_day("x"), timestamps, "timestamp")
        hours = evaluate(
            spark, unix_seconds(clock.utc_hour("x")), timestamps, "timestamp"
        )
    assert days == [date(2025, 1, 1), date(1969, 12, 31)]
    assert hours == [ts.replace(minute=0).timestamp() for ts in timestamps]


def test_resample_counts_follow_a_poisson_distribution(spark):
    uniform_df = spark.range(100_000).select(
        draws.uniform_draw("test", 1, "id").alias("u")
    )
    frequencies = dict(
        uniform_df.groupBy(draws.poisson_count(col("u"))).count().collect()
    )
    for count in range(5):
        expected = 100_000 * math.exp(-1) / math.factorial(count)
        assert abs(frequencies[count] - expected) < 4 * math.sqrt(expected)


@pytest.mark.parametrize(
    ("preset", "expected"),
    [
        ("ST4000DM000", [0, 2.261035e-05, 2.034563e-04, 1.828132e-03, 1]),
        ("ST12000NM0007", [0, 1.100201e-05, 9.900937e-05, 8.903791e-04, 1]),
    ],
)
def test_preset_calibration_matches_known_values(spark, preset, expected):
    calibrated = probability.calibrate("x", *PRESETS[preset])
    scores = [0.0, 0.1, 0.5, 0.9, 1.0]
    assert evaluate(spark, calibrated, scores) == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize(
    "risks", [[], [0.3], [0.1, 0.2, 0.3], [1.0, 0.2], [1.0, 1.0], [0.0, 1e-14]]
)
def test_probabilities_match_exhaustive_enumeration(spark, risks):
    error_count_probs = [0.0] * (len(risks) + 2)
    for outcome in product([False, True], repeat=len(risks)):
        error_count_probs[sum(outcome)] += math.prod(
            p if is_error else 1 - p for p, is_error in zip(risks, outcome)
        )

    prob_fns = (
        probability.none_prob,
        probability.exactly_one_prob,
        probability.any_prob,
    )
    [actual] = evaluate(spark, array(*(prob_fn("x") for prob_fn in prob_fns)), risks)
    assert actual == pytest.approx(
        [*error_count_probs[:2], sum(error_count_probs[1:])], rel=1e-12, abs=0
    )


def test_out_of_range_probability_raises(spark):
    with pytest.raises(PySparkException, match="outside"):
        evaluate(spark, probability.exactly_one_prob("x"), [0.5, 1.5])


def test_within_target_has_ten_percent_tolerance_and_is_null_for_factor_zero(spark):
    rates = [5e-16, 5.49e-16, 5.51e-16]
    assert evaluate(spark, probability.within_target("x", 2), rates) == [
        True,
        True,
        False,
    ]
    assert evaluate(spark, probability.within_target("x", 0), rates) == [None] * 3


def test_metrics_match_known_values_and_the_mllib_evaluators(spark):
    pairs = [(5.0, 4.5), (5.0, 5.4), (6.0, 5.4), (6.0, 6.5), (6.0, 6.0), (7.0, 7.6)]
    df = create_local_dataframe(spark, pairs, "label double, prediction double")
    metrics = evaluation.regression_metrics(df, [], "label").first()
    accuracy = evaluation.mape_accuracy(df, [], "label").first()
    f1 = evaluation.weighted_f1(df, [], "label").first().f1

    assert tuple(metrics) == pytest.approx(
        (6, 0.23, 0.479583, 0.433333, 0.512941), abs=1e-6
    )
    assert tuple(accuracy) == pytest.approx((6, 0, 7.484127, 92.515873), abs=1e-6)
    assert f1 == pytest.approx(0.516667, abs=1e-6)
    assert metrics.r2 == pytest.approx(
        RegressionEvaluator(metricName="r2").evaluate(df)
    )
    rounded_df = df.withColumn("prediction", F.round("prediction"))
    assert f1 == pytest.approx(MulticlassClassificationEvaluator().evaluate(rounded_df))


def test_best_params_minimizes_rmse_and_maximizes_r2(spark):
    candidates = [
        ("rmse", 0, 0.9),
        ("rmse", 2, 0.7),
        ("rmse", 1, 0.7 + 5e-10),
        ("r2", 0, 0.2),
        ("r2", 1, 0.3),
        ("r2", 2, None),
    ]
    df = create_local_dataframe(
        spark, candidates, "metric string, grid_index int, mean_score double"
    )
    best_rows = evaluation.best_params(df, ["metric"], ["grid_index"]).collect()
    assert sorted(row[:3] for row in best_rows) == [("r2", 2, 1), ("rmse", 3, 1)]
