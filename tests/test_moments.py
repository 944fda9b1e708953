import numpy as np

from assayer.operators.moments import DesignSpec, collect_moments, collect_fold_moments
from assayer.session import session_settings, create_local_dataframe

DESIGN = DesignSpec(["far off", "constant"], "part")
SCHEMA = "fold int, `far off` double, constant double, part double"


def test_fold_moments_merge_across_arrow_batches_and_tasks(spark):
    rng = np.random.default_rng(0)
    folds = np.append(rng.integers(2, size=499), 2)
    values = np.column_stack(
        [1e8 + rng.normal(size=500), np.full(500, 0.1), rng.normal(size=500)]
    )
    df = create_local_dataframe(spark, zip(folds.tolist(), *values.T.tolist()), SCHEMA)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        moments_by_fold = collect_fold_moments(df, DESIGN)
    assert list(moments_by_fold) == [0, 1, 2]
    for fold, moments in moments_by_fold.items():
        fold_rows = values[folds == fold]
        assert (moments.n, moments.means[1]) == (len(fold_rows), 0.1)
        np.testing.assert_allclose(moments.means, fold_rows.mean(axis=0), rtol=1e-12)
        np.testing.assert_allclose(
            moments.covariance, np.cov(fold_rows.T, ddof=0), atol=1e-7
        )
        np.testing.assert_array_equal(
            [moments.lowest, moments.highest],
            [fold_rows.min(axis=0), fold_rows.max(axis=0)],
        )


def test_empty_input_yields_empty_moments(spark):
    assert collect_moments(create_local_dataframe(spark, [], SCHEMA), DESIGN).n == 0
