"""Streaming jobs that consume wine lab results and logged predictions."""

import uuid
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, percentile_approx, unix_seconds

from assayer.functions import metrics
from assayer.functions.clock import utc_day
from assayer.functions.numeric import all_finite
from assayer.operators import evaluation, forest, linear, splits
from assayer.operators.moments import (
    MOMENTS_SCHEMA,
    DesignSpec,
    Moments,
    collect_moments,
)
from assayer.operators.stored_models import score_linear_and_forest
from assayer.session import run_concurrently, create_local_dataframe
from assayer.sources.sinks import scratch_tables
from assayer.sources.tables import (
    LABEL,
    MEASURES,
    filter_rated_wines,
    filter_usable_predictions,
)
from assayer.sources.wine_lines import parse_wine_lines
from assayer.streaming.runner import Lookup, StreamingJob, current


class WineScoring(StreamingJob):
    """Score each wine sample once with its winery's stored models and append it to ``predictions``.

    Samples with a null or non-finite feature go to ``quarantine``.
    """

    source = "wine_samples"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        linear_models: Lookup[DataFrame],
        tree_nodes: Lookup[DataFrame],
    ) -> None:
        super().__init__(spark, output_dir)
        self._models = (linear_models, tree_nodes)
        self.predictions = self.table("predictions")
        self.quarantine = self.table("quarantine")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates(["sample_id"])

    def deliver(self, df: DataFrame, epoch_id: int) -> None:
        is_valid = all_finite(MEASURES)

        def write_predictions() -> None:
            with scratch_tables(self.spark) as materialize:
                # Shuffle only the models for wineries present in this micro-batch.
                winery_ids_df = materialize(df.select("winery_id").distinct())
                model_tables = map(current, self._models)
                models = (
                    table.join(winery_ids_df, "winery_id", "left_semi")
                    for table in model_tables
                )
                self.predictions.append(
                    score_linear_and_forest(df.filter(is_valid), *models), epoch_id
                )

        def quarantine_invalid_rows() -> None:
            self.quarantine.append(df.filter(~is_valid), epoch_id)

        run_concurrently(self.spark, write_predictions, quarantine_invalid_rows)


class DailyMetrics(StreamingJob):
    """Upsert regression metrics per run and UTC day into ``days`` as predictions are logged."""

    source = "holdout_predictions"
    _KEY = ("run_id", "scored_on")

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.days = self.table("days", *self._KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = filter_usable_predictions(
            stream_df.filter(col("scored_at").isNotNull())
        )
        dated_df = valid_df.withColumn("scored_on", utc_day("scored_at"))
        return evaluation.regression_metrics(dated_df, self._KEY, LABEL).drop("mse")

    def deliver(self, df: DataFrame, epoch_id: int) -> None:
        self.days.upsert(df, epoch_id)


class LeastSquaresRefresh(StreamingJob):
    """Incrementally fit OLS on all valid lab lines to date and publish it to ``coefficients``.

    Only sufficient statistics (moments) are stored, so old files are never reprocessed.
    """

    source = "wine_lines"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.coefficients = self.table("coefficients")
        self._moments = self.table("moments")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_wine_lines(stream_df).select("status", *MEASURES, LABEL)

    def deliver(self, df: DataFrame, epoch_id: int) -> None:
        valid_df = df.filter(col("status") == "ok")
        previous_moments = []
        if self._moments.exists(before=epoch_id):
            previous_moments = self._moments.read(before=epoch_id).collect()
        design = DesignSpec(MEASURES, LABEL)
        total_moments = Moments.total(
            design, [*previous_moments, collect_moments(valid_df, design)]
        )
        moments_df = create_local_dataframe(
            self.spark, [total_moments.as_row()], MOMENTS_SCHEMA
        )
        coefficients_df = linear.fit_ols(total_moments).to_table(self.spark).coalesce(1)
        run_concurrently(
            self.spark,
            lambda: self._moments.replace(moments_df, epoch_id),
            lambda: self.coefficients.replace(coefficients_df, epoch_id),
        )


@dataclass(frozen=True)
class RetrainingPolicy:
    """Retraining trigger and evaluation window for the random forest.

    A candidate is trained once the training set has grown by the fraction ``growth`` since the last
    fit, which keeps total training cost to a constant multiple of the latest fit. A value of 0
    retrains on any new training sample.

    The evaluation window starts ``recent`` before the 95th percentile of the holdout set's
    ``tested_at``, so outlier timestamps cannot shift it. It is extended to include ``min_recent``
    samples. If the whole holdout set is smaller than that, the serving model is retained.
    """

    growth: float = 0.1
    recent: timedelta = timedelta(days=14)
    min_recent: int = 200


class ForestRetraining(StreamingJob):
    """Retrain the wine quality forest as labeled samples arrive, promoting it only if RMSE improves.

    A fifth of the samples, split by ID, is held out. When the policy triggers, a candidate is
    trained on all other samples to date, and replaces the serving model if its RMSE on the recent
    holdout samples is lower. ``decisions`` logs each evaluation, and its latest row identifies the
    serving model, so a promotion commits atomically with that row.
    """

    source = "wine_samples"
    _DECISION = (
        "delivery bigint, n_train bigint, n_recent bigint, candidate_rmse double, "
        "incumbent_rmse double, promoted boolean, serving_delivery bigint, serving_model string"
    )

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        spec: forest.ForestSpec,
        rule: RetrainingPolicy = RetrainingPolicy(),
    ) -> None:
        super().__init__(spark, output_dir)
        self._spec, self._rule = spec, rule
        self.wines = self.table("wines")
        self.decisions = self.table("decisions")
        self._intake = self.table("intake")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_rated_wines(
            stream_df.select("sample_id", "tested_at", *MEASURES, LABEL)
        )

    def serving_model(self) -> PipelineModel | None:
        """Load the current serving model, if any, for :func:`assayer.operators.forest.predict`."""
        last_decision = self._last_contest()
        return (
            PipelineModel.load(f"{self.folder}/{last_decision.serving_model}")
            if last_decision
            else None
        )

    def deliver(self, df: DataFrame, epoch_id: int) -> None:
        self.wines.append(df, epoch_id)
        self._intake.append(self._sets(df).train.groupBy().count(), epoch_id)
        (n_train,) = self._intake.read().groupBy().sum().first()
        last_decision = self._last_contest(before=epoch_id)
        decisions = []
        if n_train > (
            last_decision.n_train * (1 + self._rule.growth) if last_decision else 0
        ):
            decisions.append(
                (epoch_id, n_train, *self._contest(n_train, last_decision, epoch_id))
            )
        self.decisions.append(
            create_local_dataframe(self.spark, decisions, self._DECISION), epoch_id
        )

    def _sets(self, wines_df: DataFrame) -> splits.TrainTestSplit:
        return splits.separate_train_test(splits.random_split(wines_df, self._spec.key))

    def _contest(self, n_train: int, last_decision: Row | None, epoch_id: int) -> tuple:
        serving_epoch_id, serving_path = (
            last_decision[-2:] if last_decision else (None, None)
        )
        train_df, holdout_df = self._sets(self.wines.read())
        eval_df = self._recent_wines(holdout_df)

        def evaluate(model: PipelineModel) -> tuple[int, float | None]:
            predictions_df = forest.predict(model, eval_df)
            return tuple(
                predictions_df.agg(
                    count("*"), metrics.rmse(LABEL, "prediction")
                ).first()
            )

        def evaluate_incumbent() -> float | None:
            full_path = f"{self.folder}/{serving_path}"
            return evaluate(PipelineModel.load(full_path))[1] if serving_path else None

        candidate, incumbent_rmse = run_concurrently(
            self.spark,
            lambda: forest.fit_forest(train_df, self._spec, n_train),
            evaluate_incumbent,
        )
        n_recent, candidate_rmse = evaluate(candidate)
        has_enough_samples = n_recent >= max(self._rule.min_recent, 1)
        promoted = not serving_path or (
            has_enough_samples and candidate_rmse < incumbent_rmse
        )
        if promoted:
            serving_epoch_id, serving_path = (
                epoch_id,
                f"models/{epoch_id}-{uuid.uuid4().hex}",
            )
            candidate.save(f"{self.folder}/{serving_path}")
        return (
            n_recent,
            candidate_rmse,
            incumbent_rmse,
            promoted,
            serving_epoch_id,
            serving_path,
        )

    def _recent_wines(self, holdout_df: DataFrame) -> DataFrame:
        """Return the holdout samples in the evaluation window, or all if too few have a timestamp."""
        timestamps_df = holdout_df.select(
            unix_seconds("tested_at").alias("second")
        ).dropna()
        latest_df = timestamps_df.orderBy(desc("second")).limit(self._rule.min_recent)
        n_latest, min_recent_start = latest_df.agg(count("*"), F.min("second")).first()
        if n_latest < max(self._rule.min_recent, 1):
            return holdout_df
        (p95_timestamp,) = timestamps_df.agg(percentile_approx("second", 0.95)).first()
        window_start = min(
            p95_timestamp - self._rule.recent.total_seconds(), min_recent_start
        )
        return holdout_df.filter(unix_seconds("tested_at") >= window_start)

    def _last_contest(self, before: int | None = None) -> Row | None:
        if not self.decisions.exists(before):
            return None
        return self.decisions.read(before).orderBy(desc("delivery")).first()
