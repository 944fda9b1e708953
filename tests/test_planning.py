import math
import random
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException

from assayer.operators import planning
from assayer.plans import verification, verification_sql
from assayer.session import session_settings, create_local_dataframe
from assayer.sources.verification_store import WorkList
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    collect_by_key,
    data_dir,
    get_executed_plan,
    run_sql,
)

FILES_SCHEMA = (
    "batch_id bigint, file_id bigint, size_blocks bigint, risk double, is_error boolean"
)
BATCH_SCHEMA = "batch_id bigint, factor int, file_class string"


def probability_of_exactly_one(risks: list[float]) -> float:
    no_error_probs = [1 - risk for risk in risks]
    return sum(
        risk * math.prod(no_error_probs[:i] + no_error_probs[i + 1 :])
        for i, risk in enumerate(risks)
    )


def brute_force_plan(risks: list[float], total_size: int, factor: int) -> list[int]:
    """Return the shortest prefix of file IDs, ordered by descending risk, that meets the target error rate."""
    ranked_ids = sorted(
        range(len(risks)), key=lambda file_id: (-risks[file_id], file_id)
    )
    for length in range(len(risks) + 1):
        rate = probability_of_exactly_one(
            [risks[file_id] for file_id in ranked_ids[length:]]
        ) / (8 * total_size)
        if factor <= 0 or rate <= 1.1e-15 / factor:
            return ranked_ids[:length]
    raise AssertionError("an empty rest always passes")


def plan(spark, cases: list[tuple[list[float], int, int]]) -> list[list[int]]:
    """Plan each ``(risks, total_size, factor)`` case as one batch and return the selected file IDs per batch."""
    files = [
        (
            batch_id,
            file_id,
            total_size - len(risks) + 1 if file_id == 0 else 1,
            risk,
            False,
        )
        for batch_id, (risks, total_size, _) in enumerate(cases)
        for file_id, risk in enumerate(risks)
    ]
    batches = [
        (batch_id, factor, "small") for batch_id, (_, _, factor) in enumerate(cases)
    ]
    plan_df = planning.plan_verification(
        create_local_dataframe(spark, files, FILES_SCHEMA),
        create_local_dataframe(spark, batches, BATCH_SCHEMA),
    )
    selected = defaultdict(list)
    for row in plan_df.where("selected").orderBy("risk_rank").collect():
        selected[row.batch_id].append(row.file_id)
    return [selected[batch_id] for batch_id in range(len(cases))]


def test_worked_examples(spark):
    risks = [4e-13, 8e-13, 1e-13, 4e-13]
    examples = {
        "already within the tolerance": ((risks, 200, 1), []),
        "the rest passes only by the tolerance": ((risks, 106, 1), [1]),
        "a tie goes to the lower id": ((risks, 100, 1), [1, 0]),
        "a tighter target": ((risks, 100, 2), [1, 0, 3]),
        "only the empty rest passes": ((risks, 100, 10), [1, 0, 3, 2]),
        "checking is off": ((risks, 100, 0), []),
        "the whole batch passes though its parts do not": (([0.9] * 3, 10**13, 1), []),
    }
    cases, expected = zip(*examples.values())
    assert dict(zip(examples, plan(spark, list(cases)))) == dict(
        zip(examples, expected)
    )


def test_plans_match_brute_force_search(spark, small_tasks):
    rng, cases = random.Random(3), []
    for n_files in [*range(1, 40), 120, 150]:
        low_risks = [
            rng.choice([0.0, 3e-12, rng.random() * 1e-11]) for _ in range(n_files)
        ]
        cases.append((low_risks, n_files * 500, rng.choice([-1, 1, 2, 10])))
        # With high risks, the probability of exactly one error rises and then falls as more files are verified.
        high_risks = [rng.random() * 0.5 for _ in range(n_files)]
        cases.append((high_risks, int(10 ** rng.uniform(11, 14)), 1))
    expected = [brute_force_plan(*case) for case in cases]
    assert plan(spark, cases) == expected
    assert (
        sum(0 < len(selected) < len(case[0]) for selected, case in zip(expected, cases))
        > 20
    )


def test_out_of_range_risk_raises(spark):
    with pytest.raises(PySparkException, match="risk must be"):
        plan(spark, [([0.1, 1.0], 10, 2)])


def test_stricter_target_never_selects_fewer_files(spark):
    sweep = collect_by_key(
        verification.factor_sweep(spark, data_dir("sf0.001")), "file_class", "factor"
    )
    for file_class in {file_class for file_class, _ in sweep}:
        selected_counts = [
            sweep[file_class, factor].n_selected
            for factor in verification.SWEEP_FACTORS
        ]
        assert selected_counts[0] == 0
        assert selected_counts == sorted(selected_counts)


def test_approx_cutoff_is_tight_lower_bound_on_exact_cutoff(spark, awkward):
    files_by_batch = defaultdict(list)
    for file in run_sql(verification_sql.VERIFICATION_PLAN, awkward).to_pylist():
        files_by_batch[file["batch_id"]].append(file)
    cutoffs = collect_by_key(
        verification.approx_verification_cutoff(spark, awkward), "batch_id"
    )

    assert cutoffs.keys() == files_by_batch.keys()
    for batch_id, files in files_by_batch.items():
        row = cutoffs[batch_id]
        exact_cutoff = min(
            (file["risk"] for file in files if file["selected"]), default=None
        )
        assert row.n_files == len(files)
        if exact_cutoff is None:
            assert (row.cutoff, row.n_selected) == (None, 0)
        else:
            assert 0.95 * exact_cutoff <= row.cutoff <= exact_cutoff
            assert row.n_selected == sum(file["risk"] >= row.cutoff for file in files)


def test_audit_quarantines_all_invalid_files(spark, awkward, tmp_path):
    audit = verification.file_input_audit(spark, awkward, f"{tmp_path}/audit").collect()
    quarantine = collect_by_key(
        spark.read.parquet(f"{tmp_path}/audit/quarantined=true"), "file_id"
    )
    assert len(quarantine) == sum(row.n_files for row in audit if row.status != "ok")
    reasons = {"bad_size", "no_disk", "unknown_disk", "unknown_model", "bad_score"}
    assert {row.status for row in quarantine.values()} == reasons


def test_replanning_updates_work_list_idempotently(spark, awkward, tmp_path):
    work_list = WorkList(spark, str(tmp_path))
    original_ids = set(
        collect_by_key(
            verification.files_to_verify(spark, awkward, str(tmp_path)), "file_id"
        )
    )
    changes = verification.replan_after_rescore(spark, awkward, str(tmp_path)).collect()
    updated_table = work_list.read().toArrow()

    added, dropped = (
        {r.file_id for r in changes if r.change == c} for c in ("added", "dropped")
    )
    assert added and dropped
    assert set(updated_table["file_id"].to_pylist()) == original_ids - dropped | added
    for _, read_orders in updated_table.to_pandas().groupby("batch_id")["read_order"]:
        assert sorted(read_orders) == list(range(1, len(read_orders) + 1))

    assert verification.replan_after_rescore(spark, awkward, str(tmp_path)).isEmpty()
    assert_same_rows(work_list.read(), updated_table)
    overwritten_df = verification.files_to_verify(spark, awkward, str(tmp_path))
    assert set(collect_by_key(overwritten_df, "file_id")) == original_ids


def test_log_batches_is_idempotent(spark, awkward, tmp_path):
    first_run = verification.log_batches(spark, awkward, str(tmp_path)).toArrow()
    expected = run_sql(verification_sql.BATCH_VERIFICATION_REPORT, awkward)
    assert_same_rows(first_run.select(expected.column_names), expected)
    assert_same_rows(verification.log_batches(spark, awkward, str(tmp_path)), first_run)


def test_skewed_disk_id_triggers_skew_join(spark, awkward):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        plan_text = get_executed_plan(verification.batch_error_rates(spark, awkward))
    assert "SortMergeJoin(skew=true) [disk_id" in plan_text
    assert "file_path" not in plan_text
