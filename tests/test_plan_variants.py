"""Test budgets, policies, presets and disk loads against a brute-force prefix search on synthetic batches."""

import math
import random
from collections import defaultdict
from itertools import accumulate
from statistics import fmean
from typing import NamedTuple

import pytest

from assayer.plans import verification
from tests.support import assert_rows, january_timestamp, write_rows

TRUE_RATE = 1e-4
SCORES = {1: 0.02, 2: 0.3, 3: 0.6, 4: 0.8, 5: 0.95}
FAILED = {3, 5}
# Batch 4 has no row in the batches table, so it uses the default settings.
SETTINGS = {1: ("small", 2), 2: ("large", 10), 3: ("large", 0), 4: ("small", 2)}


class File(NamedTuple):
    file_id: int
    batch_id: int
    disk_id: int
    size: int

    def probability(self, rate=TRUE_RATE):
        score = SCORES[self.disk_id]
        return score * rate / (score * rate + (1 - score) * (1 - rate))

    def risk(self, rate=TRUE_RATE):
        return self.probability(rate) * self.size / 2e10


_rng = random.Random(0)
FILES = [
    File(n, n % 4 + 1, _rng.randint(1, 5), _rng.choice([10, 10, 25, 400]))
    for n in range(160)
]


def sort_batch_files(batch_id, priority=File.risk):
    return sorted(
        (f for f in FILES if f.batch_id == batch_id), key=lambda f: (-priority(f), f)
    )


def residual_error_rate(files, n_read, rate=TRUE_RATE):
    risks = [file.risk(rate) for file in files[n_read:]]
    single_error_probs = (
        p * math.prod(1 - q for q in risks[:i] + risks[i + 1 :])
        for i, p in enumerate(risks)
    )
    return sum(single_error_probs) / (8 * sum(file.size for file in files))


def shortest_prefix(files, factor, rate=TRUE_RATE):
    return next(
        n
        for n in range(len(files) + 1)
        if factor * residual_error_rate(files, n, rate) <= 1.1e-15
    )


def overhead_and_capture_rate(files, n_read):
    sizes = [f.size for f in files]
    errors = [f.disk_id in FAILED for f in files]
    return sum(sizes[:n_read]) / sum(sizes), sum(errors[:n_read]) / sum(errors)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("plans")
    tables = {
        "drive_models": [("M", 0, 10_000, 1, 2, 1)],
        "disk_scores": [
            (disk, "M", score, int(disk in FAILED), january_timestamp(1))
            for disk, score in SCORES.items()
        ],
        "batches": [
            (batch_id, *SETTINGS[batch_id], january_timestamp(1))
            for batch_id in (1, 2, 3)
        ],
        "batch_files": [(*file, None, None) for file in FILES],
    }
    for name, rows in tables.items():
        write_rows(path / f"{name}.parquet", name, rows)
    return str(path)


def test_budgeted_verification(spark, folder):
    expected = []
    for batch_id in SETTINGS:
        files = sort_batch_files(batch_id)
        cumulative_blocks = list(accumulate(file.size for file in files))
        for budget in (5, 10, 25, 50):
            n = sum(
                100 * blocks_read <= budget * cumulative_blocks[-1]
                for blocks_read in cumulative_blocks
            )
            expected.append(
                (
                    batch_id,
                    budget,
                    n,
                    1e15 * residual_error_rate(files, n),
                    *overhead_and_capture_rate(files, n),
                )
            )
    actual_df = verification.budgeted_verification(spark, folder)
    assert_rows(
        actual_df.withColumn("residual_rate", actual_df.residual_rate * 1e15), expected
    )


def test_ordering_policy_comparison(spark, folder):
    expected = []
    for policy, priority in {
        "risk": File.risk,
        "disk": File.probability,
        "size": lambda f: f.size,
    }.items():
        for batch_id, (_, factor) in SETTINGS.items():
            files = sort_batch_files(batch_id, priority)
            n = shortest_prefix(files, factor)
            expected.append((policy, batch_id, n, *overhead_and_capture_rate(files, n)))
    assert_rows(verification.ordering_policy_comparison(spark, folder), expected)


def test_preset_sensitivity(spark, folder):
    expected = []
    for preset, rate in {1: 404 / 1985684, 2: 1616 / 16321688}.items():
        for batch_id in SETTINGS:
            files = sort_batch_files(batch_id, lambda file, rate=rate: file.risk(rate))
            n = shortest_prefix(files, 2, rate)
            expected.append(
                (preset, batch_id, len(files), n, *overhead_and_capture_rate(files, n))
            )
    assert_rows(verification.preset_sensitivity(spark, folder), expected)


def test_disk_reread_load_and_verification_summary(spark, folder):
    reads_by_disk = defaultdict(list)
    metrics_by_group = defaultdict(list)
    for batch_id, (file_class, factor) in SETTINGS.items():
        files = sort_batch_files(batch_id)
        block_bytes = 4_000 if file_class == "small" else 1 << 20
        n = shortest_prefix(files, factor)
        metrics_by_group[file_class, factor].append(
            (n, *overhead_and_capture_rate(files, n))
        )
        for file in files[:n]:
            reads_by_disk[file.disk_id].append(
                (batch_id, file.size * block_bytes / 2**30)
            )

    loads = [
        (disk, len(r), len(dict(r)), sum(gib for _, gib in r))
        for disk, r in reads_by_disk.items()
    ]
    assert_rows(verification.disk_reread_load(spark, folder), loads)
    columns = {
        group: list(zip(*batch_metrics))
        for group, batch_metrics in metrics_by_group.items()
    }
    summary = [
        (*group, len(n), sum(n), fmean(io), fmean(capture))
        for group, (n, io, capture) in columns.items()
    ]
    assert_rows(verification.verification_summary(spark, folder), summary)
