"""Generators for small edge-case tables that satisfy little beyond their data contracts.

All data is synthetic, including the deliberately malformed lines. Each table has a hot key with
about a third of its rows, and IDs span the full 64-bit range.
"""

import random
from datetime import timedelta
from pathlib import Path

from assayer.sources.tables import MEASURES
from tests.support import january_timestamp, write_rows

NAN, INF = float("nan"), float("inf")
LOWEST_ID, HIGHEST_ID = -(1 << 63), (1 << 63) - 1

HEADER = ";".join(f'"{name.replace("_", " ")}"' for name in (*MEASURES, "quality"))
MEASURE_MEANS = (6.9, 0.28, 0.34, 6.0, 0.046, 35.0, 137.0, 0.994, 3.2, 0.5, 10.6)
MEASURE_STDDEVS = (0.8, 0.1, 0.1, 2.0, 0.017, 15.0, 40.0, 0.003, 0.15, 0.11, 1.2)

DRIVE_MODELS = [
    ("AB1", 2, 2_000_000, 400, 800, 400),
    ("AB1X", 1, 900_000, 170, 340, 170),
    ("C D+7", 5, 1_500_000, 96, 150, 90),
    ("UNUSED", 9, 74_000, 31, 62, 31),
]


def write_all_tables(output_dir: Path) -> None:
    """Generate all test tables and write them to ``output_dir`` as Parquet."""
    rng = random.Random(7)
    winery_ids, disk_ids = ids(rng, 12), ids(rng, 150)
    batch_ids, run_ids = ids(rng, 30), ids(rng, 14)
    tables = {
        "wine_lines": wine_lines(rng, 400),
        "wine_samples": with_duplicates(rng, wine_samples(rng, winery_ids, 700)),
        "linear_models": linear_models(rng, winery_ids[:8]),
        "tree_nodes": tree_nodes(rng, [winery_ids[0], *winery_ids[3:], 5]),
        "tuning_runs": tuning_runs(run_ids[:-2]),
        "holdout_predictions": with_duplicates(rng, predictions(rng, run_ids, 900)),
        "drive_models": DRIVE_MODELS,
        "disk_scores": disk_scores(rng, disk_ids[:-10]),
        "score_lines": score_lines(rng, disk_ids, 450),
        "batches": generate_batch_settings(rng, [*batch_ids[:-3], 3]),
        "batch_files": with_duplicates(
            rng, batch_files(rng, batch_ids, disk_ids, 1_500)
        ),
    }
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", name, rows)


def ids(rng: random.Random, count: int) -> list[int]:
    return [
        HIGHEST_ID,
        LOWEST_ID,
        *(rng.getrandbits(64) + LOWEST_ID for _ in range(count - 2)),
    ]


def pick_skewed_key(rng: random.Random, keys: list):
    return keys[0] if rng.random() < 1 / 3 else rng.choice(keys)


def maybe_edge_case(rng: random.Random, value, *edge_cases, share: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < share else value


def with_duplicates(rng: random.Random, rows: list) -> list:
    rows = [*rows, *rng.choices(rows, k=len(rows) // 10), *[rows[5]] * (len(rows) // 2)]
    rng.shuffle(rows)
    return rows


def random_timestamp(rng: random.Random):
    return january_timestamp(1) + timedelta(minutes=rng.randrange(0, 90 * 24 * 60, 731))


def generate_wine(rng: random.Random) -> tuple[list[float], int]:
    z = [round(rng.gauss(0, 1), 1) for _ in MEASURES]
    quality = round(6 + 0.6 * z[10] - 0.4 * z[1] + 0.4 * abs(z[5]) + rng.gauss(0, 0.4))
    return [
        round(mean + x * std, 5)
        for mean, x, std in zip(MEASURE_MEANS, z, MEASURE_STDDEVS)
    ], quality


def wine_samples(rng: random.Random, winery_ids: list[int], count: int) -> list:
    vineyards = ["Côte", "Co\u0302te", "côte ", "", "坂", "x" * 1_500, None, *"abcdefg"]
    rows = []
    for sample_id in ids(rng, count):
        features, quality = generate_wine(rng)
        features = [
            maybe_edge_case(rng, x, None, NAN, INF, -INF, 0.0, share=0.01)
            for x in features
        ]
        origin = (
            maybe_edge_case(rng, pick_skewed_key(rng, winery_ids), None),
            pick_skewed_key(rng, vineyards),
        )
        quality = maybe_edge_case(
            rng, quality + (origin[1] == "a"), None, None, None, 0
        )
        rows.append(
            (
                sample_id,
                *origin,
                maybe_edge_case(rng, random_timestamp(rng), None),
                *features,
                quality,
            )
        )
    return rows


def wine_lines(rng: random.Random, count: int) -> list:
    invalid_fields = ["", "7\n", *"NA NaN inf <0.3 7,1 1e999 0x1p3 1d ٣ 1e .".split()]
    valid_fields = ["7.", ".5", "+1e-05", " 3\t", "4\r", "+5", "3000000000"]
    headers = [HEADER, "\ufeff" + HEADER, HEADER.replace('"', "") + "\r"]
    non_data_lines = ["", " \t\r", *headers, "#" * 4_000]
    rows = []
    for line_id in ids(rng, count):
        features, quality = generate_wine(rng)
        edge_cases = [*invalid_fields, *valid_fields[:-1]]
        fields = [
            maybe_edge_case(rng, str(x), *edge_cases, share=0.02) for x in features
        ]
        fields.append(
            maybe_edge_case(
                rng, str(quality), "6.0", "Quality", *valid_fields[3:], share=0.05
            )
        )
        line = ";".join(fields)
        line = maybe_edge_case(rng, line, line + ";", line[:20], *non_data_lines)
        file_name = pick_skewed_key(rng, ["big.csv", "ü b.csv", *map(str, range(30))])
        rows.append((line_id, file_name, rng.randint(1, 40), line))
    return [
        *rows,
        (1, "big.csv", 0, "\ufeff" + HEADER),
        (2, "only-header.csv", 1, HEADER),
    ]


def linear_models(rng: random.Random, winery_ids: list[int]) -> list:
    models = [
        (winery_id, 1.0, [rng.gauss(0, 0.1) for _ in MEASURES])
        for winery_id in winery_ids[:-1]
    ]
    return [*models, (winery_ids[-1], -2.5, [0.0] * len(MEASURES))]


def tree_nodes(rng: random.Random, winery_ids: list[int]) -> list:
    """Generate branching and single-node trees, splits with a null field, and one chain of depth 90."""
    id_iter, rows = iter(ids(rng, 20_000)), []

    def build_subtree(
        tree_key: tuple[int, int],
        depth: int,
        is_root: bool = False,
        chain: bool = False,
    ) -> int:
        node_id, split = next(id_iter), [None] * 4
        if depth:
            idx = rng.randrange(len(MEASURES))
            z = rng.choice([-3.0, -2.5] if chain else [-0.5, 0.0, 0.7])
            left = build_subtree(tree_key, 0 if chain else rng.randrange(depth))
            right = build_subtree(tree_key, depth - 1, chain=chain)
            split = [
                MEASURES[idx],
                round(MEASURE_MEANS[idx] + z * MEASURE_STDDEVS[idx], 5),
                left,
                right,
            ]
            if not chain and rng.random() < 0.05:
                split[rng.randrange(4)] = None
        node_stats = (
            3**depth if depth < 9 else 9,
            rng.uniform(3, 9),
            rng.uniform(0, 1),
        )
        rows.append((node_id, *tree_key, is_root, *split, *node_stats))
        return node_id

    for winery_id in winery_ids:
        for _ in range(7 if winery_id == winery_ids[0] else rng.randint(1, 3)):
            build_subtree((next(id_iter), winery_id), rng.randint(0, 5), is_root=True)
    build_subtree((next(id_iter), winery_ids[1]), 90, is_root=True, chain=True)
    build_subtree((next(id_iter), 6), 0, is_root=True)
    rng.shuffle(rows)
    return rows


def tuning_runs(run_ids: list[int]) -> list:
    metrics = ["r2", "rmse", "neg_mse", "rmse", "R2", None]
    return [
        (run_id, i % 2, i // 7, "alpha", float(i), metrics[i % 6])
        for i, run_id in enumerate(run_ids)
    ]


def predictions(rng: random.Random, run_ids: list[int], count: int) -> list:
    rows = []
    for prediction_id in ids(rng, count):
        run_id = pick_skewed_key(rng, run_ids)
        label = (
            7
            if run_id == run_ids[6]
            else maybe_edge_case(rng, rng.randint(4, 8), None, 0, -3)
        )
        prediction = maybe_edge_case(
            rng, rng.gauss(6, 1), None, NAN, INF, -0.5, -0.2, 4.5, 5.5, 1e6
        )
        fold = maybe_edge_case(rng, rng.randrange(3), None)
        rows.append(
            (
                prediction_id,
                run_id,
                fold,
                label,
                prediction,
                maybe_edge_case(rng, random_timestamp(rng), None),
            )
        )
    return rows


def disk_scores(rng: random.Random, disk_ids: list[int]) -> list:
    rows = [(disk_ids[0], "AB1", 0.62, 0, january_timestamp(5))]
    for disk_id in disk_ids[1:]:
        model = maybe_edge_case(
            rng, pick_skewed_key(rng, ["AB1", "AB1X", "C D+7"]), "ab1", "ZZ", None
        )
        score = maybe_edge_case(
            rng, rng.random(), 0.0, 1.0, 0.5, 0.5, -0.1, 1.5, NAN, None, share=0.2
        )
        failed = maybe_edge_case(rng, int(rng.random() < 0.3), None, 2)
        rows.append(
            (disk_id, model, score, failed, january_timestamp(rng.randint(3, 6)))
        )
    return rows


def score_lines(rng: random.Random, disk_ids: list[int], count: int) -> list:
    paths = [
        "/a/AB1.csv",
        "/a/AB1X.csv",
        "/was_AB1/ü/C D+7.csv",
        "/C D+7/x",
        "/ab1.csv",
    ]
    rows = []
    for line_id in ids(rng, count):
        score = maybe_edge_case(
            rng, str(round(rng.random(), 4)), " .5\t", "1", "0", "1.2", "NaN", ""
        )
        flag = rng.choice(["0", "0", "1", "1.0", "1e0\r", "NA", "1,extra"])
        line = maybe_edge_case(rng, f"x,y,{score},{flag}", "", "x,y", f"x,y,{score}")
        scored_at = january_timestamp(rng.randint(3, 6))
        rows.append(
            (
                line_id,
                pick_skewed_key(rng, disk_ids),
                rng.choice(paths),
                scored_at,
                line,
            )
        )
    return rows


def generate_batch_settings(rng: random.Random, batch_ids: list[int]) -> list:
    classes = ["small", "medium", "large", "Large", None, "", "größe/α=1%", "y" * 300]
    factors = [None, -1, 0, 1, 2, 2, 100]
    rows = [(batch_ids[0], "small", 2, january_timestamp(1))]
    for batch_id in batch_ids[1:]:
        rows.append(
            (batch_id, rng.choice(classes), rng.choice(factors), january_timestamp(1))
        )
    return rows


def batch_files(
    rng: random.Random, batch_ids: list[int], disk_ids: list[int], count: int
) -> list:
    rows = []
    for file_id in ids(rng, count):
        size = maybe_edge_case(
            rng, rng.choice([512, rng.randint(1, 1024)]), None, 0, -4
        )
        size = maybe_edge_case(rng, size, 9_999_999_999, share=0.003)
        path = maybe_edge_case(
            rng, f"/pool/{file_id}", None, "", 'ü,"q"\n', "p" * 2_500
        )
        foreign_keys = (
            pick_skewed_key(rng, batch_ids),
            maybe_edge_case(rng, pick_skewed_key(rng, disk_ids), None, share=0.03),
        )
        rows.append(
            (
                file_id,
                *foreign_keys,
                size,
                path,
                maybe_edge_case(rng, random_timestamp(rng), None),
            )
        )
    return rows
