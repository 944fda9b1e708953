import pytest

import corpus_pipeline
from assayer.llm import stages
from assayer.session import create_local_dataframe
from assayer.sources.sinks import write_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    random_text,
    collect_sorted_rows,
)

ITEM = random_text(900, 30)
PASSAGE = random_text(901, 60)
# "Grobnik" is an insult made up for the test.
DOCS = [
    *((n, random_text(n, 80, 300) + " grobnik" * (n % 4 == 0)) for n in range(100)),
    (100, f"{random_text(100, 900)}\n{PASSAGE}"),
    (101, f"{random_text(100, 900)}\n{PASSAGE}".upper().replace("É", "é")),
    (102, f"{PASSAGE} {random_text(102, 200)}"),
    (103, f"{random_text(103, 200)} {ITEM}"),
    (104, random_text(104, 30_000)),
    (105, None),
    (106, ""),
    (107, random_text(107, 70)),
    (107, random_text(107, 70)),
    (None, random_text(108, 70)),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("corpus")
    labels = create_local_dataframe(
        spark, [(n, int(n % 4 == 0)) for n in range(100)], "doc_id long, toxic int"
    )
    labels.write.parquet(f"{input_dir}/labels.parquet")
    create_local_dataframe(
        spark, [(0, ITEM)], "item_id long, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    create_documents_df(spark, DOCS).write.parquet(f"{input_dir}/documents.parquet")
    return str(input_dir)


def test_each_stage_removes_only_expected_content(spark, tables, tmp_path):
    docs = create_documents_df(spark, DOCS)
    expected_ids = [doc_id for doc_id, _ in DOCS[:-1]]
    dropped_ids_by_stage = {
        "toxicity": range(0, 100, 4),
        "near_duplicates": [101, 106, 107],
        "repeated_passages": [],
        "decontamination": [103],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = write_table(stage(spark, docs, tables), f"{tmp_path}/{name}")
        for doc_id in dropped_ids_by_stage[name]:
            expected_ids.remove(doc_id)
        assert output_df.dtypes == docs.dtypes
        assert [(row[0], row[3:]) for row in collect_sorted_rows(output_df, "*")] == [
            (n, CONFLICTING_COLUMNS) for n in expected_ids
        ]
        docs = output_df

    texts = dict(DOCS) | {102: random_text(102, 200), 105: ""}
    assert collect_sorted_rows(docs, "doc_id", "text", "n_chars") == [
        (n, texts[n], len(texts[n]) or None) for n in expected_ids
    ]
    packed_df = corpus_pipeline.run(spark, tables, f"{tmp_path}/out")
    assert collect_sorted_rows(packed_df, "*") == collect_sorted_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, tables), "*"
    )
    assert collect_sorted_rows(packed_df.filter("piece = 0"), "doc_id") == [
        (n,) for n in expected_ids
    ]


def test_deduplication_keeps_one_document_per_group_with_non_unique_ids(spark):
    first, second, third = sorted(random_text(seed, 60) for seed in range(3))
    docs = create_documents_df(
        spark, [(1, second), (5, first), (5, second), (5, third), (9, third)]
    )
    deduplicated_df = stages.drop_near_duplicates(spark, docs, "")
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, second),
        (5, first),
        (9, third),
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_no_rows(spark, tables, stage):
    assert stage(spark, create_documents_df(spark, []), tables).isEmpty()
