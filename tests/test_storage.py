from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from assayer.session import session_settings, create_local_dataframe
from assayer.sources import versioned
from assayer.sources.sinks import append_missing, scratch_tables, write_table
from assayer.sources.storage import Folder, get_shared_folder, new_work_folder
from assayer.sources.verification_store import append_to_logs
from assayer.sources.versioned import VersionedTable
from tests.support import LARGE_SCALE_SETTINGS, get_executed_plan


def create_key_value_df(spark, **values):
    return create_local_dataframe(spark, values.items(), "key string, value int")


def create_eight_row_df(spark, stop_at: int = -1):
    value = (
        when(col("id") == stop_at, raise_error("stopped")).otherwise(0).alias("value")
    )
    return spark.range(0, 8, 1, 4).select(col("id").cast("string").alias("key"), value)


def read_parquet_bytes(folder) -> dict:
    return {path: path.read_bytes() for path in folder.rglob("*.parquet")}


def test_work_folders_are_unique_and_on_shared_storage(spark):
    first, second = (new_work_folder(spark, "purpose") for _ in range(2))
    assert first != second
    assert first.startswith(
        spark.conf.get("spark.checkpoint.dir", None) or get_shared_folder(spark)
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        materialized_df = materialize(create_key_value_df(spark, a=1))
        folder = Folder(spark, materialized_df.inputFiles()[0].rsplit("/", 2)[0])
        assert materialized_df.collect() == [("a", 1)] and folder.exists()
    assert not folder.exists()
    assert Folder(spark, get_shared_folder(spark)).exists()


def test_write_table_fails_if_table_exists(spark, tmp_path):
    write_table(create_key_value_df(spark, a=1), f"{tmp_path}/table")
    with pytest.raises(PySparkException, match="already exists"):
        write_table(create_key_value_df(spark, a=2), f"{tmp_path}/table")


def test_upserts_replace_by_key_and_are_compacted(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], compact_after=2)
    assert not table.exists()
    for changes in ({"a": 1, "b": 1}, {"b": 2}, {"c": None, "b": 3}, {"a": 4}):
        table.upsert(create_key_value_df(spark, **changes))

    assert dict(table.read().collect()) == {"a": 4, "b": 3, "c": None}
    assert dict(table.read(before=2).collect()) == {"a": 1, "b": 2}
    assert dict(
        table.read(keys=create_key_value_df(spark, b=0).select("key")).collect()
    ) == {"b": 3}
    assert dict(table.read_version(2).collect()) == {"c": None, "b": 3}
    assert len(table.superseded()) == 2
    assert not any(
        old in file for old in table.superseded() for file in table.read().inputFiles()
    )
    with pytest.raises(ValueError, match="needs its key"):
        VersionedTable(spark, str(tmp_path)).read()


def test_repeated_appends_are_compacted_into_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "SHELF_VERSIONS", 16)
    table = VersionedTable(spark, str(tmp_path))
    for version in range(100):
        table.append(spark.range(version, version + 1, 1, 1))
    assert (
        len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) == 1 + 4 + 4
    )
    assert sorted(table.read().collect()) == [(n,) for n in range(100)]
    assert sorted(table.read(before=63).collect()) == [(n,) for n in range(63)]
    assert table.read_version(63).collect() == [(63,)]


@pytest.mark.parametrize("filter_keys", [100, 0])
def test_indexed_read_prunes_folders_by_key(spark, tmp_path, monkeypatch, filter_keys):
    monkeypatch.setattr(versioned, "MAX_FILTER_KEYS", filter_keys)
    table = VersionedTable(spark, str(tmp_path), compact_after=2, indexed_by="key")
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        for key in ("hot", "hot", "b", "c", "d"):
            table.append(
                spark.range(0, 4_000, 1, 4).select(lit(key).alias("key"), "id")
            )

        def read(*keys: str):
            return table.read(
                keys=create_local_dataframe(
                    spark, [(key,) for key in keys], "key string"
                )
            )

        assert set(read("c").inputFiles()) == set(table.read_version(3).inputFiles())
        assert (read("b", "d").count(), read("absent").count(), read().count()) == (
            8_000,
            0,
            0,
        )
        partition_sizes = Counter(
            read("hot").select(spark_partition_id(), "id").toPandas().iloc[:, 0]
        )
    assert partition_sizes.total() == 8_000 and max(partition_sizes.values()) <= 4_000


def test_committed_version_is_not_rewritten(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.append(create_key_value_df(spark, a=1), version=0)
    table.append(create_key_value_df(spark), version=1)
    table.append(create_key_value_df(spark, b=2), version=1)
    assert dict(table.read().collect()) == {"a": 1}
    with pytest.raises(ValueError, match="without its checkpoint"):
        table.append(create_key_value_df(spark, c=3), version=0)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(create_key_value_df(spark, a=1))
    with pytest.raises(Exception, match="stopped"):
        table.replace(create_eight_row_df(spark, stop_at=7))
    assert dict(table.read().collect()) == {"a": 1}
    table.replace(create_key_value_df(spark, b=2))
    assert dict(table.read().collect()) == {"b": 2}


def test_retrying_failed_append_writes_each_row_once(spark, tmp_path):
    path = f"{tmp_path}/table"
    append_missing(create_key_value_df(spark, a=1), path, ["key"])
    with pytest.raises(Exception, match="stopped"):
        append_missing(create_eight_row_df(spark, stop_at=7), path, ["key"])
    stored_df = append_missing(
        create_eight_row_df(spark).union(create_key_value_df(spark, a=9)), path, ["key"]
    )
    assert sorted(stored_df.collect()) == [
        *((str(key), 0) for key in range(8)),
        ("a", 1),
    ]


def test_orphaned_task_output_is_not_committed(spark, tmp_path):
    orphaned_path = tmp_path / "_temporary" / "0" / "task_202501010000_0001_m_000000"
    create_key_value_df(spark, a=1).write.parquet(str(orphaned_path))
    assert append_missing(
        create_key_value_df(spark, a=1), str(tmp_path), ["key"]
    ).collect() == [("a", 1)]


def test_logs_are_partitioned_and_append_only(spark, tmp_path):
    schema = "batch_id bigint, factor int, file_class string, io_overhead double"
    initial_rows = [(1, 2, "small", 0.1), (2, 0, "large", 0.0)]
    append_to_logs(create_local_dataframe(spark, initial_rows, schema), str(tmp_path))
    initial_files = read_parquet_bytes(tmp_path)

    new_rows = [(1, 2, "small", 0.5), (1, 10, "small", 0.9)]
    new_rows += [(3, 2, "small", 0.3), (4, -1, "größe/" * 60, 0.0)]
    logs_df = append_to_logs(
        create_local_dataframe(spark, new_rows, schema), str(tmp_path)
    )

    assert sorted(logs_df.select("batch_id", "log_name", "io_overhead").collect()) == [
        (1, "probabilistic_10_small", 0.9),
        (1, "probabilistic_2_small", 0.1),
        (2, "normal_large", 0.0),
        (3, "probabilistic_2_small", 0.3),
        (4, "normal_" + "größe/" * 60, 0.0),
    ]
    assert initial_files.items() <= read_parquet_bytes(tmp_path).items()
    assert spark.read.parquet(f"{tmp_path}/log=probabilistic_2_small").count() == 2


def test_reading_upserts_prunes_unused_columns(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table", ["key"])
    for values in ({"a": 1, "b": 2}, {"a": 3}):
        table.upsert(
            create_key_value_df(spark, **values).withColumn("remark", lit("unused"))
        )
    projected_df = table.read().select("key", "value")
    assert dict(projected_df.collect()) == {"a": 3, "b": 2}
    assert "remark" not in get_executed_plan(projected_df)
