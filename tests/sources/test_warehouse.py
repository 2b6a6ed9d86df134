"""Tests for table consistency under failed writes, retries and schema evolution."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from sluicebox import Warehouse
from sluicebox.sources.datasets import collect_config_rows, from_rows
from sluicebox.sources.scratch import (
    CHECKPOINT_DIR_CONF,
    materialize,
    materialized_briefly,
    get_scratch_root,
    make_unique_name,
)
from tests.compare import collect_rows


def ids(warehouse, table):
    return sorted(row.id for row in warehouse.read(table).collect())


def make_failing_df(spark):
    df = spark.range(100, numPartitions=4)
    return df.selectExpr("if(id = 99, raise_error('lost executor'), id) AS id")


def reopened(warehouse):
    """Reopen the warehouse in a new namespace to simulate a session with an empty catalog."""
    return Warehouse(warehouse.spark, make_unique_name("reopened"), warehouse.location)


def test_replace_overwrites_rows_and_schema_when_reading_same_table(spark, warehouse):
    table_df = warehouse.replace("t", spark.range(3))
    warehouse.replace(
        "t", table_df.selectExpr("string(id + 1) AS text").filter("text != '2'")
    )
    assert sorted(collect_rows(warehouse.sql("SELECT * FROM t"))) == [("1",), ("3",)]
    assert len(warehouse.superseded_folders("t")) == 1


def test_failed_replace_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("t", spark.range(2), write_id="good")
    with pytest.raises(Exception, match="lost executor"):
        warehouse.replace("t", make_failing_df(spark), write_id="bad")
    for instance in (warehouse, reopened(warehouse)):
        assert (ids(instance, "t"), instance.replaced_by("t")) == ([0, 1], "good")


def test_replace_does_not_drop_existing_managed_table(spark, warehouse):
    spark.range(2).write.saveAsTable(warehouse.qualified("theirs"))
    with pytest.raises(ValueError, match="external"):
        warehouse.replace("theirs", spark.range(5))
    assert ids(warehouse, "theirs") == [0, 1]


def test_append_is_idempotent_across_retries(spark, warehouse):
    warehouse.append("t", spark.range(1), "first")
    with pytest.raises(Exception, match="lost executor"):
        warehouse.append("t", make_failing_df(spark), "second")
    assert ids(warehouse, "t") == [0]
    for _ in range(2):
        warehouse.append("t", spark.range(5, 7), "second")
    assert ids(warehouse, "t") == ids(reopened(warehouse), "t") == [0, 5, 6]


def test_append_evolves_schema_without_rewriting_files(spark, warehouse):
    warehouse.append("t", from_rows(spark, [(1, "a")], "id int, old string"), "first")
    original_files = set(warehouse.read("t").inputFiles())
    warehouse.append("t", from_rows(spark, [("b", 2)], "new string, id int"), "second")
    assert original_files < set(warehouse.read("t").inputFiles())
    for instance in (warehouse, reopened(warehouse)):
        assert sorted(collect_rows(instance.read("t"))) == [
            (1, "a", None),
            (2, None, "b"),
        ]


def test_append_and_partition_overwrite_reject_incompatible_table(spark, warehouse):
    warehouse.replace("t", spark.range(2))
    with pytest.raises(ValueError, match="appendable"):
        warehouse.append("t", spark.range(1), "more")
    with pytest.raises(ValueError, match="partitioned"):
        warehouse.replace_partitions("t", spark.range(1))
    assert ids(warehouse, "t") == [0, 1]


def test_view_reflects_table_replacement(spark, warehouse):
    warehouse.replace("t", spark.range(1).withColumn("hidden", F.lit(0)))
    warehouse.publish_view("v", "t", ["id"])
    warehouse.replace("t", spark.range(7, 8).withColumn("hidden", F.lit(0)))
    assert collect_rows(warehouse.sql("SELECT * FROM v WHERE id > :low", low=3)) == [
        (7,)
    ]


def test_file_format_is_configurable(spark, tmp_path):
    warehouse = Warehouse(
        spark, make_unique_name("orc"), str(tmp_path), file_format="orc"
    )
    for write_id in ("first", "second"):
        warehouse.append("t", spark.range(1), write_id)
    assert ids(warehouse, "t") == [0, 0]
    assert all(file.endswith(".orc") for file in warehouse.read("t").inputFiles())


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_CONF) in file for file in files)


def test_temporary_materialization_deletes_only_its_own_dir(spark):
    materialized_df = materialize(spark.range(3))
    with materialized_briefly(materialized_df) as temp_df:
        temp_dir = Path(urlparse(temp_df.inputFiles()[0]).path).parent
        assert temp_dir.exists() and temp_df.count() == 3
    assert not temp_dir.exists() and materialized_df.count() == 3


def test_scratch_root_falls_back_to_warehouse_without_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:/w/"}
    )
    assert get_scratch_root(session) == "hdfs:/w/scratch"


def test_collect_config_rows_does_not_truncate(spark):
    assert len(collect_config_rows(spark.range(10_001))) == 10_001


def test_append_rejects_lossy_cast(spark, warehouse):
    warehouse.append("t", spark.range(1), "first")
    with pytest.raises(ValueError, match="id is bigint .* double"):
        warehouse.append("t", spark.sql("SELECT 2.7D AS id, 'x' AS note"), "second")
    warehouse.append("t", spark.sql("SELECT int(2) AS id"), "second")
    assert sorted(collect_rows(warehouse.read("t"))) == [(0,), (2,)]


@pytest.mark.parametrize("keys", [[], ["parity"]])
def test_write_ids_persist_for_empty_appends_and_deleted_rows(spark, warehouse, keys):
    df = spark.range(3).withColumn("parity", F.expr("id % 2"))
    warehouse.append("t", df, "emptied", keys)
    warehouse.append("t", df.limit(0), "empty", keys)
    warehouse.rewrite("t", lambda table_df: table_df.limit(0), F.lit(True))
    for instance in (warehouse, reopened(warehouse)):
        assert [
            instance.has_write("t", write_id)
            for write_id in ("emptied", "empty", "other")
        ] == [1, 1, 0]
        assert (ids(instance, "t"), instance.last_write("t")) == ([], "empty")


@pytest.mark.parametrize("in_new_catalog", [False, True])
@pytest.mark.parametrize("step", ["ADD IF NOT EXISTS", "'2') SET LOCATION"])
def test_interrupted_partition_swap_loses_no_rows(
    spark, warehouse, monkeypatch, step, in_new_catalog
):
    def make_df(*values):
        return from_rows(
            spark, [(n, n % 10 or None) for n in values], "id int, part int"
        )

    def fail_at_step(statement, *args, sql=spark.sql):
        if step in statement:
            raise ConnectionError
        return sql(statement, *args)

    warehouse.replace("t", make_df(0, 1, 2, 3), partition_by=["part"])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(spark, "sql", fail_at_step)
        warehouse.replace_partitions("t", make_df(0, 10, 1, 11, 2, 12))
    assert ids(warehouse, "t")[:4] == [0, 1, 2, 3]
    restarted = reopened(warehouse) if in_new_catalog else warehouse
    restarted.replace_partitions("t", make_df(3, 13))
    assert ids(restarted, "t") == [0, 1, 2, 3, 10, 11, 12, 13]
    assert len(restarted.superseded_folders("t")) == 4


def test_supports_catalog_qualified_namespace(spark, tmp_path):
    schema = make_unique_name("qualified")
    warehouse = Warehouse(
        spark, f"spark_catalog.{schema}", str(tmp_path / "é [1] 100%")
    )
    for write_id in ("first", "second"):
        warehouse.append("t", spark.range(1), write_id)
    assert collect_rows(spark.sql(f"SELECT id FROM spark_catalog.{schema}.t")) == [
        (0,),
        (0,),
    ]
    assert collect_rows(warehouse.sql("SELECT count(*) FROM t")) == [(2,)]
    assert spark.catalog.currentDatabase() == "default"
