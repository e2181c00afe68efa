from functools import partial

import pytest

from starmart.session import create_local_df
from starmart.sources.stored import (
    AppendTable,
    KeyedTable,
    SnapshotTable,
    publish_table,
    read_published,
)
from tests.helpers import with_failing_column, collect_as_dict, rows


@pytest.mark.parametrize(
    ("kind", "method", "after_restart"),
    [
        (SnapshotTable, "replace", [(1,)]),
        (AppendTable, "append", [(0,), (1,)]),
        (partial(KeyedTable, key=["id"]), "put", [(0,), (1,)]),
    ],
)
def test_uncommitted_write_is_not_visible_to_readers(
    spark, tmp_path, kind, method, after_restart
):
    table = kind(spark, str(tmp_path), "id bigint")
    assert rows(table.read()) == []
    write = getattr(table, method)
    write(spark.range(1))
    with pytest.raises(Exception, match="stopped at"):
        write(with_failing_column(spark.range(5, 6), "id"))
    spark.range(7, 8).write.parquet(table.next_folder())
    assert rows(table.read()) == [(0,)]

    write(spark.range(1, 2))
    assert rows(table.read()) == after_restart


def test_appends_match_columns_by_name_and_skip_empty_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint, name string")
    batch_df = create_local_df(
        spark, [("a", True, 1)], "name string, extra boolean, id int"
    )
    table.append(batch_df)
    table.append(batch_df.limit(0))
    assert rows(table.last_append()) == rows(table.read()) == [(1, "a")]


def test_append_compaction_bounds_directory_count_and_write_amplification(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), "id bigint", ["id"])
    for batch_id in range(50):
        table.append(
            spark.range(batch_id * 1_000, (batch_id + 1) * 1_000, numPartitions=1)
        )
        assert len(table.folders()) <= 8
    assert rows(table.read()) == rows(spark.range(50_000))
    assert rows(table.last_append()) == rows(spark.range(49_000, 50_000))
    assert spark.read.parquet(*table.published()).count() < 4 * 50_000


def test_keyed_table_compacts_only_after_enough_upserts_accumulate(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id int, batch int", ["id"])
    expected = {}
    batches = [
        [None, *range(10_000)],
        [None, 1],
        [1, -1],
        range(5_000, 12_000),
        [2],
        [None],
    ]
    for batch_id, ids in enumerate(batches):
        batch = dict.fromkeys(ids, batch_id)
        table.put(create_local_df(spark, batch.items(), table.ddl))
        expected |= batch
        assert collect_as_dict(table.read(), "id", "batch") == expected
    rows_written = [
        spark.read.parquet(version_dir).count() for version_dir in table.published()
    ]
    assert rows_written == [10_001, 2, 3, 7_003, 12_002, 1]


def test_reader_keeps_its_snapshot_when_new_version_is_published(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    snapshot_df = publish_table(spark.range(1), str(tmp_path))
    publish_table(spark.range(5, 6), str(tmp_path))
    assert rows(snapshot_df) == [(0,)]
    assert rows(read_published(spark, str(tmp_path))) == [(5,)]
