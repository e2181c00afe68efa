import pytest

from starmart.plans.growing import IncrementalWarehouse
from starmart.schemas import MASTER_DATA
from starmart.session import configured
from starmart.sources.stored import SnapshotTable
from tests.helpers import rows
from tests.inputs import make_posting


def test_quarantines_event_until_vendor_arrives_and_stores_it_once_across_retries(
    spark, stage, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    first_staging = stage(
        postings=[
            make_posting(1, vendor_id=2),
            make_posting(2),
            make_posting(3, vendor_id=9),
        ]
        * 2
    )
    vendors = [{"vendor_id": 2}, {"vendor_id": 1, "vendor_name": "renamed"}]
    second_staging = stage(
        postings=[make_posting(4), make_posting(3, vendor_id=9)], raw_vendors=vendors
    )
    first_batch = {name: first_staging[name] for name in (*MASTER_DATA, "postings")}
    second_batch = {name: second_staging[name] for name in ("raw_vendors", "postings")}

    warehouse = IncrementalWarehouse(spark, str(tmp_path))
    warehouse.apply(first_batch, 1)
    quarantine_columns = "posting_id", "base_amount", "arrived_load", "reason"
    expected_quarantined = [(1, 100, 1, "vendor"), (3, 100, 1, "vendor")]
    assert (
        rows(warehouse.quarantine("postings"), *quarantine_columns)
        == expected_quarantined
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SnapshotTable, "replace", raise_interrupted)
        warehouse.apply(second_batch, 2)
    warehouse.apply(second_batch, 2)
    warehouse.apply(first_batch, 1)

    event_columns = "event_id", "arrived_load", "stored_load", "record_id"
    assert rows(warehouse.stored_events(), *event_columns) == [
        (1, 1, 2, 2),
        (2, 1, 1, 1),
        (4, 2, 2, 3),
    ]
    assert (
        rows(warehouse.quarantine("postings"), *quarantine_columns)
        == expected_quarantined[1:]
    )
    assert rows(warehouse.star()["dim_vendor"], "vendor_name") == [
        (None,),
        ("Acme Llc",),
    ]


def test_quarantined_event_adds_no_scans_of_next_load(
    spark, stage, tmp_path, rows_read
):
    first_staging = stage(postings=[make_posting(1, vendor_id=2), make_posting(2)])
    batch_size = 5_000
    vendors = [{"vendor_id": vendor_id} for vendor_id in (None, 2, 2, 1)]
    second_staging = stage(
        postings=[make_posting(3 + n) for n in range(batch_size)], raw_vendors=vendors
    )
    warehouse = IncrementalWarehouse(spark, str(tmp_path))
    warehouse.apply(
        {name: first_staging[name] for name in (*MASTER_DATA, "postings")}, 1
    )

    rows_read()
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        warehouse.apply(
            {name: second_staging[name] for name in ("raw_vendors", "postings")}, 2
        )
    # One scan each for the ID bounds, hot key detection, the ranges, the joins, and the append.
    assert rows_read() // batch_size == 5
    assert rows(warehouse.stored_events(), "record_id") == [
        (n,) for n in range(1, batch_size + 3)
    ]
    assert rows(warehouse.star()["dim_vendor"], "vendor_id") == [(1,), (2,)]
