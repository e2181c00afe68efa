import random

import pytest
from pyspark.sql import functions as F

from starmart.operators.numbering import number_events, number_rows
from starmart.session import configured, create_local_df
from tests.helpers import collect_as_dict, rows

RNG = random.Random(3)
ID_PATTERNS = {
    "dense": [*range(20_000), *range(0, 20_000, 50)],
    "scattered": [RNG.randint(-(2**63), 2**63 - 1) for _ in range(10_000)],
    "closer than doubles can tell": [2**62 + n for n in range(10_000)],
    "one id fills a third": [*range(10_000), *[4_001] * 5_000],
    "one row": [5],
    "no rows": [],
}


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


def test_rows_are_numbered_across_partitions(spark):
    numbered = number_rows(
        spark.range(5_000).repartition(3), [F.desc("id")], "number", start=10
    )
    assert numbered.size == 5_000
    assert collect_as_dict(numbered.rows, "id", "number") == {
        n: 5_009 - n for n in range(5_000)
    }


@pytest.mark.parametrize("pattern", ID_PATTERNS)
def test_matching_events_are_numbered_once_in_id_order(spark, pattern):
    ids = ID_PATTERNS[pattern]
    events_df = create_local_df(
        spark, [(n, n % 3 > 0) for n in ids], "id bigint, wanted boolean"
    )
    numbered = number_events(
        events_df, events_df.select("id"), F.col("wanted"), "number", 2**40
    )

    matching_ids = sorted({n for n in ids if n % 3})
    numbers_by_id = {n: number for number, n in enumerate(matching_ids, 2**40)}
    assert (
        collect_as_dict(numbered.rows, "id", "number")
        == dict.fromkeys(ids) | numbers_by_id
    )
    assert numbered.size == len(matching_ids)
    assert numbered.rows.columns == ["id", "wanted", "number"]


@pytest.mark.parametrize(
    ("delivered", "kept"),
    [
        ([(1, False), (1, True)], [(1, 1)]),
        ([(1, False), (1, True), (2, True)], [(1, None), (1, 1), (2, 2)]),
        ([(1, False), (1, False), (2, None)], [(1, None), (2, None)]),
        ([(None, True), (None, False), (1, True)], [(1, 1)]),
    ],
)
def test_conflicting_duplicates_and_null_ids_leave_no_sequence_gaps(
    spark, delivered, kept
):
    events_df = create_local_df(spark, delivered, "id bigint, wanted boolean")
    numbered = number_events(
        events_df, events_df.select("id").dropna(), F.col("wanted"), "number"
    )
    assert rows(numbered.rows, "id", "number") == kept
