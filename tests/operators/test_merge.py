import math

import pytest

from starmart.operators.merge import split_by_rank, unseen
from starmart.scratch import materialize
from starmart.session import configured, create_local_df
from tests.helpers import rows


def test_shuffle_size_scales_with_batch_not_target_table(spark, shuffled_rows_per_task):
    target_df = materialize(spark.range(0, 4_000_000, 2))
    ids = [n * 39_999 for n in range(100)] + [-(2**63), 2**63 - 1]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "60k"}):
        new_rows_df = unseen(
            create_local_df(spark, zip(ids), "id bigint"), target_df, "id"
        )
        assert rows(new_rows_df) == [
            (n,) for n in sorted(ids) if n not in range(0, 4_000_000, 2)
        ]
    assert sum(shuffled_rows_per_task()) < 5 * len(ids)


@pytest.mark.parametrize("size", [0, 1, 3, 10])
def test_splits_by_rank_and_keeps_duplicates_in_same_batch(spark, size):
    df = create_local_df(
        spark, [(rank**3,) for rank in range(1, size + 1)] * 2, "id bigint"
    )
    for batch_num, batch_df in enumerate(split_by_rank(df, "id", 4), 1):
        expected = [
            (rank**3,)
            for rank in range(1, size + 1)
            if math.ceil(4 * rank / size) == batch_num
        ]
        assert rows(batch_df) == sorted(expected * 2)
