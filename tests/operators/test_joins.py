import pytest

from starmart.operators.dedupe import first_per_key, last_per_key
from starmart.operators.joins import join_lookup, with_presence
from starmart.operators.skew import MIN_HOT_ROWS
from starmart.session import configured, create_local_df
from tests.helpers import get_physical_plan, rows


@pytest.fixture(params=["broadcast", "shuffled", "salted"])
def strategy(spark, request):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": (
            "10m" if request.param == "broadcast" else -1
        ),
        MIN_HOT_ROWS: 10_000 if request.param == "shuffled" else 1,
    }
    with configured(spark, settings):
        yield request.param


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, strategy, how):
    keys = [1, 1, 2, None] * 50 + list(range(30))
    facts_df = create_local_df(spark, enumerate(keys), "fact int, key int")
    lookup_df = create_local_df(
        spark, [(1, "one"), (3, "three"), (None, "none")], "key int, name string"
    )
    joined_df = join_lookup(facts_df, lookup_df, "key", how)
    assert ("_salt" in get_physical_plan(joined_df)) == (strategy == "salted")
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", how))


def test_salted_join_rejects_mismatched_key_types(spark, small_groups_are_hot):
    facts_df = create_local_df(spark, [(1,)] * 50, "id int")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), pytest.raises(
        TypeError
    ):
        join_lookup(facts_df, spark.range(3), "id")


def test_presence_flag_is_false_for_null_keys(spark):
    references_df = create_local_df(spark, [(1,), (2,), (None,)], "used int")
    keys_df = create_local_df(spark, [(1,), (None,)], "key int")
    flagged_df = with_presence(references_df, "used", keys_df, "known")
    assert rows(flagged_df) == [(None, False), (1, True), (2, False)]


def test_deduplication_keeps_whole_row_including_nulls(spark):
    records = [(2, 7, "b", None), (1, 7, None, "x"), (3, None, "c", "z")]
    df = create_local_df(
        spark, records, "src_seq int, key int, first string, second string"
    )
    columns = ("key", "src_seq", "first", "second")
    assert rows(first_per_key(df, "key"), *columns) == [(7, 1, None, "x")]
    assert rows(last_per_key(df, "key"), *columns) == [(7, 2, "b", None)]
