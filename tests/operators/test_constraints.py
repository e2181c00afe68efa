from contextlib import nullcontext

import pytest

from starmart.operators import constraints
from starmart.schemas import Table
from starmart.scratch import materialize
from starmart.session import create_local_df
from tests.helpers import rows

VALID_KEYS = [*range(-130, 130), 2**63 - 1, -(2**63)]

FOREIGN_KEY_TABLES = {
    "trips": Table(
        "trips",
        "start",
        "start bigint, end bigint, bus bigint",
        parents={"start": "stops", "end": "stops", "bus": "buses"},
    ),
    "stops": Table("stops", "id", "id bigint"),
    "buses": Table("buses", "id", "id bigint"),
}


@pytest.mark.parametrize("extra", [[], [63], [-1], [-(2**63)], [None]])
def test_rejects_null_or_duplicate_primary_key(spark, extra):
    tables = {name: Table(name, "id", "id bigint") for name in ("sound", "other")}
    dfs = {
        "sound": create_local_df(spark, zip(VALID_KEYS), "id bigint"),
        "other": create_local_df(spark, zip(VALID_KEYS + extra), "id bigint"),
    }
    with (
        pytest.raises(constraints.ConstraintError, match="other")
        if extra
        else nullcontext()
    ):
        constraints.require_primary_keys(dfs, tables)


def test_foreign_key_check_scans_each_table_once_when_valid(spark, rows_read):
    keys_df = materialize(create_local_df(spark, zip(VALID_KEYS), "id bigint"))
    trips_df = materialize(keys_df.select("id", "id", "id").toDF("start", "end", "bus"))
    rows_read()
    constraints.require_foreign_keys(
        {"trips": trips_df, "stops": keys_df, "buses": keys_df}, FOREIGN_KEY_TABLES
    )
    assert rows_read() == len(FOREIGN_KEY_TABLES) * len(VALID_KEYS)


@pytest.mark.parametrize("kind", ["bigint", "string"])
@pytest.mark.parametrize(
    ("trips", "missing"),
    [
        ([], []),
        ([(1, -1, 2), (1, None, 2), (None, None, None)], []),
        ([(1, 2, 2), (1, 2, None)], [("end", "2", 2)]),
        ([(65, 1, -(2**63))], [("bus", str(-(2**63)), 1), ("start", "65", 1)]),
    ],
)
def test_null_and_duplicate_keys_do_not_affect_violation_detection(
    spark, kind, trips, missing
):
    def make_df(name: str, values: list[tuple]):
        df = create_local_df(spark, values, FOREIGN_KEY_TABLES[name].ddl)
        return df.select(*(df[column].cast(kind) for column in df.columns))

    rows_by_table = {
        "trips": trips,
        "stops": [(1,), (1,), (-1,), (None,)],
        "buses": [(2,)],
    }
    dfs = {name: make_df(name, values) for name, values in rows_by_table.items()}
    violations_df = constraints.foreign_key_violations(
        dfs, FOREIGN_KEY_TABLES, expect_none=True
    )
    assert [
        (column, str(value), count) for _, column, value, count in rows(violations_df)
    ] == missing
