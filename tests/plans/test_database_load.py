import pytest
from py4j.protocol import Py4JJavaError

from starmart.operators.constraints import ConstraintError
from starmart.plans.database_load import load_database, load_published, refresh_database
from starmart.schemas import DIMENSIONS, FACTS, WAREHOUSE, group_by_load_order
from starmart.sources.databases import CatalogDatabase, JdbcDatabase
from starmart.sources.staging import Staging
from starmart.warehouse.star import repaired_star
from tests.helpers import with_failing_column, collect_as_dict, rows


def test_tables_are_loaded_after_their_parents():
    *independent_dims, employee_dim = DIMENSIONS
    assert group_by_load_order(DIMENSIONS) == [independent_dims, [employee_dim]]
    order = [name for group in group_by_load_order(WAREHOUSE) for name in group]
    for name, table in FACTS.items():
        assert all(
            order.index(parent) < order.index(name) for parent in table.parents.values()
        )


def test_jdbc_load_preserves_values_and_enforces_primary_keys(
    spark, stage, awkward_dir, database
):
    star = repaired_star(Staging(spark, awkward_dir))
    load_database(spark, repaired_star(stage()), database)
    summary_df = load_database(spark, star, database)
    assert rows(summary_df, "load_order", "table_name", "row_count") == [
        (order, name, star[name].count()) for order, name in enumerate(DIMENSIONS, 1)
    ]
    for name in DIMENSIONS:
        assert rows(database.read(name)) == rows(star[name])
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.append("dim_vendor", star["dim_vendor"])


def test_foreign_key_violation_aborts_load_before_dropping_tables(
    spark, stage, tmp_path
):
    star = repaired_star(stage())
    target = CatalogDatabase(spark, "college", str(tmp_path))
    load_database(spark, star, target)
    invalid_employees_df = star["dim_employee"].replace(1, 77, "department_id")
    with pytest.raises(ConstraintError, match="77"):
        load_database(
            spark, star.redefined(dim_employee=lambda _: invalid_employees_df), target
        )
    assert rows(target.read("dim_employee")) == rows(star["dim_employee"])


def test_dimension_failure_leaves_database_unchanged(spark, stage, database):
    star = repaired_star(stage())
    load_database(spark, star, database)
    failing_star = star.redefined(
        dim_vendor=lambda _: with_failing_column(star["dim_vendor"], "vendor_name")
    )
    with pytest.raises(Exception, match="stopped at"):
        load_database(spark, failing_star, database)
    assert all(database.count(name) for name in DIMENSIONS)


def test_control_totals_are_reconciled_against_target(
    spark, stage, database, tmp_path, monkeypatch
):
    summary_df = refresh_database(stage(), str(tmp_path), database)
    totals = dict(
        dim_department=1500, fact_academics=70, fact_hr_metrics=3, fact_finance=100
    )
    assert (
        collect_as_dict(summary_df, "table_name", "control_total")
        == dict.fromkeys(WAREHOUSE) | totals
    )

    monkeypatch.setattr(JdbcDatabase, "append", lambda *_: None)
    with pytest.raises(ConstraintError, match="differs"):
        load_published(spark, str(tmp_path), database)


def test_jdbc_database_rejects_sql_injection_and_omits_credentials_from_repr(spark):
    # The JDBC URL and password are dummy values.
    database = JdbcDatabase(spark, "jdbc:example://made-up", {"password": "made-up"})
    assert "made-up" not in repr(database)
    with pytest.raises(ValueError, match="plain SQL name"):
        database.count("staff; DROP TABLE staff")
