"""What other sessions and later builds find in the catalog."""

import datetime as dt

import pytest

from compare import normalize
from starforge import jobs
from starforge.sources.catalog import Warehouse


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_staging_views_hold_the_models_rows_for_any_session(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    jobs.build_warehouse(spark, source_dir)
    other = spark.newSession()
    for name in ("stg_customers", "stg_materials", "stg_vendors", "stg_sales", "stg_purchase_orders"):
        view, model = other.table(f"erp_staging.{name}"), getattr(jobs, name)(spark, source_dir)
        assert view.dtypes == model.dtypes
        assert normalize(tuple(r) for r in view.collect()) == normalize(tuple(r) for r in model.collect())


def test_replacing_a_day_leaves_the_others_alone(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), base="days")
    files = {}

    def write(rows):
        frame = spark.createDataFrame(rows, "amount int, day date")
        warehouse.materialize_table(frame, "stock", partition_by=["day"], replace_partitions=True)
        return {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet") if p.is_file()}

    first, second = dt.date(2026, 7, 1), dt.date(2026, 7, 2)
    files = write([(1, first), (2, second)])
    after = write([(3, second), (4, second)])
    assert files.items() <= after.items()
    assert len(after) > len(files) and not any("day=2026-07-01" in str(p) for p in after.keys() - files.keys())
    assert sorted(tuple(r) for r in warehouse.table("stock").collect()) == [(1, first), (3, second), (4, second)]
    assert warehouse.table("stock").where("day = DATE '2026-07-02'").count() == 2
