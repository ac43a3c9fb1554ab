"""Seed files load as typed tables and malformed rows fail the load."""

from decimal import Decimal

import pytest
from pyspark.sql import types as T

from starforge.sources.catalog import Warehouse
from starforge.sources.seeds import load_seed, materialize_seed

SCHEMA = T.StructType([T.StructField("plant", T.StringType()), T.StructField("opened", T.DateType()),
                       T.StructField("capacity", T.DecimalType(10, 2))])


def test_seed_is_typed_and_stored(spark, tmp_path):
    path = tmp_path / "plants.csv"
    path.write_text("plant,opened,capacity\n1000,2019-04-01,125.50\n0200,,7\n")
    rows = load_seed(spark, str(path), SCHEMA).orderBy("plant").collect()
    assert [tuple(r) for r in rows][0][0] == "0200"  # leading zeros kept as text
    assert rows[1].capacity == Decimal("125.50")
    stored = materialize_seed(Warehouse(spark, root=str(tmp_path / "wh")), str(path), SCHEMA, "plants")
    assert stored.count() == 2


def test_malformed_seed_row_fails(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("plant,opened,capacity\n1000,not-a-date,1\n")
    with pytest.raises(Exception):
        load_seed(spark, str(path), SCHEMA).collect()
