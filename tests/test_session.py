"""Session settings and source guards that need no running job."""

import pytest
from pyspark.sql import SparkSession

from tidelog.session import RECOMMENDED, configure
from tidelog.sources.tables import is_identifier, read_jdbc_table


def test_configure_sets_recommended_settings():
    builder = configure(SparkSession.builder, checkpoint_dir="/shared/cdc")
    opts = builder._options
    assert all(opts[k] == v for k, v in RECOMMENDED.items())
    assert opts["spark.checkpoint.dir"] == "/shared/cdc"


@pytest.mark.parametrize("name,ok", [("shop_orders", True), ("_t1", True), ("1abc", False),
                                     ("Order Notes;", False), ("x; DROP TABLE y", False), ("", False), (None, False)])
def test_identifiers(name, ok):
    assert is_identifier(name) == ok


def test_jdbc_rejects_unsafe_table_names(spark):
    with pytest.raises(ValueError):
        read_jdbc_table(spark, "jdbc:postgresql://db/source", "orders; DROP TABLE x")
