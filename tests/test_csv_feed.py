"""A whole feed exported as text builds the same network as its Parquet copy."""

import os

import pytest
from pyspark.sql import functions as F

from transitlake.plans.network import Network
from transitlake.schema import LOAD_ORDER, RAW_TABLES

from conftest import feed_dir
from rows import as_multiset


def write_text_feed(spark, src, out):
    """Every raw table of ``src`` written as one headed text file, in export order."""
    for name, (file_name, _) in RAW_TABLES.items():
        df = spark.read.parquet(f"{src}/{name}.parquet")
        df = df.select([F.col(c).cast("string") for c in df.columns])
        (df.coalesce(1).write.option("header", "true").option("quote", '"').option("escape", '"')
         .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false").csv(os.path.join(out, file_name)))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scaled_text_feed(spark, tmp_path_factory, request):
    out = str(tmp_path_factory.mktemp(f"text-feed-{request.param}"))
    return request.param, write_text_feed(spark, feed_dir(request.param), out)


@pytest.fixture(scope="module")
def text_feed(spark, tmp_path_factory):
    return write_text_feed(spark, feed_dir("sf0.01"), str(tmp_path_factory.mktemp("text-feed")))


@pytest.mark.parametrize("table", LOAD_ORDER)
def test_text_feed_builds_the_same_tables(spark, scaled_text_feed, table):
    scale, folder = scaled_text_feed
    from_text = Network.from_feed(spark, folder, fmt="csv").table(table)
    from_parquet = Network.from_feed(spark, feed_dir(scale)).table(table)
    assert from_text.columns == from_parquet.columns
    assert as_multiset(from_text.collect()) == as_multiset(from_parquet.collect())


def test_first_visits_survive_many_text_splits(spark, text_feed):
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(512 * 1024))
    try:
        net = Network.from_feed(spark, text_feed, fmt="csv")
        assert net.feed.raw("stop_times").rdd.getNumPartitions() > 4
        from_text = net.table("pontos_de_parada").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    from_parquet = Network.from_feed(spark, feed_dir("sf0.01")).table("pontos_de_parada").collect()
    assert as_multiset(from_text) == as_multiset(from_parquet)
