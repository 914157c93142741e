"""Results stay exact when one key holds a third of the rows.

The skewed feed is derived from the sf0.001 tables: the first stop-time row is
repeated until that (trip, stop) pair holds a third of all stop times, its
stop becomes the hub of another third, and the first trip is repeated until
it holds a third of the trips rows.
"""

import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from transitlake.plans import reference_sql as ref
from transitlake.plans import reports
from transitlake.plans.network import Network
from transitlake.schema import RAW_TABLES
from transitlake.streaming import stop_visits

from conftest import feed_dir
from rows import as_multiset


def repeat(rows, times, offset):
    """``times`` copies of ``rows``, placed after the first ``offset`` rows."""
    copies = rows.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(times - 1))))
    return copies.withColumn("_r", F.col("_r") + offset + F.col("_k")).drop("_k")


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("skewed"))
    src = feed_dir("sf0.001")
    for name in RAW_TABLES:
        if name not in ("stop_times", "trips"):
            spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    st = spark.read.parquet(f"{src}/stop_times.parquet").select("*", F.col("_metadata.row_index").alias("_r"))
    n = st.count()
    first = st.where(F.col("_r") == 0)
    copies = repeat(first, n // 2, n)
    hub = first.select("stop_id").first()[0]
    rehomed = st.where(F.col("_r") % 3 == 0).withColumn("stop_id", F.lit(hub)) \
        .withColumn("_r", F.col("_r") + 10 * n)
    (st.unionByName(copies).unionByName(rehomed).orderBy("_r").drop("_r").coalesce(1)
     .write.parquet(f"{out}/stop_times.parquet"))
    trips = spark.read.parquet(f"{src}/trips.parquet").select("*", F.col("_metadata.row_index").alias("_r"))
    m = trips.count()
    trip_copies = repeat(trips.where(F.col("_r") == 0), m // 2, m)
    trips.unionByName(trip_copies).orderBy("_r").drop("_r").coalesce(1).write.parquet(f"{out}/trips.parquet")
    return out


def duck(folder):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def test_hot_pair_first_visit(spark, skewed):
    got = Network.from_feed(spark, skewed).pontos_de_parada.collect()
    st = pd.read_parquet(f"{skewed}/stop_times.parquet")
    expected = st.drop_duplicates(subset=["trip_id", "stop_id"], keep="first")
    expected = [(t, s, int(q)) for t, s, q in expected[["trip_id", "stop_id", "stop_sequence"]]
                .itertuples(index=False)]
    assert as_multiset(got) == as_multiset(expected)


@pytest.mark.parametrize("job,sql", [
    (reports.stop_status, ref.STOP_STATUS), (reports.unserved_stops, ref.UNSERVED_STOPS),
    (reports.busiest_stops, ref.BUSIEST_STOPS), (reports.trips_per_agency, ref.TRIPS_PER_AGENCY),
    (reports.stops_per_line, ref.STOPS_PER_LINE), (lambda n: n.viagem, ref.BUILD_TRIPS)])
def test_reports_under_skew(spark, skewed, job, sql):
    got = job(Network.from_feed(spark, skewed)).collect()
    assert as_multiset(got) == as_multiset(duck(skewed).execute(sql).fetchall())


def test_streamed_visits_under_skew(spark, skewed, tmp_path):
    landing = os.path.join(tmp_path, "landing")
    spark.read.parquet(f"{skewed}/stop_times.parquet").coalesce(1).write.parquet(f"{landing}/part-00000")
    got = stop_visits.stream_load_stop_visits(spark, landing, os.path.join(tmp_path, "out"),
                                              os.path.join(tmp_path, "ckpt"))
    expected = Network.from_feed(spark, skewed).pontos_de_parada
    assert as_multiset(got.collect()) == as_multiset(expected.collect())
