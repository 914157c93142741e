"""Jobs whose answer depends on export order, checked against a plain pandas
version that walks the tables in file order."""

import os

import pandas as pd
import pytest

from transitlake import jobs
from transitlake.plans import lookups, reports
from transitlake.plans.network import Network

from conftest import feed_dir
from rows import as_multiset

SCALES = ["sf0.001", "sf0.01", "odd"]


def table(scale, name):
    return pd.read_parquet(os.path.join(feed_dir(scale), f"{name}.parquet"))


def first_visits(scale):
    st = table(scale, "stop_times")[["trip_id", "stop_id", "stop_sequence"]]
    kept = st.drop_duplicates(subset=["trip_id", "stop_id"], keep="first")
    return kept.rename(columns={"trip_id": "fk_id_viagem", "stop_id": "fk_id_ponto",
                                "stop_sequence": "sequencia"})


def fold(s):
    import unicodedata
    if s is None or (isinstance(s, float) and pd.isna(s)):
        return None
    return "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c)).lower()


def none_rows(df):
    return [tuple(None if (isinstance(v, float) and pd.isna(v)) or v is pd.NA else v for v in r)
            for r in df.itertuples(index=False)]


@pytest.mark.parametrize("scale", SCALES)
def test_stop_visits_keep_first_in_file_order(spark, scale):
    got = jobs.build_stop_visits(spark, feed_dir(scale)).collect()
    expected = none_rows(first_visits(scale))
    assert as_multiset(got) == as_multiset(expected)


def _lines_with_number(scale, number):
    routes = table(scale, "routes")
    return set(routes.loc[routes["route_short_name"].map(fold) == fold(number.strip()), "route_id"])


@pytest.mark.parametrize("scale", SCALES)
def test_itinerary(spark, scale):
    number, direction = "46", 0
    ids = _lines_with_number(scale, number)
    trips = table(scale, "trips")
    trip_ids = set(trips.loc[trips["route_id"].isin(ids) & (trips["direction_id"] == direction), "trip_id"])
    visits = first_visits(scale)
    visits = visits[visits["fk_id_viagem"].isin(trip_ids)]
    stops = table(scale, "stops")[["stop_id", "stop_name"]]
    named = visits.merge(stops, left_on="fk_id_ponto", right_on="stop_id")
    expected = named[["stop_name", "sequencia"]].drop_duplicates()
    expected = sorted(none_rows(expected), key=lambda r: (r[1], r[0] or ""))
    got = [tuple(r) for r in jobs.itinerary(spark, feed_dir(scale), number, direction).collect()]
    assert as_multiset(got) == as_multiset(expected)
    assert [r[1] for r in got] == sorted(r[1] for r in got)
    limited = lookups.itinerary(Network.from_feed(spark, feed_dir(scale)), number, direction, 5).collect()
    assert [tuple(r) for r in limited] == got[:5]


@pytest.mark.parametrize("scale", SCALES)
def test_itinerary_search_is_union_of_directions(spark, scale):
    net = Network.from_feed(spark, feed_dir(scale))
    directions = sorted({r[0] for r in lookups.destinations(net, "46").collect() if r[0] is not None})
    expected = []
    for d in directions:
        expected += [(d, r[0], r[1]) for r in lookups.itinerary(net, "46", d).collect()]
    got = [tuple(r) for r in lookups.itinerary_search(net, "46").collect()]
    assert as_multiset(got) == as_multiset(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_numbers_within_five_percent(spark, scale):
    net = Network.from_feed(spark, feed_dir(scale))
    exact = dict(reports.line_numbers_per_agency(net).collect())
    approx = dict(reports.approx_line_numbers_per_agency(net).collect())
    assert set(exact) == set(approx)
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_invariants(spark, scale):
    net = Network.from_feed(spark, feed_dir(scale))
    status = dict(reports.line_status(net).collect())
    distinct_ids = net.linha.select("id_linha").where("id_linha is not null").distinct().count()
    assert sum(status.values()) == distinct_ids
    stop_counts = dict(reports.stop_status(net).collect())
    unserved_ids = reports.unserved_stops(net).select("id_ponto").distinct().count()
    assert stop_counts.get("Desativados", 0) == unserved_ids
    rows = dict(reports.lines_per_agency(net).collect())
    for name, n in reports.line_numbers_per_agency(net).collect():
        assert n <= rows[name]


def test_results_do_not_depend_on_partitioning(spark):
    net = Network.from_feed(spark, feed_dir("sf0.01"))
    before = as_multiset(reports.trips_per_agency(net).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = as_multiset(reports.trips_per_agency(Network.from_feed(spark, feed_dir("sf0.01"))).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
