"""Physical plans stay JVM-side and scale: no Cartesian products or nested-loop
joins, no Python evaluation, no global windows, and real anti/semi joins."""

import contextlib
import io
import re

import pytest

from transitlake.plans import audits, dashboard, lookups, reports
from transitlake.plans.network import Network

from conftest import feed_dir

JOBS = {
    "build_lines": lambda n: n.linha,
    "build_trips": lambda n: n.viagem,
    "build_stop_visits": lambda n: n.pontos_de_parada,
    "build_calendars": lambda n: n.escala,
    "lines_per_agency": reports.lines_per_agency,
    "line_numbers_per_agency": reports.line_numbers_per_agency,
    "trips_per_agency": reports.trips_per_agency,
    "lines_per_price": reports.lines_per_price,
    "fares_by_line_type": reports.fares_by_line_type,
    "lines_without_fare": reports.lines_without_fare,
    "line_status": reports.line_status,
    "inactive_line_count": reports.inactive_line_count,
    "stop_status": reports.stop_status,
    "unserved_stops": reports.unserved_stops,
    "weekend_lines": reports.weekend_lines,
    "lines_without_weekend": reports.lines_without_weekend,
    "lines_with_unscheduled_trips": reports.lines_with_unscheduled_trips,
    "stops_per_line": reports.stops_per_line,
    "busiest_stops": reports.busiest_stops,
    "itinerary": lookups.itinerary,
    "itinerary_search": lookups.itinerary_search,
    "destinations": lookups.destinations,
    "lines_at_stop": lookups.lines_at_stop,
    "timetable": lookups.timetable,
    "first_trips": lookups.first_trips,
    "partial_service_lines": lookups.partial_service_lines,
    "agency_line_shares": dashboard.agency_line_shares,
    "stop_status_shares": dashboard.stop_status_shares,
    "audit_primary_keys": audits.audit_primary_keys,
    "audit_foreign_keys": audits.audit_foreign_keys,
}

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "Window ", "WindowGroupLimit"]


def plan_text(df):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def net(spark):
    return Network.from_feed(spark, feed_dir("sf0.001"))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(net, name):
    text = plan_text(JOBS[name](net))
    for bad in FORBIDDEN:
        assert bad not in text, f"{name} plans {bad}"


@pytest.mark.parametrize("name", ["lines_without_fare", "inactive_line_count", "unserved_stops",
                                  "lines_without_weekend", "audit_foreign_keys"])
def test_gaps_are_anti_joins(net, name):
    assert "LeftAnti" in plan_text(JOBS[name](net))


def test_stop_visits_aggregate_partially_before_the_shuffle(net):
    text = plan_text(net.pontos_de_parada)
    assert "partial_min_by" in text
    assert "SortAggregate" not in text


def nodes(text):
    """{operator id: its detail block} from a formatted plan."""
    blocks = {}
    for block in re.split(r"\n(?=\(\d+\) )", text):
        m = re.match(r"\((\d+)\) ", block)
        if m:
            blocks[int(m.group(1))] = block
    return blocks


def test_lookup_filters_reach_the_scan(net):
    text = plan_text(lookups.first_trips(net))
    for pushed in ["EqualTo(route_id,O00000001BA)", "EqualTo(direction_id,0)",
                   "EqualTo(service_id,U_REG)"]:
        assert pushed in text


def test_itinerary_filters_visits_before_keeping_first(net):
    blocks = nodes(plan_text(lookups.itinerary(net)))
    partial = [i for i, b in blocks.items() if "partial_min_by" in b]
    assert partial, "first-visit aggregate missing"
    below = blocks[partial[0] - 1]
    assert "Join type: LeftSemi" in below


def test_search_filters_visits_before_keeping_first(net):
    blocks = nodes(plan_text(lookups.itinerary_search(net)))
    partial = [i for i, b in blocks.items() if "partial_min_by" in b]
    assert partial and "Join type: LeftSemi" in blocks[partial[0] - 1]


@pytest.mark.parametrize("job", [lookups.itinerary, lookups.itinerary_search])
def test_visits_are_filtered_first_even_if_trips_are_too_many_to_broadcast(spark, net, job):
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")
    try:
        blocks = nodes(plan_text(job(net)))
    finally:
        spark.conf.set(broadcast, before)
    # the narrowed trips come out of the join in the two steps below the aggregate
    partial = next(i for i, b in blocks.items() if "partial_min_by" in b)
    assert any("Join type: LeftSemi" in blocks[i] for i in (partial - 1, partial - 2))


@pytest.mark.parametrize("job", [lookups.timetable, lookups.first_trips])
def test_windows_are_reduced_to_the_trips_before_the_join(net, job):
    text = plan_text(job(net))
    assert re.search(r"Left keys \[1\]: \[trip_id#\d+\]\nRight keys \[1\]: \[_kept_trip#\d+\]\n"
                     r"Join type: LeftSemi", text)


def test_scans_read_only_needed_columns(net):
    text = plan_text(reports.stop_status(net))
    assert "ReadSchema: struct<trip_id:string,stop_id:string>" in text


def test_service_windows_are_never_broadcast(spark):
    trips = Network.from_feed(spark, feed_dir()).viagem
    assert "BroadcastHashJoin" not in trips._jdf.queryExecution().executedPlan().toString()


def test_sorted_visits_are_shuffled_once(net):
    visits = net.table_to_store("pontos_de_parada").orderBy("fk_id_viagem", "fk_id_ponto")
    assert visits._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted(visits.collect()) == sorted(net.pontos_de_parada.collect())


def test_only_visits_with_a_dangling_reference_are_counted(net):
    assert "Join type: LeftSemi" in plan_text(audits.audit_foreign_keys(net))
