"""A small hand-written feed, read as exported text, with answers worked out by hand.

The feed is made up for the test: three operators (one without lines), a line
number shared by two routes, a route with two itinerary types, a trip with a
window past midnight, a loop visiting a stop twice, an unvisited stop.
"""

import csv
import os

import pytest

from transitlake.plans import audits, dashboard, lookups, reports
from transitlake.plans.network import Network

COLUMNS = {
    "agency.txt": ["agency_id", "agency_name", "agency_url"],
    "calendar.txt": ["service_id", "monday", "sunday"],
    "fare_attributes.txt": ["fare_id", "price", "agency_id"],
    "routes.txt": ["route_id", "route_short_name", "route_long_name", "route_desc", "route_type",
                   "agency_id", "fare_id"],
    "fare_rules.txt": ["fare_id", "route_id"],
    "itinerario.csv": ["servico", "tipo_rota"],
    "trips.txt": ["trip_id", "trip_headsign", "direction_id", "route_id", "service_id"],
    "frequencies.txt": ["trip_id", "start_time", "end_time"],
    "stops.txt": ["stop_id", "stop_name", "parent_station", "platform_code"],
    "stop_times.txt": ["trip_id", "stop_id", "stop_sequence"],
}

ROWS = {
    "agency.txt": [("1", "Norte", ""), ("2", "Sul", ""), ("3", "Vazio", "")],
    "calendar.txt": [("U", "1", "0"), ("S", "0", "0"), ("D", "0", "1")],
    "fare_attributes.txt": [("F1", "4.70", "1"), ("F2", "4.70", "2"), ("F3", "15.00", "2"),
                            ("F4", "9.00", "1")],
    "routes.txt": [("R1", "010", "Centro", "", "700", "1", ""),
                   ("R2", "010", "Noturno", "", "700", "1", ""),
                   ("R3", "SP20", "Praia", "", "700", "2", ""),
                   ("R4", "sv30", "Serra", "", "700", "2", ""),
                   ("R5", "LECD1", "Teste", "", "200", "2", "")],
    "fare_rules.txt": [("F1", "R1"), ("F1", "R2"), ("F3", "R3"), ("F2", "R4")],
    "itinerario.csv": [("010", "regular"), ("010", "regular"), ("SP20", "frescao"),
                       ("SP20", "brt")],
    "trips.txt": [("V1", "Centro", "0", "R1", "U"), ("V2", "Bairro", "1", "R1", "S"),
                  ("V3", "Lapa", "0", "R2", "U"), ("V4", "Praia", "0", "R3", "D"),
                  ("V5", "Serra", "0", "R4", "")],
    "frequencies.txt": [("V1", "06:00:00", "09:59:59"), ("V1", "23:30:00", "25:15:00"),
                        ("V4", "5:07:00", "24:00:00")],
    "stops.txt": [("A", "Praça Um", "", ""), ("B", "Terminal", "", ""),
                  ("C", "Terminal", "", ""), ("D", "Ermo", "", "")],
    "stop_times.txt": [("V1", "A", "3"), ("V1", "B", "2"), ("V1", "A", "1"), ("V2", "C", "1"),
                       ("V3", "C", "2"), ("V4", "A", "1")],
}


@pytest.fixture(scope="module")
def net(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge-feed")
    for name, cols in COLUMNS.items():
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as fh:
            writer = csv.writer(fh)
            writer.writerow(cols)
            writer.writerows(ROWS[name])
    return Network.from_feed(spark, str(folder), fmt="csv")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_calendar_patch(net):
    assert rows(net.escala) == [("U", 1, 0), ("S", 0, 1), ("D", 0, 1)]


def test_lines_fan_out(net):
    linha = rows(net.linha.select("id_linha", "tipo", "fk_id_tarifa"))
    assert len(linha) == 6
    assert sorted(r for r in linha if r[0] == "R3") == [("R3", "brt", "F3"), ("R3", "frescao", "F3")]
    assert ("R4", "700", "F2") in linha and ("R5", "200", None) in linha


def test_first_visit_in_file_order(net):
    visits = sorted(rows(net.pontos_de_parada))
    assert len(visits) == 5
    assert ("V1", "A", 3) in visits


def test_trip_windows(net):
    v = sorted(rows(net.viagem.select("id_viagem", "hora_inicio", "hora_fim")))
    assert v == [("V1", "06:00", "09:59"), ("V1", "23:30", "01:15"), ("V2", "00:00", "00:00"),
                 ("V3", "00:00", "00:00"), ("V4", "05:07", "00:00"), ("V5", "00:00", "00:00")]


def test_agency_reports(net):
    assert rows(reports.lines_per_agency(net)) == [("Sul", 4), ("Norte", 2)]
    shares = {r[0]: (r[2], r[3]) for r in rows(dashboard.agency_line_shares(net))}
    assert shares == {"Sul": (66.7, "66.7%"), "Norte": (33.3, "33.3%")}
    assert sorted(rows(reports.line_numbers_per_agency(net))) == [("Norte", 1), ("Sul", 3)]
    assert rows(reports.trips_per_agency(net)) == [("Norte", 4), ("Sul", 3)]


def test_fare_reports(net):
    assert rows(reports.lines_per_price(net)) == [(4.7, 3), (15.0, 1)]
    assert rows(reports.average_fare(net)) == [(8.35,)]
    assert rows(dashboard.average_fare_label(net)) == [(8.35, "R$ 8,35")]
    assert sorted(rows(reports.fares_by_line_type(net))) == sorted(
        [("Regular", 4.7), ("Especial", 4.7), ("Frescão", 15.0), ("BRT", 15.0)])
    assert rows(lookups.fare_of_line(net, " SP20 ")) == [(15.0, "Praia", "SP20")] * 2
    assert sorted(r[1] for r in rows(lookups.lines_at_price(net, "4.7"))) == ["Centro", "Noturno", "Serra"]
    assert rows(reports.lines_without_fare(net)) == [("R5", "Teste")]


def test_activity_reports(net):
    assert sorted(rows(reports.line_status(net))) == [("Ativa", 4), ("Inativa", 1)]
    assert rows(reports.inactive_line_count(net)) == [(1,)]
    assert sorted(rows(reports.stop_status(net))) == [("Ativos", 3), ("Desativados", 1)]
    assert sorted(rows(reports.stop_status(net, "Com viagem", "Sem viagem"))) == [
        ("Com viagem", 3), ("Sem viagem", 1)]
    assert rows(reports.unserved_stops(net)) == [("D", "Ermo", None)]
    labels = {r[0]: r[3] for r in rows(dashboard.line_status_shares(net))}
    assert labels == {"Ativa": "4\n(80.0%)", "Inativa": "1\n(20.0%)"}


def test_weekend_reports(net):
    assert sorted(rows(reports.weekend_lines(net))) == [("010", "Centro"), ("SP20", "Praia")]
    assert rows(reports.lines_without_weekend(net)) == [
        ("010", "Noturno", "regular"), ("LECD1", "Teste", "200"), ("sv30", "Serra", "700")]
    assert rows(reports.lines_with_unscheduled_trips(net)) == [("R4", "Serra")]


def test_line_lookups(net):
    assert rows(lookups.itinerary(net, "010", 0)) == [("Terminal", 2), ("Praça Um", 3)]
    assert rows(lookups.itinerary(net, "010", 0, limit=1)) == [("Terminal", 2)]
    assert rows(lookups.destinations(net, "010")) == [(0, "Centro"), (1, "Bairro")]
    assert rows(lookups.itinerary_search(net, "010")) == [
        (0, "Terminal", 2), (0, "Praça Um", 3), (1, "Terminal", 1)]
    assert rows(lookups.lines_at_stop(net, "praca um")) == [
        ("010", "Centro", "Centro"), ("SP20", "Praia", "Praia")]
    assert rows(lookups.lines_at_stop(net, "   ")) == []
    assert [(r[1], r[3]) for r in rows(lookups.timetable(net, "010"))] == [
        ("Lapa", "00:00"), ("Centro", "06:00"), ("Centro", "23:30"), ("Bairro", "00:00")]
    assert [(r[0], r[5]) for r in rows(lookups.first_trips(net, "R1", 0, "U"))] == [
        ("V1", "06:00"), ("V1", "23:30")]


def test_prefix_lookups(net):
    assert rows(lookups.experimental_lines(net)) == [("LECD1", "Teste")]
    assert rows(lookups.partial_service_lines(net)) == [("SP20", "Praia")] * 2
    assert rows(lookups.variant_service_lines(net)) == [("sv30", "Serra")]
    assert rows(lookups.lines_by_number_prefix(net, "0")) == [("010", "Centro"), ("010", "Noturno")]
    assert [r[0] for r in rows(lookups.find_stops_by_name(net, "PRACA UM"))] == ["A"]


def test_audits(net):
    assert sorted(rows(audits.audit_primary_keys(net))) == [
        ("linha", "R3", None, 2), ("viagem", "V1", None, 2)]
    assert rows(audits.audit_unique_agency_names(net)) == []
    assert rows(audits.audit_foreign_keys(net)) == []


def test_weekend_calendars_by_id(spark, net):
    alt = Network.from_feed(spark, net.feed.path, fmt="csv", weekend_ids=["D"])
    assert rows(alt.escala) == [("U", 1, 0), ("S", 0, 0), ("D", 0, 1)]
    assert sorted(rows(reports.weekend_lines(alt))) == [("SP20", "Praia")]


def test_refused_lookups(net):
    with pytest.raises(ValueError):
        lookups.lines_by_number_prefix(net, "")
    assert rows(lookups.find_stops_by_name(net, "")) == []
    assert rows(lookups.find_stops_by_name(net, None)) == []
    assert rows(lookups.destinations(net, "999")) == []
    assert rows(lookups.itinerary_search(net, "999")) == []
