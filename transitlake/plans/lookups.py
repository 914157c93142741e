"""Parameterised lookups: a line, a stop, a price, a number prefix.

User-typed values are trimmed and compared ignoring case and accents
(:mod:`transitlake.functions.text`).  Filters on the small dimension tables
(lines, stops) are applied first, and the large tables (trips, stop visits)
are then reduced with semi-joins on the surviving keys; at runtime adaptive
execution broadcasts the key set when it is measured to be small and falls
back to a shuffle join when it is not.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.text import equals_folded, folded, startswith_folded
from transitlake.plans.network import Network

DEFAULT_NUMBER = "46"
DEFAULT_STOP = "Terminal Central"
DEFAULT_PRICE = Decimal("4.70")
DEFAULT_LINE_ID = "O00000001BA"
DEFAULT_CALENDAR = "U_REG"

# Number prefixes that mark special services.
EXPERIMENTAL_PREFIX = "LECD"
PARTIAL_SERVICE_PREFIX = "SP"
VARIANT_SERVICE_PREFIX = "SV"


def line_ids_with_number(net: Network, number: str) -> DataFrame:
    """Distinct line ids carrying the (trimmed, folded) line number."""
    return net.linha.where(equals_folded("numero_linha", number)).select("id_linha").distinct()


def fare_of_line(net: Network, number: str = DEFAULT_NUMBER) -> DataFrame:
    """Price of every line row with that number; lines without a known fare drop out."""
    lines = net.linha.where(equals_folded("numero_linha", number))
    joined = lines.join(net.tarifa, lines["fk_id_tarifa"] == net.tarifa["id_tarifa"])
    return joined.select(F.col("valor").cast("double").alias("valor"), "nome_linha", "numero_linha")


def lines_at_price(net: Network, price=DEFAULT_PRICE) -> DataFrame:
    """Every line row whose fare has that price (4.7 equals 4.70)."""
    fares = net.tarifa.where(F.col("valor") == F.lit(Decimal(str(price))))
    joined = net.linha.join(fares, net.linha["fk_id_tarifa"] == fares["id_tarifa"])
    return joined.select(F.col("valor").cast("double").alias("valor"), "nome_linha", "numero_linha")


def trips_of_number(net: Network, number: str, direction: int | None = None) -> DataFrame:
    """Trip rows (trip-level columns) of every line id with that number."""
    ids = line_ids_with_number(net, number)
    trips = net.trip_rows()
    if direction is not None:
        trips = trips.where(F.col("sentido") == F.lit(int(direction)))
    return trips.join(ids, trips["fk_id_linha"] == ids["id_linha"], "left_semi")


def itinerary(net: Network, number: str = DEFAULT_NUMBER, direction: int = 0,
              limit: int | None = None) -> DataFrame:
    """Distinct (stop name, position) over all trips of that number and
    direction, by position then name.  One position may carry several names.
    With ``limit`` only the first rows in that order."""
    visits = net.visits_of(trips_of_number(net, number, direction))
    stops = net.pontos_de_onibus.select("id_ponto", "nome_ponto")
    named = visits.join(stops, visits["fk_id_ponto"] == stops["id_ponto"])
    result = named.select("nome_ponto", "sequencia").distinct().orderBy(
        F.col("sequencia").asc_nulls_first(), F.col("nome_ponto").asc_nulls_first())
    return result.limit(int(limit)) if limit is not None else result


def destinations(net: Network, number: str = DEFAULT_NUMBER) -> DataFrame:
    """Distinct (direction, headsign) of the smallest line id with that number."""
    first_id = line_ids_with_number(net, number).select(F.min("id_linha")).scalar()
    trips = net.trip_rows().where(F.col("fk_id_linha") == first_id)
    return trips.select("sentido", "nome_destino").distinct().orderBy(
        F.col("sentido").asc_nulls_first(), F.col("nome_destino").asc_nulls_first())


def itinerary_search(net: Network, number: str = DEFAULT_NUMBER) -> DataFrame:
    """The line search: each direction of :func:`destinations`, then that
    direction's full :func:`itinerary`, as (direction, stop name, position)."""
    directions = destinations(net, number).select("sentido").where(
        F.col("sentido").isNotNull()).distinct()
    ids = line_ids_with_number(net, number)
    trips = net.trip_rows().join(ids, F.col("fk_id_linha") == ids["id_linha"], "left_semi")
    trips = trips.join(directions, "sentido", "left_semi").select("id_viagem", "sentido").distinct()
    visits = net.visits_of(trips)
    visits = visits.join(trips, visits["fk_id_viagem"] == trips["id_viagem"])
    stops = net.pontos_de_onibus.select("id_ponto", "nome_ponto")
    named = visits.join(stops, visits["fk_id_ponto"] == stops["id_ponto"])
    return named.select("sentido", "nome_ponto", "sequencia").distinct().orderBy(
        F.col("sentido"), F.col("sequencia").asc_nulls_first(), F.col("nome_ponto").asc_nulls_first())


def lines_at_stop(net: Network, name: str = DEFAULT_STOP) -> DataFrame:
    """Distinct (number, line name, headsign) of lines calling at any stop with
    that name, by line name.  An empty name is refused and returns nothing."""
    stop_ids = net.pontos_de_onibus.where(equals_folded("nome_ponto", name)) \
        .select("id_ponto").distinct()
    pairs = net.visit_pairs()
    trip_ids = pairs.join(stop_ids, pairs["fk_id_ponto"] == stop_ids["id_ponto"], "left_semi") \
        .select("fk_id_viagem").distinct()
    trips = net.trip_rows().join(trip_ids, F.col("id_viagem") == trip_ids["fk_id_viagem"],
                                 "left_semi").select("fk_id_linha", "nome_destino").distinct()
    lines = net.linha.select("id_linha", "numero_linha", "nome_linha")
    joined = lines.join(trips, lines["id_linha"] == trips["fk_id_linha"])
    return joined.select("numero_linha", "nome_linha", "nome_destino").distinct().orderBy(
        folded("nome_linha").asc_nulls_first(), F.col("nome_linha"), F.col("numero_linha"),
        F.col("nome_destino"))


def timetable(net: Network, number: str = DEFAULT_NUMBER) -> DataFrame:
    """Every trip window of the lines with that number, by direction and clock
    time (late windows wrap past midnight and sort first); repeats kept."""
    lines = net.linha.where(equals_folded("numero_linha", number)).select("id_linha", "numero_linha")
    ids = line_ids_with_number(net, number)
    trips = net.trips_where(lambda t: t.join(ids, t["fk_id_linha"] == ids["id_linha"], "left_semi"))
    joined = lines.join(trips, lines["id_linha"] == trips["fk_id_linha"])
    return joined.select("numero_linha", "nome_destino", "sentido", "hora_inicio", "hora_fim") \
        .orderBy(F.col("sentido").asc_nulls_first(), F.col("hora_inicio").asc_nulls_first(),
                 F.col("hora_fim").asc_nulls_first())


def first_trips(net: Network, line_id: str = DEFAULT_LINE_ID, direction: int = 0,
                calendar_id: str = DEFAULT_CALENDAR, limit: int = 100) -> DataFrame:
    """The earliest windows of one route, direction and calendar.

    Ordered by start ascending, end descending, then trip id, and cut at
    ``limit`` (a top-k, planned as ``TakeOrderedAndProject``)."""
    rows = net.trips_where(lambda t: t.where(
        (F.col("fk_id_linha") == F.lit(line_id)) & (F.col("sentido") == F.lit(int(direction)))
        & (F.col("fk_id_escala") == F.lit(calendar_id))))
    return rows.orderBy(F.col("hora_inicio").asc_nulls_first(), F.col("hora_fim").desc_nulls_last(),
                        F.col("id_viagem").asc_nulls_first()).limit(int(limit))


def lines_by_number_prefix(net: Network, prefix: str = PARTIAL_SERVICE_PREFIX,
                           ordered: bool = True) -> DataFrame:
    """Line rows whose number starts with ``prefix`` ignoring case and accents,
    ordered by number then name compared the same way."""
    rows = net.linha.where(startswith_folded("numero_linha", prefix)).select(
        "numero_linha", "nome_linha")
    if not ordered:
        return rows
    return rows.orderBy(folded("numero_linha"), folded("nome_linha"),
                        F.col("numero_linha"), F.col("nome_linha"))


def experimental_lines(net: Network) -> DataFrame:
    """Experimental data-collection lines (number prefix LECD); order is free."""
    return lines_by_number_prefix(net, EXPERIMENTAL_PREFIX, ordered=False)


def partial_service_lines(net: Network) -> DataFrame:
    """Partial services (number prefix SP), by number and name."""
    return lines_by_number_prefix(net, PARTIAL_SERVICE_PREFIX)


def variant_service_lines(net: Network) -> DataFrame:
    """Variant services (number prefix SV), by number and name."""
    return lines_by_number_prefix(net, VARIANT_SERVICE_PREFIX)


def find_stops_by_name(net: Network, name: str = DEFAULT_STOP) -> DataFrame:
    """Stop rows whose name equals the typed name ignoring case and accents."""
    return net.pontos_de_onibus.where(equals_folded("nome_ponto", name)).select(
        "id_ponto", "nome_ponto", "ponto_mais_proximo", "cod_plataforma")
