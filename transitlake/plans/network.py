"""Normalising a raw feed into the eight network tables.

==================  =====================================================
``consorcio``        operators (agencies)
``escala``           service calendars, weekday and weekend flags
``tarifa``           fares with a decimal price
``linha``            lines (routes) with their fare and line type
``viagem``           trips, one row per service window, clock times
``pontos_de_onibus`` stops and stations
``pontos_de_parada`` the stop visits of each trip (the fact table)
``tarifa_consorcio`` operator-to-fare bridge
==================  =====================================================

Every builder is a pure ``DataFrame -> DataFrame`` function, so a build stays a
lazy plan until something is written or collected.  Repeated keys are kept as
the feed has them; the audits in ``transitlake.plans.audits`` report them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions.money import parse_price
from transitlake.functions.times import clock_time
from transitlake.operators.first_seen import keep_first
from transitlake.operators.positional import patch_nth_row
from transitlake.operators.ranges import dealt_by_range
from transitlake.schema import LOAD_ORDER, NETWORK_SCHEMAS
from transitlake.sources.feed import POSITION, Feed


def build_agencies(agency: DataFrame) -> DataFrame:
    """consorcio: one row per agency row; id, name and site kept exactly.

    The rows' file order (``_pos``) stays if it is given."""
    return agency.select(
        F.col("agency_id").cast("bigint").alias("id_consorcio"),
        F.col("agency_name").alias("nome_consorcio"),
        F.col("agency_url").alias("site"),
        *([POSITION] if POSITION in agency.columns else []))


def build_calendars(calendar: DataFrame, weekend_ids: Iterable[str] | None = None) -> DataFrame:
    """escala: Monday stands for weekdays and Sunday for the weekend.

    Exports list the Saturday service second but flag it only under
    ``saturday``, so by default the second row in file order (``_pos``) gets
    ``sab_dom = 1``; a table with fewer than two rows is left as it is.  Feeds
    with another layout pass ``weekend_ids`` instead: those service ids get
    ``sab_dom = 1`` and every other row keeps its Sunday flag.
    """
    flags = calendar.select(
        F.col("service_id").alias("id_escala"),
        F.col("monday").cast("int").alias("seg_sex"),
        F.col("sunday").cast("int").alias("sab_dom"),
        *([F.col(POSITION)] if POSITION in calendar.columns else []))
    if weekend_ids is not None:
        ids = list(weekend_ids)
        flags = flags.withColumn(
            "sab_dom", F.when(F.col("id_escala").isin(ids), F.lit(1))
            .otherwise(F.col("sab_dom")).cast("int"))
    else:
        if POSITION not in flags.columns:
            raise ValueError("the positional weekend patch needs the calendar's file order")
        flags = patch_nth_row(flags, 2, "sab_dom", 1)
    return flags.select("id_escala", "seg_sex", "sab_dom")


def build_fares(fare_attributes: DataFrame) -> DataFrame:
    """tarifa: one row per fare row, the price parsed as ``DECIMAL(10,2)``."""
    return fare_attributes.select(
        F.col("fare_id").alias("id_tarifa"),
        parse_price("price").alias("valor"))


def build_agency_fares(fare_attributes: DataFrame) -> DataFrame:
    """tarifa_consorcio: one row per fare row, operator to fare."""
    return fare_attributes.select(
        F.col("agency_id").cast("bigint").alias("fk_id_consorcio"),
        F.col("fare_id").alias("fk_id_tarifa"))


def build_stops(stops: DataFrame) -> DataFrame:
    """pontos_de_onibus: one row per stop row; no coordinates."""
    return stops.select(
        F.col("stop_id").alias("id_ponto"),
        F.col("stop_name").alias("nome_ponto"),
        F.col("parent_station").alias("ponto_mais_proximo"),
        F.col("platform_code").alias("cod_plataforma"))


def build_stop_visits(stop_times: DataFrame) -> DataFrame:
    """pontos_de_parada: one row per (trip, stop), with the position of the
    first such row in file order (``_pos``), not the lowest position.

    A loop's second visit to a stop is dropped.  The key is (trip, stop), so a
    hub stop visited by many trips spreads over many groups and does not skew.
    """
    firsts = keep_first(stop_times, ["trip_id", "stop_id"], ["stop_sequence"])
    return firsts.select(
        F.col("trip_id").alias("fk_id_viagem"),
        F.col("stop_id").alias("fk_id_ponto"),
        F.col("stop_sequence").cast("int").alias("sequencia"))


def build_lines(routes: DataFrame, fare_rules: DataFrame, itinerario: DataFrame) -> DataFrame:
    """linha: each route with its fare from the fare rules and its type from the
    itinerary list, else the route's own type code.

    The route's own ``fare_id`` is stale in exports and is ignored.  Every fare
    rule of the route yields a row (none: one row with no fare).  Line types
    come from the distinct (line number, type) pairs of the itinerary list,
    matched on the number as exact text; no match keeps one row.
    """
    r = routes.select("route_id", "route_short_name", "route_long_name", "route_desc",
                      "route_type", "agency_id")
    rules = fare_rules.select(F.col("route_id").alias("_rule_route"), "fare_id")
    types = itinerario.select("servico", "tipo_rota").distinct()
    with_fare = r.join(rules, r["route_id"] == rules["_rule_route"], "left")
    typed = with_fare.join(types, with_fare["route_short_name"] == types["servico"], "left")
    return typed.select(
        F.col("route_id").alias("id_linha"),
        F.col("route_short_name").alias("numero_linha"),
        F.col("route_long_name").alias("nome_linha"),
        F.col("route_desc").alias("descricao"),
        F.coalesce(F.col("tipo_rota"), F.col("route_type").cast("string")).alias("tipo"),
        F.col("agency_id").cast("bigint").alias("fk_id_consorcio"),
        F.col("fare_id").alias("fk_id_tarifa"))


def trip_columns(trips: DataFrame) -> DataFrame:
    """The trip-level columns of viagem, one row per trips row."""
    return trips.select(
        F.col("trip_id").alias("id_viagem"),
        F.col("trip_headsign").alias("nome_destino"),
        F.col("direction_id").cast("int").alias("sentido"),
        F.col("route_id").alias("fk_id_linha"),
        F.col("service_id").alias("fk_id_escala"))


def window_clock(frequencies: DataFrame) -> DataFrame:
    """Service windows with clock times, keyed by trip id."""
    return frequencies.select(
        F.col("trip_id").alias("_window_trip"),
        clock_time("start_time").alias("hora_inicio"),
        clock_time("end_time").alias("hora_fim"))


def build_trips(trips: DataFrame, frequencies: DataFrame) -> DataFrame:
    """viagem: one row per trip and service window, times as ``HH:MM``.

    A trip with k windows yields k rows; one with none yields a single row
    whose times are ``00:00``, as are missing or malformed times.
    """
    return with_windows(trip_columns(trips), frequencies)


def with_windows(t: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Trip-level rows joined to their service windows, as viagem.

    Windows grow with the trips and take many times their files' size in memory,
    so the merge hint keeps them from being broadcast through the driver."""
    w = window_clock(frequencies).hint("merge")
    joined = t.join(w, t["id_viagem"] == w["_window_trip"], "left")
    return joined.select(
        "id_viagem", "nome_destino", "sentido", "fk_id_linha", "fk_id_escala",
        F.coalesce(F.col("hora_inicio"), F.lit("00:00")).alias("hora_inicio"),
        F.coalesce(F.col("hora_fim"), F.lit("00:00")).alias("hora_fim"))


class Network:
    """The eight network tables of one snapshot, as lazy DataFrames.

    Build them from a raw feed with :meth:`from_feed`, or wrap stored tables
    with :meth:`from_tables`.  Besides the tables, two set-level views serve
    the existence tests of the reports without paying for joins that cannot
    change a yes/no answer:

    * :meth:`trip_rows` — viagem's trip-level columns.  From a feed this is the
      trips table itself: every trips row is at least one viagem row with the
      same trip columns, so any "has a trip" test gives the same answer.
    * :meth:`visit_pairs` — the (trip, stop) pairs of pontos_de_parada.  From a
      feed these are stop_times' pairs: keeping the first visit per pair keeps
      every pair.
    """

    def __init__(self, spark: SparkSession, builders: dict, trip_rows=None, visit_pairs=None,
                 windows=None):
        self.spark = spark
        self._builders = builders
        self._built: dict[str, DataFrame] = {}
        self._trip_rows = trip_rows
        self._visit_pairs = visit_pairs
        self._windows = windows
        self.feed: Feed | None = None
        self._stop_times: Callable[[], DataFrame] | None = None

    @classmethod
    def from_feed(cls, spark: SparkSession, feed_dir: str, fmt: str = "parquet",
                  weekend_ids: Iterable[str] | None = None, multiline: bool = False) -> "Network":
        """The network of a raw feed.  ``multiline`` accepts text files with line
        breaks inside quoted fields; such files are not split over tasks."""
        feed = Feed(spark, feed_dir, fmt, multiline)
        builders = {
            "consorcio": lambda: build_agencies(feed.table("agency")),
            "escala": lambda: build_calendars(
                feed.table("calendar", position=weekend_ids is None), weekend_ids),
            "tarifa": lambda: build_fares(feed.table("fare_attributes")),
            "linha": lambda: build_lines(feed.table("routes"), feed.table("fare_rules"),
                                         feed.table("itinerario")),
            "viagem": lambda: build_trips(feed.table("trips"), feed.table("frequencies")),
            "pontos_de_onibus": lambda: build_stops(feed.table("stops")),
            "pontos_de_parada": lambda: build_stop_visits(
                feed.table("stop_times", position=True)),
            "tarifa_consorcio": lambda: build_agency_fares(feed.table("fare_attributes")),
        }

        def trip_rows():
            return trip_columns(feed.table("trips"))

        def visit_pairs():
            return feed.table("stop_times", ["trip_id", "stop_id"]).select(
                F.col("trip_id").alias("fk_id_viagem"), F.col("stop_id").alias("fk_id_ponto"))

        net = cls(spark, builders, trip_rows, visit_pairs, lambda: feed.table("frequencies"))
        net.feed = feed
        net._stop_times = lambda: feed.table("stop_times", position=True)
        return net

    @classmethod
    def from_tables(cls, spark: SparkSession, tables: dict[str, DataFrame]) -> "Network":
        missing = [t for t in NETWORK_SCHEMAS if t not in tables]
        if missing:
            raise ValueError(f"missing network tables {missing}")
        return cls(spark, {name: (lambda df=df: df) for name, df in tables.items()})

    def with_tables(self, tables: dict[str, DataFrame]) -> "Network":
        """This network with some tables replaced."""
        net = Network.from_tables(self.spark, self.tables() | tables)
        if "pontos_de_parada" not in tables:
            net._stop_times = self._stop_times
        return net

    def stop_times(self) -> DataFrame | None:
        """The stop times, with their file order, that pontos_de_parada is built from, if there are any."""
        return self._stop_times() if self._stop_times else None

    def table(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def table_to_store(self, name: str) -> DataFrame:
        """A table for a load, which sorts the stop visits by trip and stop.

        From a feed, the stop times are dealt out by ranges of these before they are
        reduced to first visits, so that the largest table is shuffled only once."""
        if name != "pontos_de_parada" or self._stop_times is None:
            return self.table(name)
        return build_stop_visits(dealt_by_range(self._stop_times(), "trip_id", "stop_id"))

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in LOAD_ORDER}

    def trip_rows(self) -> DataFrame:
        if self._trip_rows is not None:
            return self._trip_rows()
        return self.table("viagem").select("id_viagem", "nome_destino", "sentido",
                                           "fk_id_linha", "fk_id_escala")

    def trips_where(self, narrow: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """viagem's rows for the trips that ``narrow`` keeps.

        ``narrow`` takes rows with the trip-level columns and returns fewer of
        them.  From a feed, the trips are narrowed first and the service
        windows are reduced to those trips before the two are joined."""
        if self._windows is None:
            return narrow(self.table("viagem"))
        kept = narrow(self.trip_rows())
        windows = self._windows()
        ids = kept.select(F.col("id_viagem").alias("_kept_trip")).distinct()
        windows = windows.join(ids, windows["trip_id"] == ids["_kept_trip"], "left_semi")
        return with_windows(kept, windows)

    def visits_of(self, trips: DataFrame) -> DataFrame:
        """pontos_de_parada's rows for the trips of ``trips`` (``id_viagem``).

        From a feed, the stop times are narrowed before they are reduced to first
        visits, however many trips there are: reducing all of them takes memory in
        proportion to the whole feed."""
        ids = trips.select(F.col("id_viagem").alias("_kept_trip")).distinct()
        stop_times = self.stop_times()
        if stop_times is None:
            visits = self.table("pontos_de_parada")
            return visits.join(ids, visits["fk_id_viagem"] == ids["_kept_trip"], "left_semi")
        return build_stop_visits(stop_times.join(ids, stop_times["trip_id"] == ids["_kept_trip"], "left_semi"))

    def visit_pairs(self) -> DataFrame:
        if self._visit_pairs is not None:
            return self._visit_pairs()
        return self.table("pontos_de_parada").select("fk_id_viagem", "fk_id_ponto")

    consorcio = property(lambda self: self.table("consorcio"))
    escala = property(lambda self: self.table("escala"))
    tarifa = property(lambda self: self.table("tarifa"))
    linha = property(lambda self: self.table("linha"))
    viagem = property(lambda self: self.table("viagem"))
    pontos_de_onibus = property(lambda self: self.table("pontos_de_onibus"))
    pontos_de_parada = property(lambda self: self.table("pontos_de_parada"))
    tarifa_consorcio = property(lambda self: self.table("tarifa_consorcio"))
