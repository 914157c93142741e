"""Job entry points: each takes a session and a feed folder, returns a DataFrame.

The feed folder holds the raw tables (``agency`` … ``frequencies`` and the
itinerary list ``itinerario``) as Parquet, or as exported text with
``fmt="csv"``.  In its place reports and lookups also take a ``Network``, for
example one of a text feed or of a stored snapshot.  Every job builds the
network tables it needs as lazy plans and returns the report; nothing is
collected.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.plans import (
    audits,
    coverage,
    dashboard,
    enforcement,
    lookups,
    nearest,
    operator_feeds,
    publish,
    reports,
    service,
    snapshot,
    timetables,
    travel,
)
from transitlake.plans.network import Network
from transitlake.session import new_run_dir, shared_dir
from transitlake.sources.feed import Feed
from transitlake.sources.store import SnapshotStore


def _net(spark: SparkSession, feed_dir: str | Network, fmt: str = "parquet",
         weekend_ids: list[str] | None = None) -> Network:
    if not isinstance(feed_dir, Network):
        return Network.from_feed(spark, feed_dir, fmt, weekend_ids)
    if weekend_ids is not None:
        raise ValueError("weekend calendars are chosen when the network is built")
    return feed_dir


def _feed(spark: SparkSession, feed_dir: str | Network, fmt: str = "parquet") -> Feed:
    if not isinstance(feed_dir, Network):
        return Feed(spark, feed_dir, fmt)
    if feed_dir.feed is None:
        raise ValueError("this job reads the raw feed, which a stored snapshot does not hold")
    return feed_dir.feed


# -- building the network tables -------------------------------------------------

def build_agencies(spark: SparkSession, feed_dir: str | Network, fmt: str = "parquet") -> DataFrame:
    """consorcio, the operator table."""
    return _net(spark, feed_dir, fmt).consorcio


def build_calendars(spark: SparkSession, feed_dir: str | Network, fmt: str = "parquet",
                    weekend_ids: list[str] | None = None) -> DataFrame:
    """escala, the service calendars with weekday and weekend flags."""
    return _net(spark, feed_dir, fmt, weekend_ids).escala


def build_fares(spark: SparkSession, feed_dir: str | Network, fmt: str = "parquet") -> DataFrame:
    """tarifa, one row per fare with a decimal price."""
    return _net(spark, feed_dir, fmt).tarifa


def build_agency_fares(spark: SparkSession, feed_dir: str | Network, fmt: str = "parquet") -> DataFrame:
    """tarifa_consorcio, operators to the fares they sell."""
    return _net(spark, feed_dir, fmt).tarifa_consorcio


def build_stops(spark: SparkSession, feed_dir: str | Network, fmt: str = "parquet") -> DataFrame:
    """pontos_de_onibus, the stop table."""
    return _net(spark, feed_dir, fmt).pontos_de_onibus


def build_stop_visits(spark: SparkSession, feed_dir: str | Network, fmt: str = "parquet") -> DataFrame:
    """pontos_de_parada, the first visit of each trip to each stop."""
    return _net(spark, feed_dir, fmt).pontos_de_parada


def build_lines(spark: SparkSession, feed_dir: str | Network, fmt: str = "parquet") -> DataFrame:
    """linha, routes with their fares and line types."""
    return _net(spark, feed_dir, fmt).linha


def build_trips(spark: SparkSession, feed_dir: str | Network, fmt: str = "parquet") -> DataFrame:
    """viagem, one row per trip and service window."""
    return _net(spark, feed_dir, fmt).viagem


# -- reports -----------------------------------------------------------------------

def lines_per_agency(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return reports.lines_per_agency(_net(spark, feed_dir))


def line_numbers_per_agency(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return reports.line_numbers_per_agency(_net(spark, feed_dir))


def approx_line_numbers_per_agency(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return reports.approx_line_numbers_per_agency(_net(spark, feed_dir))


def trips_per_agency(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return reports.trips_per_agency(_net(spark, feed_dir))


def lines_per_price(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return reports.lines_per_price(_net(spark, feed_dir))


def average_fare(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return reports.average_fare(_net(spark, feed_dir))


def fares_by_line_type(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return reports.fares_by_line_type(_net(spark, feed_dir))


def lines_without_fare(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return reports.lines_without_fare(_net(spark, feed_dir))


def line_status(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return reports.line_status(_net(spark, feed_dir))


def inactive_line_count(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return reports.inactive_line_count(_net(spark, feed_dir))


def stop_status(spark: SparkSession, feed_dir: str | Network, active: str = reports.ACTIVE_STOP,
                inactive: str = reports.INACTIVE_STOP) -> DataFrame:
    return reports.stop_status(_net(spark, feed_dir), active, inactive)


def unserved_stops(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return reports.unserved_stops(_net(spark, feed_dir))


def weekend_lines(spark: SparkSession, feed_dir: str | Network,
                  weekend_ids: list[str] | None = None) -> DataFrame:
    """Lines with a weekend trip; ``weekend_ids`` names the weekend calendars
    for feeds whose calendar rows are not in the usual order."""
    return reports.weekend_lines(_net(spark, feed_dir, weekend_ids=weekend_ids))


def lines_without_weekend(spark: SparkSession, feed_dir: str | Network,
                          weekend_ids: list[str] | None = None) -> DataFrame:
    """Line rows without a weekend trip; ``weekend_ids`` as for weekend_lines."""
    return reports.lines_without_weekend(_net(spark, feed_dir, weekend_ids=weekend_ids))


def lines_with_unscheduled_trips(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return reports.lines_with_unscheduled_trips(_net(spark, feed_dir))


# -- lookups -------------------------------------------------------------------------

def fare_of_line(spark: SparkSession, feed_dir: str | Network, number: str = lookups.DEFAULT_NUMBER) -> DataFrame:
    return lookups.fare_of_line(_net(spark, feed_dir), number)


def lines_at_price(spark: SparkSession, feed_dir: str | Network, price=lookups.DEFAULT_PRICE) -> DataFrame:
    return lookups.lines_at_price(_net(spark, feed_dir), price)


def itinerary(spark: SparkSession, feed_dir: str | Network, number: str = lookups.DEFAULT_NUMBER,
              direction: int = 0, limit: int | None = None) -> DataFrame:
    return lookups.itinerary(_net(spark, feed_dir), number, direction, limit)


def destinations(spark: SparkSession, feed_dir: str | Network, number: str = lookups.DEFAULT_NUMBER) -> DataFrame:
    return lookups.destinations(_net(spark, feed_dir), number)


def itinerary_search(spark: SparkSession, feed_dir: str | Network,
                     number: str = lookups.DEFAULT_NUMBER) -> DataFrame:
    return lookups.itinerary_search(_net(spark, feed_dir), number)


def lines_at_stop(spark: SparkSession, feed_dir: str | Network, name: str = lookups.DEFAULT_STOP) -> DataFrame:
    return lookups.lines_at_stop(_net(spark, feed_dir), name)


def timetable(spark: SparkSession, feed_dir: str | Network, number: str = lookups.DEFAULT_NUMBER) -> DataFrame:
    return lookups.timetable(_net(spark, feed_dir), number)


def first_trips(spark: SparkSession, feed_dir: str | Network, line_id: str = lookups.DEFAULT_LINE_ID,
                direction: int = 0, calendar_id: str = lookups.DEFAULT_CALENDAR,
                limit: int = 100) -> DataFrame:
    return lookups.first_trips(_net(spark, feed_dir), line_id, direction, calendar_id, limit)


def experimental_lines(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return lookups.experimental_lines(_net(spark, feed_dir))


def partial_service_lines(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return lookups.partial_service_lines(_net(spark, feed_dir))


def variant_service_lines(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return lookups.variant_service_lines(_net(spark, feed_dir))


def lines_by_number_prefix(spark: SparkSession, feed_dir: str | Network,
                           prefix: str = lookups.PARTIAL_SERVICE_PREFIX) -> DataFrame:
    return lookups.lines_by_number_prefix(_net(spark, feed_dir), prefix)


def find_stops_by_name(spark: SparkSession, feed_dir: str | Network,
                       name: str = lookups.DEFAULT_STOP) -> DataFrame:
    return lookups.find_stops_by_name(_net(spark, feed_dir), name)


# -- dashboard labels ------------------------------------------------------------------

def agency_line_shares(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return dashboard.agency_line_shares(_net(spark, feed_dir))


def line_status_shares(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return dashboard.line_status_shares(_net(spark, feed_dir))


def stop_status_shares(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return dashboard.stop_status_shares(_net(spark, feed_dir))


def fare_price_labels(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return dashboard.fare_price_labels(_net(spark, feed_dir))


def average_fare_label(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return dashboard.average_fare_label(_net(spark, feed_dir))


def fares_by_line_type_labels(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return dashboard.fares_by_line_type_labels(_net(spark, feed_dir))


# -- audits ---------------------------------------------------------------------------

def audit_primary_keys(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return audits.audit_primary_keys(_net(spark, feed_dir))


def audit_unique_agency_names(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return audits.audit_unique_agency_names(_net(spark, feed_dir))


def audit_foreign_keys(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    return audits.audit_foreign_keys(_net(spark, feed_dir))


def audit_types(spark: SparkSession, feed_dir: str | Network, fmt: str = "parquet") -> DataFrame:
    return audits.audit_types(_feed(spark, feed_dir, fmt))


# -- snapshots and publishing ---------------------------------------------------------

def default_store(spark: SparkSession, feed_dir: str) -> str:
    """The store a feed is loaded into when none is named: a folder under the
    shared work folder for this feed as its files are now, so that a feed that
    changed is loaded anew."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(feed_dir)
    state = files.agg(F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first()[0]
    digest = hashlib.sha1(f"{feed_dir.rstrip('/')} {state}".encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/stores/{digest}"


def load_feed_snapshot(spark: SparkSession, feed_dir: str, store_root: str | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Full refresh of the stored snapshot; returns the written tables' row counts."""
    return snapshot.load_feed_snapshot(spark, feed_dir, store_root or default_store(spark, feed_dir),
                                       fmt)


def load_enforced_snapshot(spark: SparkSession, feed_dir: str, store_root: str | None = None,
                           quarantine_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Load a feed with the declared keys and references in force; refused rows
    go to a quarantine."""
    out = new_run_dir(spark, "enforced")
    return enforcement.load_enforced_snapshot(spark, Network.from_feed(spark, feed_dir, fmt),
                                              store_root or f"{out}/store", quarantine_dir or f"{out}/quarantine")


def dashboard_from_text_feed(spark: SparkSession, feed_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the network of a text feed, whose fields may hold line breaks, and
    answer the dashboard's headline reports from the stored tables."""
    root = store_root or f"{new_run_dir(spark, 'text-feed')}/store"
    snapshot.load_feed_snapshot(spark, feed_dir, root, "csv", multiline=True)
    return dashboard.headline_numbers(snapshot.stored_network(spark, root))


def append_feed_slice(spark: SparkSession, slice_dir: str, store_root: str, slice_id: str,
                      fmt: str = "parquet") -> DataFrame:
    """Append one feed slice to the stored snapshot; returns the changed tables' totals."""
    return snapshot.append_feed_slice(spark, slice_dir, store_root, slice_id, fmt)


def _loaded_store(spark: SparkSession, feed_dir: str, store_root: str | None, fmt: str) -> str:
    """The store of a feed, which is loaded into it if it holds no snapshot."""
    root = store_root or default_store(spark, feed_dir)
    if not SnapshotStore(spark, root).manifest():
        snapshot.load_feed_snapshot(spark, feed_dir, root, fmt)
    return root


# A default ad-hoc statement: line rows of one type per operator, type bound as a parameter.
DEFAULT_ADHOC_SQL = """
SELECT c.nome_consorcio, count(*) AS linhas
FROM linha l JOIN consorcio c ON c.id_consorcio = l.fk_id_consorcio
WHERE l.tipo = :tipo
GROUP BY c.nome_consorcio
"""
DEFAULT_ADHOC_ARGS = {"tipo": "regular"}


def adhoc_sql_over_snapshot(spark: SparkSession, feed_dir: str, statement: str = DEFAULT_ADHOC_SQL,
                            args: dict | None = None, store_root: str | None = None,
                            fmt: str = "parquet") -> DataFrame:
    """Run a parameterised SQL statement over the stored snapshot of a feed,
    loading the feed first when it is not stored yet."""
    root = _loaded_store(spark, feed_dir, store_root, fmt)
    return snapshot.run_sql(spark, root, statement, DEFAULT_ADHOC_ARGS if args is None else args)


def export_query_records(spark: SparkSession, feed_dir: str | Network, out_dir: str | None = None) -> DataFrame:
    """Export the unserved stops as JSON records and return them read back."""
    out = out_dir or new_run_dir(spark, "exports")
    return publish.export_query_records(spark, reports.unserved_stops(_net(spark, feed_dir)),
                                        f"{out}/unserved_stops")


def dashboard_snapshot(spark: SparkSession, feed_dir: str | Network, out_dir: str | None = None) -> DataFrame:
    """Refresh the eleven parameterless dashboard reports as JSON records."""
    return publish.dashboard_snapshot(spark, _net(spark, feed_dir),
                                      out_dir or new_run_dir(spark, "dashboard"))


def validate_feed(spark: SparkSession, feed_dir: str, out_dir: str | None = None,
                  fmt: str = "parquet", store_root: str | None = None) -> DataFrame:
    """Run the four audits on the stored snapshot of a feed, writing reports and
    a quarantine of offending raw rows; loads the feed if it is not stored yet."""
    net = snapshot.stored_network(spark, _loaded_store(spark, feed_dir, store_root, fmt))
    return publish.validate_feed(spark, net, Feed(spark, feed_dir, fmt),
                                 out_dir or new_run_dir(spark, "validation"))


# -- further network reports -------------------------------------------------------------

def stops_per_line(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    """Distinct stops each line number serves in each direction."""
    return reports.stops_per_line(_net(spark, feed_dir))


def busiest_stops(spark: SparkSession, feed_dir: str | Network, top: int = 20) -> DataFrame:
    """The stops served by the most lines."""
    return reports.busiest_stops(_net(spark, feed_dir), top)


def lines_per_operator_and_type(spark: SparkSession, feed_dir: str | Network) -> DataFrame:
    """Line rows per operator name and line type label."""
    return reports.lines_per_operator_and_type(_net(spark, feed_dir))


def service_span_per_line(spark: SparkSession, feed_dir: str | Network, fmt: str = "parquet") -> DataFrame:
    """Earliest start and latest end of each line's service windows per calendar."""
    return reports.service_span_per_line(_feed(spark, feed_dir, fmt))


# -- scheduled service ---------------------------------------------------------------------

def stop_calls_by_hour(spark: SparkSession, feed_dir: str | Network, fmt: str = "parquet") -> DataFrame:
    """Scheduled bus calls at every stop by service calendar and hour."""
    return service.stop_calls_by_hour(_feed(spark, feed_dir, fmt))


def fleet_requirement(spark: SparkSession, feed_dir: str | Network, fmt: str = "parquet") -> DataFrame:
    """Buses that each operator needs at its busiest moment, per service calendar."""
    return service.fleet_requirement(_feed(spark, feed_dir, fmt))


def line_running_times(spark: SparkSession, feed_dir: str | Network, fmt: str = "parquet") -> DataFrame:
    """How long each line's trips take in each direction and how fast they run."""
    return service.line_running_times(_feed(spark, feed_dir, fmt))


def travel_times_from_stop(spark: SparkSession, feed_dir: str | Network, start: str = "C0001", wait: int = 300,
                           fmt: str = "parquet") -> DataFrame:
    """Least travel time in seconds from one stop to every stop that buses reach."""
    return travel.travel_times_from_stop(_feed(spark, feed_dir, fmt), start, int(wait))


def nearest_stops(spark: SparkSession, feed_dir: str | Network, fmt: str = "parquet") -> DataFrame:
    """Every stop's nearest other stop and the distance in metres."""
    return nearest.nearest_stops(_feed(spark, feed_dir, fmt))


def complete_stop_times(spark: SparkSession, feed_dir: str | Network, fmt: str = "parquet") -> DataFrame:
    """Arrival and departure at every stop of every trip, missing ones estimated."""
    return timetables.complete_stop_times(_feed(spark, feed_dir, fmt))


def scheduled_kilometres(spark: SparkSession, feed_dir: str | Network, first: str = "2026-01-01",
                         last: str = "2026-12-31", fmt: str = "parquet") -> DataFrame:
    """Departures and kilometres that each operator is scheduled to run on each date."""
    return service.scheduled_kilometres(_feed(spark, feed_dir, fmt), first, last)


def lines_covered_by_others(spark: SparkSession, feed_dir: str | Network, share: float = 0.8,
                            fmt: str = "parquet") -> DataFrame:
    """Lines of whose stops another line serves at least the given share."""
    return coverage.lines_covered_by_others(_feed(spark, feed_dir, fmt), float(share))


def split_feed_by_agency(spark: SparkSession, feed_dir: str | Network, out_dir: str | None = None,
                         fmt: str = "parquet") -> DataFrame:
    """Write a feed of its own for every operator; returns the row counts per operator and table."""
    return operator_feeds.split_feed_by_agency(spark, _feed(spark, feed_dir, fmt),
                                               out_dir or new_run_dir(spark, "operator-feeds"))
