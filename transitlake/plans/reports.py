"""Network reports: counts and gaps over the whole network.

Each function takes a :class:`~transitlake.plans.network.Network` and returns
a lazy DataFrame.  Repeated rows produced by the builders (a line with two
fare rules, a trip with three service windows) count wherever a report counts
rows; reports that count distinct keys say so.

Aggregations are pushed below joins wherever the answer allows: the large side
is reduced to one row per join key before it meets the small side, so the
shuffle carries keys rather than rows and a hot key is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.labels import line_type_label
from transitlake.functions.times import service_clock, service_seconds
from transitlake.operators.activity import activity_counts
from transitlake.plans.network import Network, trip_columns
from transitlake.sources.feed import Feed

ACTIVE_LINE, INACTIVE_LINE = "Ativa", "Inativa"
ACTIVE_STOP, INACTIVE_STOP = "Ativos", "Desativados"
# The other accepted pair of stop labels.
VISITED_STOP, UNVISITED_STOP = "Com viagem", "Sem viagem"


def lines_per_agency(net: Network) -> DataFrame:
    """Line rows with a line number per operator name, largest first.

    Lines are first counted per operator id, then joined to the operator
    table, so the join sees one row per operator id.
    """
    per_id = net.linha.groupBy("fk_id_consorcio").agg(
        F.count("numero_linha").alias("n"))
    joined = net.consorcio.join(per_id, net.consorcio["id_consorcio"] == per_id["fk_id_consorcio"])
    return (joined.groupBy("nome_consorcio")
            .agg(F.sum("n").cast("bigint").alias("total_linhas"))
            .orderBy(F.col("total_linhas").desc()))


def line_numbers_per_agency(net: Network) -> DataFrame:
    """Distinct (line number, operator id) pairs per operator name."""
    per_id = net.linha.groupBy("fk_id_consorcio").agg(
        F.count_distinct("numero_linha").alias("n"))
    joined = net.consorcio.join(per_id, net.consorcio["id_consorcio"] == per_id["fk_id_consorcio"])
    return joined.groupBy("nome_consorcio").agg(F.sum("n").cast("bigint").alias("total_linhas"))


def approx_line_numbers_per_agency(net: Network, rsd: float = 0.01) -> DataFrame:
    """As :func:`line_numbers_per_agency` with HyperLogLog++ estimates.

    For merged feeds with very many lines: the per-operator sketch has a fixed
    size, so no operator's distinct numbers are ever gathered in one place.
    """
    per_id = net.linha.groupBy("fk_id_consorcio").agg(
        F.approx_count_distinct("numero_linha", rsd).alias("n"))
    joined = net.consorcio.join(per_id, net.consorcio["id_consorcio"] == per_id["fk_id_consorcio"])
    return joined.groupBy("nome_consorcio").agg(F.sum("n").cast("bigint").alias("total_linhas"))


def trips_per_agency(net: Network) -> DataFrame:
    """Trip rows per operator name through its lines, largest first.

    Every repeat multiplies: a line row repeated by fare rules or types and a
    trip repeated by its windows each count.  Trips are counted per line id
    before the join, so each line row meets one row per line id.
    """
    trips = net.viagem.groupBy("fk_id_linha").agg(F.count(F.lit(1)).alias("trips"))
    lines = net.linha.select("id_linha", "fk_id_consorcio")
    per_line = lines.join(trips, lines["id_linha"] == trips["fk_id_linha"]).select(
        "fk_id_consorcio", F.col("trips").alias("n"))
    per_id = per_line.groupBy("fk_id_consorcio").agg(F.sum("n").alias("n"))
    joined = net.consorcio.join(per_id, net.consorcio["id_consorcio"] == per_id["fk_id_consorcio"])
    return (joined.groupBy("nome_consorcio")
            .agg(F.sum("n").cast("bigint").alias("total_viagens"))
            .orderBy(F.col("total_viagens").desc()))


def lines_per_price(net: Network) -> DataFrame:
    """Distinct (line, fare) pairs per price, cheapest first; equal prices merge."""
    pairs = net.linha.select("id_linha", "fk_id_tarifa").distinct()
    per_fare = pairs.groupBy("fk_id_tarifa").agg(F.count(F.lit(1)).alias("n"))
    joined = net.tarifa.join(per_fare, net.tarifa["id_tarifa"] == per_fare["fk_id_tarifa"])
    return (joined.groupBy("valor").agg(F.sum("n").cast("bigint").alias("total_linhas"))
            .select(F.col("valor").cast("double").alias("valor"), "total_linhas")
            .orderBy(F.col("valor").asc_nulls_first()))


def average_fare_decimal(net: Network) -> DataFrame:
    """The mean price over all fare rows as a decimal (``media``)."""
    return net.tarifa.agg(F.avg("valor").alias("media"))


def average_fare(net: Network) -> DataFrame:
    """Mean price over all fare rows, unweighted, six decimals; null if none."""
    return average_fare_decimal(net).select(
        F.round(F.col("media"), 6).cast("double").alias("media_valor"))


def fares_by_line_type(net: Network) -> DataFrame:
    """Distinct (type label, price) for lines with a non-empty type, by price."""
    typed = net.linha.where(F.col("tipo").isNotNull() & (F.col("tipo") != "")).select(
        "tipo", "fk_id_tarifa").distinct()
    joined = typed.join(net.tarifa, typed["fk_id_tarifa"] == net.tarifa["id_tarifa"])
    return (joined.select(line_type_label("tipo").alias("tipo_formatado"),
                          F.col("valor").cast("double").alias("valor"))
            .distinct()
            .orderBy(F.col("valor").asc_nulls_first(), F.col("tipo_formatado")))


def lines_without_fare(net: Network) -> DataFrame:
    """Line rows whose fare is null or names no fare row."""
    fares = net.tarifa.select("id_tarifa").where(F.col("id_tarifa").isNotNull()).distinct()
    return net.linha.join(fares, net.linha["fk_id_tarifa"] == fares["id_tarifa"], "left_anti") \
        .select("id_linha", "nome_linha")


def line_status(net: Network) -> DataFrame:
    """Distinct line ids with a trip (Ativa) and without (Inativa)."""
    return activity_counts(net.linha, "id_linha", net.trip_rows(), "fk_id_linha",
                           "status_linha", ACTIVE_LINE, INACTIVE_LINE)


def inactive_line_count(net: Network) -> DataFrame:
    """Line rows (repeats counted) whose id has no trip; one row."""
    used = net.trip_rows().select("fk_id_linha").where(F.col("fk_id_linha").isNotNull()).distinct()
    idle = net.linha.join(used, net.linha["id_linha"] == used["fk_id_linha"], "left_anti")
    return idle.agg(F.count(F.lit(1)).cast("bigint").alias("total"))


def visited_stop_ids(net: Network) -> DataFrame:
    """Distinct stop ids with a visit by a non-null trip."""
    pairs = net.visit_pairs()
    return pairs.where(F.col("fk_id_viagem").isNotNull()).select("fk_id_ponto").distinct()


def stop_status(net: Network, active: str = ACTIVE_STOP, inactive: str = INACTIVE_STOP) -> DataFrame:
    """Distinct stop ids visited by some trip and not, under the given labels."""
    if (active, inactive) not in ((ACTIVE_STOP, INACTIVE_STOP), (VISITED_STOP, UNVISITED_STOP)):
        raise ValueError("stop labels must be Ativos/Desativados or Com viagem/Sem viagem")
    return activity_counts(net.pontos_de_onibus, "id_ponto", visited_stop_ids(net), "fk_id_ponto",
                           "status_ponto", active, inactive)


def unserved_stops(net: Network) -> DataFrame:
    """Stop rows that no visit names; the trip column is always null."""
    visited = net.visit_pairs().select("fk_id_ponto").where(F.col("fk_id_ponto").isNotNull()).distinct()
    idle = net.pontos_de_onibus.join(
        visited, net.pontos_de_onibus["id_ponto"] == visited["fk_id_ponto"], "left_anti")
    return idle.select("id_ponto", "nome_ponto", F.lit(None).cast("string").alias("fk_id_viagem"))


def weekend_line_ids(net: Network) -> DataFrame:
    """Distinct line ids with at least one trip on a weekend calendar."""
    weekend = net.escala.where(F.col("sab_dom") == 1).select("id_escala").distinct()
    trips = net.trip_rows().select("fk_id_linha", "fk_id_escala")
    on_weekend = trips.join(weekend, trips["fk_id_escala"] == weekend["id_escala"], "left_semi")
    return on_weekend.select("fk_id_linha").where(F.col("fk_id_linha").isNotNull()).distinct()


def weekend_lines(net: Network) -> DataFrame:
    """Distinct (number, name) of lines running at least one weekend trip."""
    ids = weekend_line_ids(net)
    return net.linha.join(ids, net.linha["id_linha"] == ids["fk_id_linha"], "left_semi") \
        .select("numero_linha", "nome_linha").distinct()


def lines_without_weekend(net: Network) -> DataFrame:
    """Line rows with no weekend trip, lines without trips included.

    Ordered by number ascending (nulls first), then type descending.
    """
    ids = weekend_line_ids(net)
    rows = net.linha.join(ids, net.linha["id_linha"] == ids["fk_id_linha"], "left_anti")
    return rows.select("numero_linha", "nome_linha", "tipo").orderBy(
        F.col("numero_linha").asc_nulls_first(), F.col("tipo").desc_nulls_last())


def lines_with_unscheduled_trips(net: Network) -> DataFrame:
    """Distinct (line id, name) having a trip with no service calendar."""
    ids = net.trip_rows().where(F.col("fk_id_escala").isNull()).select("fk_id_linha").distinct()
    return net.linha.join(ids, net.linha["id_linha"] == ids["fk_id_linha"], "left_semi") \
        .select("id_linha", "nome_linha").distinct()


def stops_per_line(net: Network) -> DataFrame:
    """Distinct stops served by each line number in each direction.

    Visits are joined to their trips on the trip id (uniform keys), the line
    number comes from a join on the route id, and the (number, direction,
    stop) triples are de-duplicated map-side before the count, so a hub stop
    on every line costs one row per task and line."""
    visits = net.visit_pairs().where(F.col("fk_id_ponto").isNotNull())
    trips = net.trip_rows().select("id_viagem", "fk_id_linha", "sentido").distinct()
    lines = net.linha.select("id_linha", "numero_linha").distinct()
    served = visits.join(trips, visits["fk_id_viagem"] == trips["id_viagem"]) \
        .join(lines, F.col("fk_id_linha") == lines["id_linha"]) \
        .select("numero_linha", "sentido", "fk_id_ponto").distinct()
    return served.groupBy("numero_linha", "sentido").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_pontos")) \
        .orderBy(F.col("numero_linha").asc_nulls_first(), F.col("sentido").asc_nulls_first())


def busiest_stops(net: Network, top: int = 20) -> DataFrame:
    """The ``top`` stops served by the most distinct line ids, with their names.

    A top-k report: distinct (stop, line) pairs are counted per stop, then
    Spark keeps the k largest per partition before one final merge.  Ties are
    broken by stop id so the cut is deterministic."""
    visits = net.visit_pairs().where(F.col("fk_id_ponto").isNotNull())
    trips = net.trip_rows().select("id_viagem", "fk_id_linha").where(
        F.col("fk_id_linha").isNotNull()).distinct()
    served = visits.join(trips, visits["fk_id_viagem"] == trips["id_viagem"]) \
        .select("fk_id_ponto", "fk_id_linha").distinct()
    counts = served.groupBy("fk_id_ponto").agg(F.count(F.lit(1)).cast("bigint").alias("total_linhas"))
    ranked = counts.orderBy(F.col("total_linhas").desc(), F.col("fk_id_ponto")).limit(int(top))
    names = net.pontos_de_onibus.groupBy("id_ponto").agg(F.min("nome_ponto").alias("nome_ponto"))
    return ranked.join(names, ranked["fk_id_ponto"] == names["id_ponto"], "left").select(
        F.col("fk_id_ponto").alias("id_ponto"), "nome_ponto", "total_linhas") \
        .orderBy(F.col("total_linhas").desc(), F.col("id_ponto"))


def lines_per_operator_and_type(net: Network) -> DataFrame:
    """Line rows per operator name and line type label (the dashboard's type
    labels), largest first.  Lines are counted per (operator id, type) before
    the operator join."""
    per_id = net.linha.groupBy("fk_id_consorcio", "tipo").agg(F.count(F.lit(1)).alias("n"))
    joined = net.consorcio.join(per_id, net.consorcio["id_consorcio"] == per_id["fk_id_consorcio"])
    return (joined.groupBy("nome_consorcio", line_type_label("tipo").alias("tipo_formatado"))
            .agg(F.sum("n").cast("bigint").alias("total_linhas"))
            .orderBy(F.col("total_linhas").desc(), F.col("nome_consorcio"), F.col("tipo_formatado")))


def service_span_per_line(feed: Feed) -> DataFrame:
    """Earliest window start and latest window end of each line and calendar,
    on the service clock (``H:MM:SS``, hours past 24 kept, unlike the wrapped
    clock text of viagem), with the number of windows.

    Needs the raw service windows, so it reads the feed.  Repeated trips rows
    are reduced to distinct (trip, line, calendar) first so copies do not
    multiply windows; malformed times are left out of the span."""
    trips = trip_columns(feed.table("trips")).select("id_viagem", "fk_id_linha", "fk_id_escala").distinct()
    windows = feed.table("frequencies").select(
        F.col("trip_id").alias("_trip"),
        service_seconds("start_time").alias("_start"), service_seconds("end_time").alias("_end"))
    joined = windows.join(trips, windows["_trip"] == trips["id_viagem"])
    span = joined.groupBy("fk_id_linha", "fk_id_escala").agg(
        F.min("_start").alias("_first"), F.max("_end").alias("_last"),
        F.count(F.lit(1)).cast("bigint").alias("janelas"))
    return span.select("fk_id_linha", "fk_id_escala",
                       service_clock("_first").alias("primeira_saida"),
                       service_clock("_last").alias("ultimo_fim"), "janelas") \
        .orderBy(F.col("fk_id_linha").asc_nulls_first(), F.col("fk_id_escala").asc_nulls_first())
