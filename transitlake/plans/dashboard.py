"""Dashboard reports: shares for the pie charts and display labels.

These add the dashboard's arithmetic to the reports as table columns: percent
shares rounded half up to one decimal, count labels, and prices written as
Brazilian reais (``R$ 4,70``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.labels import count_share_label, percent_text
from transitlake.functions.money import brl_label
from transitlake.operators.shares import with_percent_of_total
from transitlake.plans import reports
from transitlake.plans.network import Network


def headline_numbers(net: Network) -> DataFrame:
    """Six reports as one table: report, item (an operator, status or price) and amount."""
    price = F.col("valor").cast("decimal(10,2)").cast("string")
    answers = [
        ("lines_per_agency", reports.lines_per_agency(net), F.col("nome_consorcio"), "total_linhas"),
        ("trips_per_agency", reports.trips_per_agency(net), F.col("nome_consorcio"), "total_viagens"),
        ("lines_per_price", reports.lines_per_price(net), price, "total_linhas"),
        ("line_status", reports.line_status(net), F.col("status_linha"), "quantidade"),
        ("stop_status", reports.stop_status(net), F.col("status_ponto"), "quantidade"),
        ("average_fare", reports.average_fare(net), F.lit(None).cast("string"), "media_valor"),
    ]
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("report"), item.alias("item"), F.col(amount).cast("double").alias("amount"))
        for name, rows, item, amount in answers])


def agency_line_shares(net: Network) -> DataFrame:
    """Each operator's share of line rows, with a ``66.7%`` label."""
    rows = with_percent_of_total(reports.lines_per_agency(net), "total_linhas")
    return rows.withColumn("share_label", percent_text("percentual")).orderBy(
        F.col("total_linhas").desc(), F.col("nome_consorcio"))


def line_status_shares(net: Network) -> DataFrame:
    """Active and inactive line counts with share and chart label."""
    rows = with_percent_of_total(reports.line_status(net), "quantidade")
    return rows.withColumn("label", count_share_label("quantidade", "percentual"))


def stop_status_shares(net: Network) -> DataFrame:
    """Visited and unvisited stop counts with share and a grouped-count label."""
    rows = with_percent_of_total(reports.stop_status(net), "quantidade")
    return rows.withColumn("label", count_share_label("quantidade", "percentual", grouped=True))


def fare_price_labels(net: Network) -> DataFrame:
    """Line counts per price, with the price as an ``R$`` label."""
    rows = reports.lines_per_price(net)
    return rows.withColumn("valor_label", brl_label(F.col("valor").cast("decimal(10,2)")))


def average_fare_label(net: Network) -> DataFrame:
    """The mean fare and its headline label, such as ``R$ 8,35``."""
    mean = reports.average_fare_decimal(net)
    return mean.select(F.round(F.col("media"), 6).cast("double").alias("media_valor"),
                       brl_label(F.col("media")).alias("media_label"))


def fares_by_line_type_labels(net: Network) -> DataFrame:
    """The fare-by-type table as displayed: type label and price label."""
    rows = reports.fares_by_line_type(net)
    return rows.withColumn("valor_label", brl_label(F.col("valor").cast("decimal(10,2)"))) \
        .orderBy(F.col("valor").asc_nulls_first(), F.col("tipo_formatado"))
