"""Publishing reports: JSON exports, the dashboard refresh and feed validation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.plans import audits, dashboard, lookups, reports
from transitlake.plans.network import Network
from transitlake.sources.feed import Feed
from transitlake.sources.records import export_records, read_records, write_counted

# The reports a dashboard load asks for, in the order it asks.  Three of them
# carry their chart shares.
DASHBOARD_REPORTS = {
    "lines_per_agency": dashboard.agency_line_shares,
    "lines_per_price": reports.lines_per_price,
    "line_status": dashboard.line_status_shares,
    "lines_without_weekend": reports.lines_without_weekend,
    "stop_status": dashboard.stop_status_shares,
    "trips_per_agency": reports.trips_per_agency,
    "average_fare": reports.average_fare,
    "fares_by_line_type": reports.fares_by_line_type,
    "experimental_lines": lookups.experimental_lines,
    "partial_service_lines": lookups.partial_service_lines,
    "variant_service_lines": lookups.variant_service_lines,
}


def export_query_records(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a result as JSON records with null fields kept; return the
    records read back with the result's schema."""
    export_records(df, path)
    return read_records(spark, path, df.schema)


def dashboard_snapshot(spark: SparkSession, net: Network, out_dir: str,
                       parallelism: int = 4) -> DataFrame:
    """Refresh every parameterless dashboard report and store each as JSON
    records under ``out_dir/<report>``.

    The reports are independent jobs, submitted together from a few threads
    so Spark schedules them side by side, as a dashboard load starts them all
    at once.  Returns one row per report: its name and row count."""
    def publish(name):
        path = f"{out_dir.rstrip('/')}/{name}"
        return name, export_records(DASHBOARD_REPORTS[name](net), path)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = dict(pool.map(publish, DASHBOARD_REPORTS))
    return spark.createDataFrame([(n, counts[n]) for n in DASHBOARD_REPORTS],
                                 "report string, row_count bigint")


def validate_feed(spark: SparkSession, net: Network, feed: Feed, out_dir: str) -> DataFrame:
    """Run the four audits on one snapshot without changing it.

    ``net`` is best a stored snapshot, as the audits read each table several
    times, and ``feed`` is what it was loaded from.  Each audit's rows are
    written as a report table (``out_dir/reports/<audit>``), and the raw rows
    behind the findings go to a quarantine table (``out_dir/quarantine``,
    partitioned by audit), each as JSON text with its raw table's name.
    Returns one row per audit with its number of findings."""
    out = out_dir.rstrip("/")
    results = {
        "audit_primary_keys": audits.audit_primary_keys(net),
        "audit_unique_agency_names": audits.audit_unique_agency_names(net),
        "audit_foreign_keys": audits.audit_foreign_keys(net),
        "audit_types": audits.audit_types(feed),
    }
    def write_report(name):
        return name, write_counted(results[name], f"{out}/reports/{name}")

    with ThreadPoolExecutor(max_workers=len(results)) as pool:
        counts = dict(pool.map(write_report, results))
    written = {name: spark.read.schema(df.schema).parquet(f"{out}/reports/{name}")
               for name, df in results.items()}
    (audits.quarantine_rows(feed, written["audit_primary_keys"],
                            written["audit_unique_agency_names"], written["audit_foreign_keys"])
     .write.mode("errorifexists").partitionBy("audit").parquet(f"{out}/quarantine"))
    return spark.createDataFrame([(n, counts[n]) for n in audits.AUDITS],
                                 "audit string, findings bigint")


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined rows written by :func:`validate_feed`."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/quarantine").select(
        "audit", "table_name", F.col("row"))
