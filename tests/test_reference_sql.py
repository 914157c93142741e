"""Every job with a reference SQL statement returns the same rows as DuckDB."""

import os

import duckdb
import pytest

from transitlake import jobs
from transitlake.plans import reference_sql as ref
from transitlake.schema import RAW_TABLES

from conftest import feed_dir
from rows import as_multiset

CASES = [
    (jobs.build_agencies, ref.BUILD_AGENCIES),
    (jobs.build_calendars, ref.BUILD_CALENDARS),
    (jobs.build_fares, ref.BUILD_FARES),
    (jobs.build_agency_fares, ref.BUILD_AGENCY_FARES),
    (jobs.build_stops, ref.BUILD_STOPS),
    (jobs.build_lines, ref.BUILD_LINES),
    (jobs.build_trips, ref.BUILD_TRIPS),
    (jobs.lines_per_agency, ref.LINES_PER_AGENCY),
    (jobs.line_numbers_per_agency, ref.LINE_NUMBERS_PER_AGENCY),
    (jobs.trips_per_agency, ref.TRIPS_PER_AGENCY),
    (jobs.lines_per_price, ref.LINES_PER_PRICE),
    (jobs.average_fare, ref.AVERAGE_FARE),
    (jobs.fares_by_line_type, ref.FARES_BY_LINE_TYPE),
    (jobs.fare_of_line, ref.FARE_OF_LINE),
    (jobs.lines_at_price, ref.LINES_AT_PRICE),
    (jobs.lines_without_fare, ref.LINES_WITHOUT_FARE),
    (jobs.line_status, ref.LINE_STATUS),
    (jobs.inactive_line_count, ref.INACTIVE_LINE_COUNT),
    (jobs.stop_status, ref.STOP_STATUS),
    (jobs.unserved_stops, ref.UNSERVED_STOPS),
    (jobs.weekend_lines, ref.WEEKEND_LINES),
    (jobs.lines_without_weekend, ref.LINES_WITHOUT_WEEKEND),
    (jobs.lines_with_unscheduled_trips, ref.LINES_WITH_UNSCHEDULED_TRIPS),
    (jobs.destinations, ref.DESTINATIONS),
    (jobs.lines_at_stop, ref.LINES_AT_STOP),
    (jobs.timetable, ref.TIMETABLE),
    (jobs.first_trips, ref.FIRST_TRIPS),
    (jobs.experimental_lines, ref.EXPERIMENTAL_LINES),
    (jobs.partial_service_lines, ref.PARTIAL_SERVICE_LINES),
    (jobs.variant_service_lines, ref.VARIANT_SERVICE_LINES),
    (jobs.lines_by_number_prefix, ref.LINES_BY_NUMBER_PREFIX),
    (jobs.find_stops_by_name, ref.FIND_STOPS_BY_NAME),
    (jobs.agency_line_shares, ref.AGENCY_LINE_SHARES),
    (jobs.line_status_shares, ref.LINE_STATUS_SHARES),
    (jobs.stop_status_shares, ref.STOP_STATUS_SHARES),
    (jobs.fare_price_labels, ref.FARE_PRICE_LABELS),
    (jobs.average_fare_label, ref.AVERAGE_FARE_LABEL),
    (jobs.fares_by_line_type_labels, ref.FARES_BY_LINE_TYPE_LABELS),
    (jobs.audit_primary_keys, ref.AUDIT_PRIMARY_KEYS),
    (jobs.audit_unique_agency_names, ref.AUDIT_UNIQUE_AGENCY_NAMES),
    (jobs.audit_foreign_keys, ref.AUDIT_FOREIGN_KEYS),
    (jobs.audit_types, ref.AUDIT_TYPES),
    (jobs.stops_per_line, ref.STOPS_PER_LINE),
    (jobs.busiest_stops, ref.BUSIEST_STOPS),
    (jobs.lines_per_operator_and_type, ref.LINES_PER_OPERATOR_AND_TYPE),
    (jobs.service_span_per_line, ref.SERVICE_SPAN_PER_LINE),
    (jobs.stop_calls_by_hour, ref.STOP_CALLS_BY_HOUR),
    (jobs.fleet_requirement, ref.FLEET_REQUIREMENT),
    (jobs.line_running_times, ref.LINE_RUNNING_TIMES),
    (jobs.complete_stop_times, ref.COMPLETE_STOP_TIMES),
    (jobs.scheduled_kilometres, ref.SCHEDULED_KILOMETRES),
    (jobs.lines_covered_by_others, ref.LINES_COVERED_BY_OTHERS),
    (jobs.split_feed_by_agency, ref.SPLIT_FEED_BY_AGENCY),
    (jobs.load_feed_snapshot, ref.LOAD_FEED_SNAPSHOT),
    (jobs.dashboard_snapshot, ref.DASHBOARD_SNAPSHOT),
    (jobs.validate_feed, ref.VALIDATE_FEED),
    (jobs.adhoc_sql_over_snapshot, ref.ADHOC_REGULAR_LINES_PER_OPERATOR),
]

SCALES = ["sf0.01", "odd"]


def duck(scale):
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(feed_dir(scale), f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=SCALES)
def scaled(request):
    return request.param, duck(request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scaled, job, sql):
    scale, con = scaled
    df = job(spark, feed_dir(scale))
    expected = con.execute(sql)
    expected_cols = [d[0] for d in expected.description]
    expected_rows = expected.fetchall()
    assert df.columns == expected_cols
    assert as_multiset(df.collect()) == as_multiset(expected_rows)
