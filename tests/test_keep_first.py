"""Keeping the first visit in file order, on made-up stop times spread over
several files and partitions, against pandas walking the same rows in order."""

import contextlib
import csv
import io
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from transitlake.plans.network import build_stop_visits
from transitlake.sources.feed import Feed

from rows import as_multiset

SCHEMA = pa.schema([("trip_id", pa.string()), ("stop_id", pa.string()),
                    ("stop_sequence", pa.int32())])

# Made-up stop-time rows: few trips and stops so pairs repeat, nulls included.
ROW = st.tuples(st.sampled_from(["T1", "T2", "T3", None]),
                st.sampled_from(["S1", "S2", "C0001", None]),
                st.integers(min_value=0, max_value=40))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(ROW, min_size=0, max_size=25), min_size=1, max_size=4))
def test_first_visit_matches_file_walk(spark, tmp_path_factory, files):
    feed = tmp_path_factory.mktemp("feed")
    folder = os.path.join(feed, "stop_times.parquet")
    os.makedirs(folder)
    for i, rows in enumerate(files):
        table = pa.table({"trip_id": [r[0] for r in rows], "stop_id": [r[1] for r in rows],
                          "stop_sequence": [r[2] for r in rows]}, schema=SCHEMA)
        pq.write_table(table, os.path.join(folder, f"part-{i:05d}.parquet"))
    stop_times = Feed(spark, str(feed)).table("stop_times", position=True).repartition(3)
    got = build_stop_visits(stop_times).collect()
    every = pd.concat([pd.DataFrame(r, columns=["trip_id", "stop_id", "stop_sequence"])
                       for r in files], ignore_index=True)
    expected = every.drop_duplicates(subset=["trip_id", "stop_id"], keep="first")
    expected = [(t, s, int(q)) for t, s, q in expected.itertuples(index=False)]
    assert as_multiset(got) == as_multiset(expected)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(ROW, min_size=0, max_size=25), min_size=1, max_size=3))
def test_first_visit_matches_file_walk_for_text_exports(spark, tmp_path_factory, files):
    feed = tmp_path_factory.mktemp("feed")
    folder = os.path.join(feed, "stop_times.txt")
    os.makedirs(folder)
    for i, rows in enumerate(files):
        with open(os.path.join(folder, f"part-{i:05d}.csv"), "w", newline="", encoding="utf-8") as fh:
            writer = csv.writer(fh)
            writer.writerow(["trip_id", "stop_id", "stop_sequence"])
            writer.writerows(["" if v is None else v for v in r] for r in rows)
    stop_times = Feed(spark, str(feed), fmt="csv").table("stop_times", position=True).repartition(2)
    got = build_stop_visits(stop_times).collect()
    every = pd.concat([pd.DataFrame(r, columns=["trip_id", "stop_id", "stop_sequence"])
                       for r in files], ignore_index=True)
    expected = every.drop_duplicates(subset=["trip_id", "stop_id"], keep="first")
    expected = [(t, s, int(q)) for t, s, q in expected.itertuples(index=False)]
    assert as_multiset(got) == as_multiset(expected)


def test_position_keeps_a_hash_aggregate_for_many_files(spark, tmp_path):
    for fmt, name in [("parquet", "stop_times.parquet"), ("csv", "stop_times.txt")]:
        folder = os.path.join(tmp_path, fmt, name)
        os.makedirs(folder)
        for i in range(3):
            if fmt == "parquet":
                pq.write_table(pa.table({"trip_id": ["T1"], "stop_id": ["S1"], "stop_sequence": [i]},
                                        schema=SCHEMA), os.path.join(folder, f"part-{i}.parquet"))
            else:
                with open(os.path.join(folder, f"part-{i}.csv"), "w", encoding="utf-8") as fh:
                    fh.write(f"trip_id,stop_id,stop_sequence\nT1,S1,{i}\n")
        visits = build_stop_visits(Feed(spark, os.path.join(tmp_path, fmt), fmt).table(
            "stop_times", position=True))
        buffer = io.StringIO()
        with contextlib.redirect_stdout(buffer):
            visits.explain()
        assert "SortAggregate" not in buffer.getvalue()
        assert [tuple(r) for r in visits.collect()] == [("T1", "S1", 0)]
