"""The command-line entry runs one job with name=value parameters."""

import json
import os

import pytest

from transitlake import jobs
from transitlake.__main__ import main
from transitlake.schema import RAW_TABLES

from conftest import feed_dir


def test_cli_writes_records(spark, scratch, capsys):
    out = os.path.join(scratch, "itinerary")
    main(["itinerary", feed_dir("sf0.01"), "number=46", "direction=1", "--out", out])
    assert "rows written" in capsys.readouterr().out
    written = []
    for name in sorted(os.listdir(out)):
        if name.endswith(".json"):
            with open(os.path.join(out, name), encoding="utf-8") as fh:
                written += [json.loads(line) for line in fh]
    expected = jobs.itinerary(spark, feed_dir("sf0.01"), "46", 1).collect()
    assert sorted((r["nome_ponto"], r["sequencia"]) for r in written) == sorted(tuple(r) for r in expected)


@pytest.mark.parametrize("job,params", [("weekend_lines", []), ("timetable", ["number=46"])])
def test_reports_read_text_feeds_and_stores(spark, scratch, job, params):
    source = feed_dir("sf0.01")
    text, store = os.path.join(scratch, "text"), os.path.join(scratch, "store")
    for name, (file, columns) in RAW_TABLES.items():
        (spark.read.parquet(f"{source}/{name}.parquet").select(*columns).coalesce(1).write
         .option("header", "true").option("escape", '"').option("emptyValue", '""').csv(f"{text}/{file}"))
    jobs.load_feed_snapshot(spark, source, store)
    results = []
    for kind, folder in [("parquet", source), ("text", text), ("store", store)]:
        out = os.path.join(scratch, f"out-{kind}")
        main([job, folder, *params, "--input", kind, "--out", out])
        results.append(sorted(r["value"] for r in spark.read.text(out).collect()))
    assert results[0] and results[0] == results[1] == results[2]


def test_cli_refuses_malformed_parameters(spark):
    with pytest.raises(SystemExit):
        main(["itinerary", feed_dir("sf0.01"), "number"])
