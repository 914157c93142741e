"""Run one job from the command line.

    python -m transitlake lines_per_agency /data/feed
    python -m transitlake itinerary /data/feed number=46 direction=1 --show 50
    python -m transitlake weekend_lines /data/export --input text
    python -m transitlake timetable /data/store number=46 --input store
    python -m transitlake lines_at_stop /data/feed "name=Terminal Central" --out /data/reports/at_stop

Parameters are ``name=value`` pairs passed to the job; integers are converted.
With ``--out`` the result is written as JSON records (null fields kept) to a new
folder, otherwise the first rows are shown.  ``--input`` says what the folder
holds: a feed as Parquet, a feed as exported text, or a store of snapshots.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from transitlake import jobs
from transitlake.plans.network import Network
from transitlake.plans.snapshot import stored_network
from transitlake.session import build_session
from transitlake.sources.records import export_records


def _job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "feed_dir"]
                  and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame))


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m transitlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("feed_dir")
    parser.add_argument("params", nargs="*", help="name=value parameters of the job")
    parser.add_argument("--out", help="folder to write the result to as JSON records")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--input", choices=["parquet", "text", "store"], default="parquet",
                        help="what feed_dir holds")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    accepted = inspect.signature(job).parameters
    if args.input == "store" and "Network" not in str(accepted["feed_dir"].annotation):
        parser.error(f"{args.job} starts from a raw feed, not from a store")

    params = {}
    for pair in args.params:
        key, sep, value = pair.partition("=")
        if not sep:
            parser.error(f"parameter {pair!r} is not name=value")
        params[key] = _value(value)

    spark = build_session()
    source = args.feed_dir
    if args.input == "store":
        source = stored_network(spark, source)
    elif args.input == "text" and "fmt" in accepted:
        params["fmt"] = "csv"
    elif args.input == "text":
        source = Network.from_feed(spark, source, "csv")
    result = job(spark, source, **params)
    if args.out:
        print(f"{export_records(result, args.out)} rows written to {args.out}")
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
