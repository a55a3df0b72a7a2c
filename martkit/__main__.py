"""Command line: run the nightly pipeline or any single job.

    python -m martkit nightly  --raw /data/shop/extracts --store hdfs:///warehouse/shop
    python -m martkit load     --raw ... --store ...
    python -m martkit load     --raw /data/shop/csv --csv --store ...
    python -m martkit refresh  --raw ... --store ...
    python -m martkit daily    --raw ... --store ... [--through 2025-06-30]
    python -m martkit job customer_spend --raw ... [--out hdfs:///exports/customer_spend]

Submit with spark-submit on a cluster; the session's spark.checkpoint.dir
must name a folder all executors share.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from martkit.plans import jobs
from martkit.plans.incremental import DailyLoad
from martkit.plans.pipeline import ShopPipeline
from martkit.session import build_session
from martkit.sources.csv import CsvTables
from martkit.sources.raw import RawTables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martkit", description=__doc__.split("\n")[0])
    parser.add_argument("command", choices=["nightly", "load", "refresh", "daily", "job"])
    parser.add_argument("name", nargs="?", help="job name, for the 'job' command")
    parser.add_argument("--raw", required=True, help="folder of raw extracts, one <table>.parquet each")
    parser.add_argument("--csv", action="store_true", help="the extracts are <table>.csv (load, refresh, nightly)")
    parser.add_argument("--store", help="warehouse folder (load, refresh, nightly, daily)")
    parser.add_argument("--out", help="write the job's result here as Parquet instead of showing it")
    parser.add_argument("--through", type=dt.date.fromisoformat, help="last daily batch to load")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today(),
                        help="the day that reports and dates left out of extracts refer to (default: today)")
    args = parser.parse_args(argv)

    if args.csv and args.command in ("job", "daily"):
        parser.error("--csv works with load, refresh and nightly")
    spark = build_session(app_name=f"martkit-{args.command}")
    raw = (CsvTables if args.csv else RawTables)(spark, args.raw, as_of=args.as_of)
    if args.command == "job":
        fn = getattr(jobs, args.name or "", None)
        if fn is None:
            parser.error(f"unknown job {args.name!r}")
        result = fn(spark, args.raw)
    else:
        if not args.store:
            parser.error("--store is required")
        pipeline = ShopPipeline(spark, args.store)
        if args.command == "load":
            result = pipeline.load(raw)
        elif args.command == "refresh":
            result = pipeline.refresh(raw)
        elif args.command == "daily":
            result = DailyLoad(spark, args.store).run(args.raw, args.through)
        else:
            result = pipeline.nightly(raw, args.as_of)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
