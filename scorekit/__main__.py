"""Command line: run scorekit jobs on a folder of raw tables.

    python -m scorekit run RAW OUT            # every layer, checks, CSV export
    python -m scorekit refresh-summary RAW OUT
    python -m scorekit refresh-gold RAW OUT   # replay landings incrementally
    python -m scorekit report NAME RAW [--out PATH] [--rows N]

``RAW`` holds the raw datasets as ``<name>.parquet``; ``OUT`` receives the
tables a job writes.  ``report`` prints (or writes as Parquet) any job of
``scorekit.plans.reports``, e.g. ``top_sellers_by_month``.
"""

from __future__ import annotations

import argparse
import logging
import sys

from scorekit.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="scorekit", description=__doc__.split("\n\n")[0])
    parser.add_argument("--master", default="local[*]", help="Spark master (default local[*])")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("run", "refresh-summary", "refresh-gold"):
        p = sub.add_parser(name)
        p.add_argument("raw")
        p.add_argument("out")
    rep = sub.add_parser("report")
    rep.add_argument("name")
    rep.add_argument("raw")
    rep.add_argument("--out", help="write the report as Parquet here instead of printing")
    rep.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(args.master, f"scorekit {args.command}")
    if args.command == "run":
        from scorekit.plans.layers import raw_to_gold_run
        raw_to_gold_run(spark, args.raw, args.out)
    elif args.command == "refresh-summary":
        from scorekit.plans.serving import summary_refresh
        summary_refresh(spark, args.raw, args.out)
    elif args.command == "refresh-gold":
        from scorekit.plans.incremental import gold_incremental_refresh
        gold_incremental_refresh(spark, args.raw, args.out)
    else:
        from scorekit.plans import reports
        job = getattr(reports, args.name, None)
        if job is None or args.name.startswith("_"):
            parser.error(f"unknown report: {args.name}")
        df = job(spark, args.raw)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
