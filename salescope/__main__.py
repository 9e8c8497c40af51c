"""Command line for the scheduled jobs.

    python -m salescope cycle    --source SALE_FILES --dev DEV --prod PROD
    python -m salescope backfill --source SALE_FILES --dev DEV --prod PROD
    python -m salescope stopped  --dev DEV --prod PROD
    python -m salescope repair   --prod PROD
    python -m salescope resync   --source SALE_FILES --prod PROD
    python -m salescope publish  --source SALE_FILES --dev DEV --prod PROD --data TABLES --out REPORTS
    python -m salescope refresh  --data TABLES --out REPORTS
    python -m salescope report   NAME --data TABLES --out PATH

``cycle`` stages the newest missing month and promotes it; ``backfill``
repeats cycles until nothing is new or a gate fails; ``stopped`` lists what
stopped jobs wrote and never published; ``repair`` moves rows that fail the
gate into quarantine; ``resync`` replaces months that differ from the source;
``publish`` runs a cycle and rebuilds every report dataset from PROD;
``refresh`` rebuilds them from raw tables; ``report`` writes a single one as
Parquet.
"""

from __future__ import annotations

import argparse
import json
import sys

from salescope.session import build_session


def main(argv: list[str] | None = None) -> int:
    from salescope.operators.reports import REPORT_DATASETS

    parser = argparse.ArgumentParser(prog="salescope")
    sub = parser.add_subparsers(dest="command", required=True)
    jobs = {
        "cycle": ("stage the newest missing month into DEV and promote it to PROD", "source dev prod"),
        "backfill": ("repeat load cycles, newest month first, until nothing is new or a gate fails", "source dev prod"),
        "stopped": ("list what stopped jobs wrote and never published", "dev prod"),
        "repair": ("move PROD's rows that fail the gate into quarantine", "prod"),
        "resync": ("replace PROD's months that differ from the source", "source prod"),
        "publish": ("run a load cycle and rebuild every report dataset from PROD", "source dev prod data out"),
        "refresh": ("rebuild every report dataset from raw tables and publish them as one set", "data out"),
    }
    for name, (text, options) in jobs.items():
        p = sub.add_parser(name, help=text)
        for option in options.split():
            p.add_argument(f"--{option}", required=True)
    p = sub.add_parser("report", help="write one report dataset as Parquet")
    p.add_argument("name", choices=sorted(REPORT_DATASETS))
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    from salescope.plans import loading, refresh, repair
    from salescope.sources import store

    def show(rows) -> None:
        for row in rows.collect():
            print(json.dumps(row.asDict(), default=str))

    if args.command == "cycle":
        staged, promoted = loading.run_cycle(spark, spark.read.parquet(args.source), args.dev, args.prod)
        print(json.dumps({"stage": staged.__dict__, "promote": promoted.__dict__}))
    elif args.command == "backfill":
        show(loading.backfill(spark, spark.read.parquet(args.source), args.dev, args.prod))
    elif args.command == "stopped":
        print(json.dumps({tier: store.stopped_writes(spark, tier) for tier in (args.dev, args.prod)}))
    elif args.command == "repair":
        print(json.dumps({"moved": repair.repair_history(spark, args.prod)}))
    elif args.command == "resync":
        show(repair.resync_months(spark, spark.read.parquet(args.source), args.prod))
    elif args.command == "publish":
        show(refresh.load_and_publish(spark, spark.read.parquet(args.source), args.dev, args.prod, args.data, args.out))
    elif args.command == "refresh":
        show(refresh.refresh_report_datasets(spark, args.data, args.out))
    elif args.command == "report":
        REPORT_DATASETS[args.name](spark, args.data).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
