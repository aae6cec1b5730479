"""Command line: refresh the stored tables, print the audits, or show one job's result.

    python -m tidewater refresh INPUT_FOLDER OUTPUT_FOLDER
    python -m tidewater audit OUTPUT_FOLDER
    python -m tidewater stream INPUT_FOLDER STREAM_FOLDER [--keep-running]
    python -m tidewater show JOB INPUT_FOLDER [--rows N]

``JOB`` is the name of a job function in :mod:`tidewater.plans.jobs`,
:mod:`tidewater.plans.counters` or :mod:`tidewater.streaming.jobs`.
"""

from __future__ import annotations

import argparse
import signal
from threading import Event

from tidewater.plans import audit, counters, jobs, refresh
from tidewater.session import build_session
from tidewater.streaming import jobs as stream_jobs

AUDITS = [
    audit.audit_tables,
    audit.audit_duplicate_keys,
    audit.audit_null_keys,
    audit.audit_negative_latency,
    audit.audit_reconciliation,
    audit.audit_invariants,
]


def find_job(name: str):
    for module in (jobs, counters, stream_jobs):
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewater", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master; the environment's default when omitted")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="build the nine stored tables below OUTPUT_FOLDER")
    r.add_argument("input")
    r.add_argument("output")
    a = sub.add_parser("audit", help="audit the stored tables below OUTPUT_FOLDER as they are")
    a.add_argument("output")
    t = sub.add_parser("stream", help="read new records into the tables and counters kept below STREAM_FOLDER")
    t.add_argument("input")
    t.add_argument("root")
    t.add_argument("--keep-running", action="store_true", help="go on with records as they arrive, until interrupted")
    s = sub.add_parser("show", help="run one job and print its first rows")
    s.add_argument("job")
    s.add_argument("input")
    s.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "refresh":
        for name, df in refresh.refresh_tables(spark, args.input, args.output).items():
            print(f"{name}: {df.count()} rows")
    elif args.command == "audit":
        tables = refresh.read_tables(spark, args.output)
        for fn in AUDITS:
            print(fn.__name__)
            fn(tables).show(truncate=False)
    elif args.command == "stream":
        if args.keep_running:
            stop = Event()
            for number in (signal.SIGINT, signal.SIGTERM):
                signal.signal(number, lambda *_: stop.set())
            stream_jobs.live_application(spark, args.input, args.root).keep_running(stop)
        else:
            stream_jobs.live_counters(spark, args.input, args.root).groupBy("counter").sum("customer_count").show()
    else:
        find_job(args.job)(spark, args.input).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
