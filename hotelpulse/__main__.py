"""Command line: replay an archive into landing, run the standing queries, or a batch job.

    python -m hotelpulse replay --archive PATH --landing PATH [--delay 30] [--start D] [--end D]
    python -m hotelpulse batch --tables DIR --job NAME --out PATH
    python -m hotelpulse stream --landing PATH --work PATH [--trigger "30 seconds"] [--exact] [--max-files 1000]

``batch`` runs one job of :mod:`hotelpulse.plans.batch` over a folder of
``<table>.parquet`` datasets and writes its result as Parquet to ``--out``.
``stream`` starts the daily hotel counts, the daily temperatures and the top
cities over one landing directory, each with its own checkpoint and snapshots
below ``--work``, and waits for new files until it is stopped. Paths may be any
Hadoop URI; credentials come from the deployment's Hadoop configuration.
"""

from __future__ import annotations

import argparse

from hotelpulse.plans import batch as batch_jobs
from hotelpulse.plans.flows import start_standing_queries
from hotelpulse.session import build_session, new_work_dir
from hotelpulse.sources.landing import replay


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hotelpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    rp = sub.add_parser("replay", help="copy the archive into landing, one partition day per cycle")
    rp.add_argument("--archive", required=True)
    rp.add_argument("--landing", required=True)
    rp.add_argument("--delay", type=float, default=30.0, help="pause between cycles, seconds")
    rp.add_argument("--start", help="first partition day, yyyy-MM-dd")
    rp.add_argument("--end", help="last partition day, yyyy-MM-dd")
    bt = sub.add_parser("batch", help="run one batch job over a folder of tables")
    bt.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    bt.add_argument("--job", required=True, help="job name, e.g. daily_temperatures")
    bt.add_argument("--out", required=True, help="where to write the result as Parquet")
    st = sub.add_parser("stream", help="run the standing queries over a landing directory")
    st.add_argument("--landing", required=True)
    st.add_argument("--work", required=True, help="folder for checkpoints and snapshots")
    st.add_argument("--trigger", default="30 seconds")
    st.add_argument("--exact", action="store_true", help="exact distinct hotel counts")
    st.add_argument("--k", type=int, default=10)
    st.add_argument("--max-files", type=int, default=1000, help="files per micro-batch at most")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "batch":
        job = getattr(batch_jobs, args.job, None)
        if job is None or not callable(job) or args.job.startswith("_"):
            parser.error(f"unknown batch job {args.job!r}")
        job(spark, args.tables).write.mode("errorifexists").parquet(args.out)
        return
    if args.command == "replay":
        for cycle, day in replay(spark, args.archive, args.landing, args.delay, args.start, args.end, staging=new_work_dir(spark, "archive")):
            print(f"cycle {cycle}: {'-'.join(day)}", flush=True)
        return
    queries = start_standing_queries(spark, args.landing, args.work, args.trigger, k=args.k, exact=args.exact,
                                     max_files_per_trigger=args.max_files)
    for query in queries.values():
        query.awaitTermination()


if __name__ == "__main__":
    main()
