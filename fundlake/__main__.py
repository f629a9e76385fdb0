"""Command line: run one job, or the whole batch, over a landing folder.

    python -m fundlake run <job> <base_dir> [--output DIR] [--show N]
    python -m fundlake batch <base_dir> <out_root> [--warehouse JDBC_URL] [--funds N]
    python -m fundlake list
"""

from __future__ import annotations

import argparse
import inspect

from fundlake import jobs
from fundlake.plans.batch import RunConfig, medallion_run
from fundlake.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and not n.startswith("_") and inspect.isfunction(f)
                  and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fundlake")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job and show or write its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("base_dir")
    run.add_argument("--output", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20)
    batch = sub.add_parser("batch", help="raw tables to silver, gold, marts and warehouse")
    batch.add_argument("base_dir")
    batch.add_argument("out_root")
    batch.add_argument("--warehouse", default=None)
    batch.add_argument("--funds", type=int, default=80)
    batch.add_argument("--skip-public", action="store_true")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = build_session(args.master)
    if args.command == "run":
        df = getattr(jobs, args.job)(spark, args.base_dir)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
    else:
        config = RunConfig(max_public_funds=args.funds, skip_public=args.skip_public)
        medallion_run(spark, args.base_dir, args.out_root, args.warehouse, config).show(50, False)


if __name__ == "__main__":
    main()
