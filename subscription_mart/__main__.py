"""Run one job on a data folder: ``python -m subscription_mart JOB DATA_DIR [--out PATH] [--show N]``.

Without ``--out`` the first rows are printed; with it the result is
written as Parquet.  ``python -m subscription_mart --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from subscription_mart.plans import jobs
from subscription_mart.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main() -> None:
    parser = argparse.ArgumentParser(prog="subscription_mart")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; --list names the jobs")
    spark = build_session()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
