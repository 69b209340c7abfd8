"""Command line: run one job over a landing folder.

    python -m deltafeed <job> <tables_dir> [--out PATH] [--show N]

With ``--out`` the result is written as Parquet (replacing PATH); otherwise
its first rows are printed. ``python -m deltafeed --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from deltafeed.jobs import JOBS
from deltafeed.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="deltafeed", description="Run one deltafeed job over a landing folder.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder with one <table>.parquet per source table")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error(f"choose a job ({', '.join(sorted(JOBS))}) and a tables folder")
    spark = build_session(f"deltafeed-{args.job}")
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
