"""Run one named job from the command line.

    python -m ledgerline list
    python -m ledgerline run NAME DATA_DIR [--out PATH] [--show N] [--master local[8]]

``run`` writes the job's result as Parquet to ``--out`` when given, else
prints the first ``--show`` rows.
"""

from __future__ import annotations

import argparse

from ledgerline.jobs import JOBS
from ledgerline.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return
    spark = build_session(master=args.master)
    result = JOBS[args.name](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
