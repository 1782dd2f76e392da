"""Command line: run the publishing job or one query.

    python -m ledgerlens publish <data_dir> <out_dir>
    python -m ledgerlens query <name> <data_dir> [--rows N]
    python -m ledgerlens list
"""

from __future__ import annotations

import argparse
import inspect

from ledgerlens.plans import jobs, publish
from ledgerlens.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("publish", help="build, reconcile and publish every mart")
    p.add_argument("data_dir")
    p.add_argument("out_dir")
    q = sub.add_parser("query", help="run one query and show its rows")
    q.add_argument("name", choices=job_names())
    q.add_argument("data_dir")
    q.add_argument("--rows", type=int, default=20)
    sub.add_parser("list", help="list the query names")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = build_session("ledgerlens")
    if args.command == "publish":
        publish.run(spark, args.data_dir, args.out_dir).show(truncate=False)
    else:
        getattr(jobs, args.name)(spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
