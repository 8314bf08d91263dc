"""Command line: load a warehouse, check it, and write every report.

    python -m retailstar load    --input RAW --warehouse WH
    python -m retailstar daily   --input RAW --warehouse WH
    python -m retailstar check   --warehouse WH
    python -m retailstar reports --warehouse WH --output OUT

Cluster settings (master, memory, ``spark.checkpoint.dir``) come from
``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``.  RAW holds ``customer_master.parquet``,
``product_master.parquet`` and ``transaction_lines.parquet``.  ``load`` is a
full load under one load id; ``daily`` loads every line under the day it
arrived, adding only unseen dimension members and replacing replayed days.
"""

from __future__ import annotations

import argparse
import sys

from .operators import quality
from .plans import loads
from .session import build_session
from .sources.tables import read_sources
from .sources.warehouse import open_warehouse


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="retailstar", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("load", "daily"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True)
        p.add_argument("--warehouse", required=True)
        if name == "load":
            p.add_argument("--load-id", default=loads.FULL_LOAD)
    p = sub.add_parser("check")
    p.add_argument("--warehouse", required=True)
    p = sub.add_parser("reports")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--output", required=True)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session()
    if args.command == "load":
        wh = loads.warehouse_load(spark, args.warehouse, read_sources(spark, args.input),
                                  load_id=args.load_id)
        quality.load_summary(wh).show(truncate=False)
    elif args.command == "daily":
        src = read_sources(spark, args.input)
        loads.load_lines(spark, args.warehouse, src["transaction_lines"],
                         src["customer_master"], src["product_master"]).show(truncate=False)
    elif args.command == "check":
        quality.check_constraints(open_warehouse(spark, args.warehouse)).show(100, truncate=False)
    else:
        loads.report_batch(spark, open_warehouse(spark, args.warehouse),
                           args.output).show(100, truncate=False)


if __name__ == "__main__":
    main()
