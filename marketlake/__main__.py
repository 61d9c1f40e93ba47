"""Command line: refresh the lake and models, append a batch, or write a report.

    python -m marketlake full-refresh --input IN --lake LAKE --namespace prod
    python -m marketlake append --input IN --batch 2021-06 --lake LAKE --namespace prod
    python -m marketlake ingest --input IN --lake LAKE [--prefix sales] [--batch B]
    python -m marketlake transform --lake LAKE
    python -m marketlake load-warehouse --lake LAKE --namespace prod
    python -m marketlake build-models --lake LAKE --namespace prod
    python -m marketlake report country_facts --tables RAW --out OUT

On a cluster, ship the package with `spark-submit --py-files marketlake.zip` and submit this
file with the same arguments. The session takes its settings from spark-submit; outputs are
replaced on every run.
"""

from __future__ import annotations

import argparse
import importlib

from marketlake.jobs.build_models import build_sales_models
from marketlake.jobs.refresh import LAKE_CATEGORY, Layout, append_and_refresh, full_refresh
from marketlake.jobs.transform import output_paths, transform_sales
from marketlake.jobs.warehouse import load_warehouse_tables
from marketlake.session import build_session
from marketlake.sources.landing import ingest_sales_files

# Modules holding `run_<report>(spark, tables_dir)` functions, searched in this order.
REPORT_MODULES = [
    "marketlake.plans.layers",
    "marketlake.jobs.runs",
    "marketlake.plans.reports",
    "marketlake.plans.feeds",
    "marketlake.plans.quality",
    "marketlake.plans.rates",
    "marketlake.plans.approx",
    "marketlake.plans.segments",
    "marketlake.plans.prediction",
    "marketlake.plans.arrivals",
    "marketlake.plans.audit",
    "marketlake.plans.charts",
    "marketlake.plans.forecast",
]


def find_report(name: str):
    """The `run_<name>` function of the first report module that has one."""
    for module in REPORT_MODULES:
        run = getattr(importlib.import_module(module), f"run_{name}", None)
        if run is not None:
            return run
    raise SystemExit(f"no report named {name!r}")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="marketlake")
    sub = p.add_subparsers(dest="command", required=True)
    full = sub.add_parser("full-refresh", help="land a raw folder and rebuild every table")
    full.add_argument("--input", required=True)
    full.add_argument("--lake", required=True)
    full.add_argument("--namespace", default="dev")
    add = sub.add_parser("append", help="land one batch and rebuild the derived tables")
    add.add_argument("--input", required=True)
    add.add_argument("--batch", required=True)
    add.add_argument("--lake", required=True)
    add.add_argument("--namespace", default="dev")
    ingest = sub.add_parser("ingest", help="land raw files as the lake category")
    ingest.add_argument("--input", required=True)
    ingest.add_argument("--lake", required=True)
    ingest.add_argument("--prefix", default="")
    ingest.add_argument("--batch")
    transform = sub.add_parser("transform", help="write sales, lookup and CSV exports from the lake")
    transform.add_argument("--lake", required=True)
    for name, text in (("load-warehouse", "register tables and write the partitioned copies"),
                       ("build-models", "build the nine models")):
        step = sub.add_parser(name, help=text)
        step.add_argument("--lake", required=True)
        step.add_argument("--namespace", default="dev")
    report = sub.add_parser("report", help="compute a report from a folder of raw tables")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session()
    if args.command == "full-refresh":
        full_refresh(spark, args.input, args.lake, args.namespace).show(truncate=False)
    elif args.command == "append":
        append_and_refresh(spark, args.input, args.batch, args.lake, args.namespace).show(truncate=False)
    elif args.command == "ingest":
        _, counts = ingest_sales_files(spark, args.input, args.lake, LAKE_CATEGORY, args.batch, name_prefix=args.prefix)
        counts.show(truncate=False)
    elif args.command == "transform":
        layout = Layout(args.lake)
        transform_sales(spark, layout.lake_root, layout.out_root, LAKE_CATEGORY)
    elif args.command == "load-warehouse":
        layout = Layout(args.lake)
        load_warehouse_tables(spark, output_paths(layout.out_root), args.namespace, layout.warehouse_root).show()
    elif args.command == "build-models":
        build_sales_models(spark, args.namespace, Layout(args.lake).warehouse_root).show()
    else:
        find_report(args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
