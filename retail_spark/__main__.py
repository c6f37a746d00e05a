"""Command line: ``python -m retail_spark JOB --tables DIR --out DIR``.

JOB is a report name (written as a table) or one of the write jobs:
audit_store, bulk_load_store, allocate_order_items, process_stock_movements,
receive_inventory, ingest_inventory, add_products, apply_change_log,
delete_by_key, update_by_key, merge_duplicate_customers, build_sales_mart,
refresh_sales_mart,
update_dates:<target>, ingest:<target>.
"""

from __future__ import annotations

import argparse

from . import DEFAULT_AS_OF, jobs
from .session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="retail_spark")
    parser.add_argument("job")
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="folder for the written versions")
    parser.add_argument("--as-of", default=DEFAULT_AS_OF)
    parser.add_argument("--master", default=None)
    parser.add_argument("--all-columns", action="store_true",
                        help="apply_change_log: also apply the non-date columns of updates "
                             "to tables with a date write rule")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    job = args.job
    if job in jobs.REPORTS:
        print(jobs.write_report(spark, job, args.tables, args.out))
    elif job.startswith("update_dates:"):
        print(jobs.apply_date_updates(spark, args.tables, args.out, job.split(":", 1)[1],
                                      args.as_of))
    elif job.startswith("ingest:"):
        jobs.ingest(spark, args.tables, args.out, job.split(":", 1)[1], args.as_of)
    elif job == "apply_change_log":
        jobs.apply_change_log(spark, args.tables, args.out, args.as_of,
                              all_columns=args.all_columns)
    elif job in ("audit_store", "bulk_load_store", "process_stock_movements",
                 "receive_inventory", "ingest_inventory", "refresh_sales_mart"):
        getattr(jobs, job)(spark, args.tables, args.out, args.as_of)
    elif job in ("allocate_order_items", "add_products", "delete_by_key", "update_by_key",
                 "merge_duplicate_customers", "build_sales_mart"):
        getattr(jobs, job)(spark, args.tables, args.out)
    else:
        parser.error(f"unknown job {job}")


if __name__ == "__main__":
    main()
