"""Command line: run a task report, all tasks, ingest or the daily upsert.

    python -m visitflow session-report --tables /data/clicklog --task-id 1168
    python -m visitflow page-flow-report --tables /data/clicklog --task-id 1202
    python -m visitflow all-tasks --tables /data/clicklog --out /data/results/all_tasks
    python -m visitflow ingest --tables /data/clicklog --out /data/clicklog_typed --day 2025-03-03
    python -m visitflow upsert --tables /data/clicklog --out /data/session_summary

With spark-submit, pass the package as a zip with --py-files and this module as the main file. The
session comes from `SparkSession.builder.getOrCreate()`, so master, memory and the checkpoint folder are
whatever the submitting command configures.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="visitflow", description="Click-log analysis jobs on Spark.")
    parser.add_argument("command", choices=["session-report", "page-flow-report", "all-tasks", "ingest", "upsert"])
    parser.add_argument("--tables", required=True, help="folder holding user_visit_action, user_info, task_info")
    parser.add_argument("--task-id", type=int, help="task to run (reports); default: oldest pending task")
    parser.add_argument("--warehouse", help="folder of the result tables (reports)")
    parser.add_argument("--out", help="output folder (all-tasks, ingest, upsert)")
    parser.add_argument("--day", help="load only the rows filed under this date (ingest)")
    parser.add_argument("--sample-size", type=int, default=100)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"visitflow-{args.command}").getOrCreate()
    from visitflow.plans import batch, ingest, reports

    if args.command == "session-report":
        reports.session_report(
            spark, args.tables, args.task_id, sample_size=args.sample_size, warehouse=args.warehouse
        ).show(truncate=False)
    elif args.command == "page-flow-report":
        reports.page_flow_report(spark, args.tables, args.task_id, warehouse=args.warehouse).show(truncate=False)
    elif args.command == "all-tasks":
        if not args.out:
            parser.error("all-tasks needs --out")
        batch.all_task_session_stats(spark, args.tables).write.mode("overwrite").parquet(f"{args.out}/session_stats")
        batch.all_task_conversion(spark, args.tables).write.mode("overwrite").parquet(f"{args.out}/conversion")
    elif args.command == "ingest":
        ingest.ingest_actions(spark, args.tables, out=args.out, day=args.day).show()
    elif args.command == "upsert":
        print(ingest.session_summary_upsert(spark, args.tables, table=args.out).count(), "sessions")


if __name__ == "__main__":
    main()
