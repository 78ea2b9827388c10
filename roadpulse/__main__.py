"""Command line: run the report jobs on a tables folder or a landed feed.

    python -m roadpulse text <folder of report files> <out_dir>
    python -m roadpulse reports <tables_dir> <out_dir>
    python -m roadpulse files <tables_dir> <out_dir>
    python -m roadpulse stream <landing_dir> <work_dir> [--drain] [--format csv]
"""

import argparse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadpulse")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    text = sub.add_parser("text", help="a folder of raw report files to three named CSV files")
    text.add_argument("text_dir")
    text.add_argument("out_dir")
    reports = sub.add_parser("reports", help="speed fines, average-speed fines and accidents as CSV")
    reports.add_argument("tables_dir")
    reports.add_argument("out_dir")
    files = sub.add_parser("files", help="one strict run per landed file of report_lines")
    files.add_argument("tables_dir")
    files.add_argument("out_dir")
    stream = sub.add_parser("stream", help="the three reports over a landed live feed, resumable")
    stream.add_argument("landing_dir")
    stream.add_argument("work_dir")
    stream.add_argument("--drain", action="store_true", help="the feed has ended: close every open window")
    stream.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="format of the three reports")
    args = parser.parse_args(argv)

    from roadpulse.session import build_session

    spark = build_session(args.master)
    if args.command == "text":
        from roadpulse.plans.jobs import run_reports_text

        result = run_reports_text(spark, args.text_dir, args.out_dir)
    elif args.command == "reports":
        from roadpulse.plans.jobs import run_reports
        from roadpulse.sources.tables import read_reports

        result = run_reports(spark, read_reports(spark, args.tables_dir), args.out_dir)
    elif args.command == "files":
        from roadpulse.plans.jobs import run_reports_per_file
        from roadpulse.sources.tables import read_report_lines

        result = run_reports_per_file(spark, read_report_lines(spark, args.tables_dir), args.out_dir)
    else:
        from roadpulse.streaming.feed import drain
        from roadpulse.streaming.jobs import run_reports_stream

        if args.drain:
            drain(spark, args.landing_dir)
        result = run_reports_stream(spark, args.landing_dir, args.work_dir, fmt=args.format)
    result.show(truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
