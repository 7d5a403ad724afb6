"""Command-line runner for the file jobs: `python -m tablecraft <job> --input ... --output ...`.

The session comes from `SparkSession.builder.getOrCreate()`, so `spark-submit` settings (master,
memory, `spark.checkpoint.dir`) apply unchanged.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tablecraft.plans import files, logs, posts


def _staff_csv_clean_load(spark, a):
    return files.staff_csv_clean_load(spark, a.input, a.output, a.quarantine)


def _staff_merge_write(spark, a):
    feed_a = spark.read.parquet(a.feed_a)
    feed_b = spark.read.parquet(a.feed_b)
    return files.merge_valid_email_feeds(feed_a, feed_b, a.output, a.default_salary)


def _csv_to_json_chunks(spark, a):
    return files.staff_csv_to_json_chunks(spark, a.input, a.output, a.size)


def _validate_clickstream(spark, a):
    return files.validate_and_partition_events(spark, a.input, a.output, a.quarantine)


def _server_log_parse(spark, a):
    out = logs.server_log_csv_parse_from(spark, a.input)
    out.write.mode("overwrite").parquet(a.output)
    return out


def _post_json_flatten(spark, a):
    out = posts.post_json_flatten_from(spark, a.input)
    out.write.mode("overwrite").parquet(a.output)
    return out


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tablecraft")
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("staff_csv_clean_load", help="load a staff CSV export, setting malformed lines aside")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--quarantine", required=True)
    s.set_defaults(run=_staff_csv_clean_load)

    s = sub.add_parser("staff_merge_valid_emails_write", help="merge two staff feeds and write CSV by department")
    s.add_argument("--feed-a", required=True, help="Parquet feed without salary")
    s.add_argument("--feed-b", required=True, help="Parquet feed with salary (preferred)")
    s.add_argument("--output", required=True)
    s.add_argument("--default-salary", type=int, default=1000)
    s.set_defaults(run=_staff_merge_write)

    s = sub.add_parser("staff_csv_to_json_chunks", help="convert a staff CSV into JSON-array files of N records")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--size", type=int, default=1000)
    s.set_defaults(run=_csv_to_json_chunks)

    s = sub.add_parser("clickstream_validate_and_partition", help="validate a clickstream and write it by date")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--quarantine", required=True)
    s.set_defaults(run=_validate_clickstream)

    s = sub.add_parser("server_log_csv_parse", help="parse a quoted CSV of web-server error logs")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.set_defaults(run=_server_log_parse)

    s = sub.add_parser("post_json_flatten", help="flatten multi-line JSON post documents")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.set_defaults(run=_post_json_flatten)
    return p


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tablecraft-{args.job}").getOrCreate()
    args.run(spark, args)


if __name__ == "__main__":
    main()
