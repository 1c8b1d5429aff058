"""Command line: ``python -m voltlake <job> ...`` (or through ``spark-submit``).

Jobs:

* ``battery-health --lake PREFIX --output TABLE``: score every vehicle from
  every lake file and replace the health table.
* ``rebuild --lake ROOT --warehouse DIR``: rebuild raw, fact and dimension.
* ``enrich-day --warehouse DIR --run-date D [--now TS]``: the nightly day step.
* ``backfill --warehouse DIR --start D --end D [--now TS]``: the day step per day.
* ``nightly --lake ROOT --warehouse DIR --model PATH [--run-date D] [--now TS]``.
* ``compact --warehouse DIR [--now TS]``: few files for the closed days of both stream tables.
* ``stream-enrich`` / ``land-raw --source PATH --warehouse DIR --checkpoint DIR``
  with ``--format`` (parquet or kafka), ``--option key=value`` for the
  source, and ``--once`` to drain what is available and stop.

``--now`` is in UTC and by default the present.  Without ``--run-date`` the day jobs take the
date at ``--now`` in ``--time-zone`` (UTC by default).
"""

from __future__ import annotations

import argparse
import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession


def _now(value: str | None) -> str:
    return value or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def run_date(now: str, time_zone: str) -> str:
    """The date in a time zone at an instant given in UTC."""
    return dt.datetime.fromisoformat(now).replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(time_zone)).date().isoformat()


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="voltlake", description="EV fleet telemetry jobs on Spark")
    sub = p.add_subparsers(dest="job", required=True)
    s = sub.add_parser("battery-health")
    s.add_argument("--lake", required=True)
    s.add_argument("--output", required=True)
    s = sub.add_parser("rebuild")
    s.add_argument("--lake", required=True)
    s.add_argument("--warehouse", required=True)
    s = sub.add_parser("enrich-day")
    s.add_argument("--warehouse", required=True)
    s.add_argument("--run-date")
    s.add_argument("--time-zone", default="UTC")
    s.add_argument("--now")
    s = sub.add_parser("backfill")
    s.add_argument("--warehouse", required=True)
    s.add_argument("--start", required=True)
    s.add_argument("--end", required=True)
    s.add_argument("--now")
    s = sub.add_parser("nightly")
    s.add_argument("--lake", required=True)
    s.add_argument("--warehouse", required=True)
    s.add_argument("--model", required=True)
    s.add_argument("--run-date")
    s.add_argument("--time-zone", default="UTC")
    s.add_argument("--now")
    s = sub.add_parser("compact")
    s.add_argument("--warehouse", required=True)
    s.add_argument("--now")
    for name in ("stream-enrich", "land-raw"):
        s = sub.add_parser(name)
        s.add_argument("--source")
        s.add_argument("--warehouse", required=True)
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--format", default="parquet")
        s.add_argument("--option", action="append", default=[])
        s.add_argument("--trigger-seconds", type=int, default=30)
        s.add_argument("--once", action="store_true")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"voltlake-{args.job}").getOrCreate()
    from voltlake.session import configure_session

    configure_session(spark)
    if args.job == "battery-health":
        from voltlake.plans.health_job import battery_health_job

        report = battery_health_job(spark, args.lake, args.output)
        print(f"rows read {report.rows_read}, rows written {report.rows_written} to {report.table}")
    elif args.job == "rebuild":
        from voltlake.plans.nightly import warehouse_rebuild

        warehouse_rebuild(spark, args.lake, args.warehouse)
    elif args.job == "enrich-day":
        from voltlake.plans.nightly import enrich_day_job

        now = _now(args.now)
        enrich_day_job(spark, args.warehouse, args.run_date or run_date(now, args.time_zone), now)
    elif args.job == "backfill":
        from voltlake.plans.nightly import backfill_enrichment

        backfill_enrichment(spark, args.warehouse, args.start, args.end, _now(args.now))
    elif args.job == "nightly":
        from voltlake.plans.nightly import nightly_refresh

        now = _now(args.now)
        day = args.run_date or run_date(now, args.time_zone)
        nightly_refresh(spark, args.lake, args.warehouse, args.model, day, now).show()
    elif args.job == "compact":
        from voltlake.sources.tables import compact_stream_table, provision_table

        for name in ("telemetry_enriched", "telemetry_stream"):
            provision_table(spark, args.warehouse, name)
            days = compact_stream_table(spark, args.warehouse, name, _now(args.now))
            print(f"{name}: {len(days)} days rewritten")
    else:
        from voltlake.streaming import jobs

        options = dict(o.split("=", 1) for o in args.option)
        source = jobs.read_messages(spark, args.source, format=args.format, options=options)
        trigger = {"availableNow": True} if args.once else {"processingTime": f"{args.trigger_seconds} seconds"}
        start = jobs.stream_enrich if args.job == "stream-enrich" else jobs.stream_land_raw
        query = start(source, args.warehouse, args.checkpoint, trigger)
        query.awaitTermination()


if __name__ == "__main__":
    main()
