"""Command line: ``python -m tidewatch <job> --input PATH --output PATH``.

Jobs: ``detect`` (closest encounter with record, tracks and map data), ``report`` (table of
all encounters, ranked), ``dossier`` (all encounters with the evidence of a collision, and their tracks;
needs ``--ports``), ``daily`` (CSV files to the typed position table, and from that to the table
of all encounters), ``clean`` (clean position table and stage counts), ``ingest`` (CSV files or a table of
lines to typed positions and quarantine), ``upsert`` (merge report files into the encounter table, one file at a time).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tidewatch", description=__doc__)
    parser.add_argument("job", choices=["detect", "report", "dossier", "daily", "clean", "ingest", "upsert"])
    parser.add_argument("--input", required=True, help="CSV files or folder, or a Parquet table")
    parser.add_argument("--output", required=True, help="output folder (replaced on re-run)")
    parser.add_argument("--format", choices=["csv", "parquet", "positions"], default="csv", help="positions: the typed table of an ingest")
    parser.add_argument("--top", type=int, default=1, help="encounters to report (detect)")
    parser.add_argument("--ports", help="Parquet table of ports (dossier)")
    args = parser.parse_args(argv)
    if args.job == "dossier" and (not args.ports or args.format == "positions"):
        parser.error("dossier needs --ports, and raw reports: an ingested table has no courses and headings")

    spark = (
        SparkSession.builder.appName(f"tidewatch-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    from tidewatch.plans import dossier, incremental, jobs
    from tidewatch.sources.feed import read_feed_files

    if args.job == "ingest":
        lines = read_feed_files(spark, args.input) if args.format == "csv" else spark.read.parquet(args.input)
        jobs.ingest(spark, lines, args.output)
        return 0
    if args.job == "daily":
        print(f"{jobs.detect_from_daily_files(spark, args.input, args.output).count()} encounters")
        return 0
    raw = jobs.read_reports(spark, args.input, args.format)
    if args.job == "detect":
        result = jobs.detect(spark, raw, args.output, args.top)
        for row in result.orderBy("rank").collect():
            print(f"{row['rank']}: {row['name_a']} ({row['mmsi_a']}) and {row['name_b']} ({row['mmsi_b']}), "
                  f"{row['dist_m']:.1f} m over {row['close_minutes']} minutes")
    elif args.job == "report":
        print(f"{jobs.report(spark, raw, args.output).count()} encounters")
    elif args.job == "dossier":
        print(f"{dossier.write_dossier(spark, raw, spark.read.parquet(args.ports), args.output).count()} cases")
    elif args.job == "clean":
        jobs.clean(spark, raw, args.output).orderBy("stage_no").show(truncate=False)
    else:
        incremental.upsert_encounters(spark, raw, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
