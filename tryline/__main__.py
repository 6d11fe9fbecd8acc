"""Command line: run the season jobs over a folder of landed tables.

    python -m tryline extract INPUT OUTPUT   # three raw season tables
    python -m tryline build INPUT OUTPUT     # data checks, then six marts
    python -m tryline report INPUT          # print the quality report
"""

from __future__ import annotations

import argparse

from tryline.plans import checks
from tryline.session import build_session, suggest_shuffle_partitions


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tryline")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("extract", "build"):
        cmd = sub.add_parser(name)
        cmd.add_argument("input")
        cmd.add_argument("output")
    report = sub.add_parser("report")
    report.add_argument("input")
    args = parser.parse_args(argv)

    spark = build_session()
    if spark.conf.get("spark.sql.shuffle.partitions") == "200":
        # still Spark's default: size it from the landed tables instead
        landed = [f"{args.input.rstrip('/')}/{t}.parquet" for t in ("match_details", "team_history", "player_history")]
        spark.conf.set("spark.sql.shuffle.partitions", str(suggest_shuffle_partitions(spark, landed)))
    if args.command == "extract":
        checks.extract_season(spark, args.input, args.output).show(truncate=False)
    elif args.command == "build":
        checks.build_marts(spark, args.input, args.output).show(truncate=False)
    else:
        checks.quality_report(spark, args.input).show(truncate=False)


if __name__ == "__main__":
    main()
