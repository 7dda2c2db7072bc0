"""Command-line runner: ``python -m roadedits JOB INPUT OUTPUT``.

Runs one ready-made job of :mod:`roadedits.plans.jobs` over the Parquet
tables in INPUT and writes its rows as Parquet to OUTPUT.  ``refresh``
runs the nightly refresh instead and writes each report to
``OUTPUT/<report name>``, keeping the calculation table at ``--calc``.
``list`` prints the job names.  The session uses the cluster's settings;
``--checkpoint-dir`` sets ``spark.checkpoint.dir`` only where it is unset.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from roadedits.plans import jobs


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m roadedits", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, 'refresh' or 'list'")
    parser.add_argument("input", nargs="?", help="folder of Parquet tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--master", help="Spark master (default: from the environment)")
    parser.add_argument("--checkpoint-dir", help="shared folder for stored intermediates, if the session has none")
    parser.add_argument("--calc", help="calculation table kept between refresh runs")
    parser.add_argument("--mode", default="errorifexists", help="write mode (default: errorifexists)")
    parser.add_argument("--cluster", action="store_true", help="apply the partition sizing for large inputs")
    args = parser.parse_args(argv)

    names = job_names()
    if args.job == "list":
        print("\n".join(["refresh", *names]))
        return 0
    if args.job != "refresh" and args.job not in names:
        parser.error(f"unknown job {args.job!r}; run 'list' for the names")
    if not args.input or not args.output:
        parser.error("INPUT and OUTPUT are required")

    from roadedits.session import build_session
    spark = build_session(args.master, cluster=args.cluster)
    if args.checkpoint_dir and not (spark.conf.get("spark.checkpoint.dir", None)
                                    or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)

    if args.job == "refresh":
        from roadedits.plans import refresh
        from roadedits.sources.tables import Tables
        t = Tables(spark, args.input)
        parts = refresh.nightly_refresh(spark, t.edit_history, t.node_dump, t.area_polygons, t.participants,
                                        calc_path=args.calc)
        for name, df in parts.items():
            df.write.mode(args.mode).parquet(f"{args.output.rstrip('/')}/{name}")
        return 0

    getattr(jobs, args.job)(spark, args.input).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
