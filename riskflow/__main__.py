"""Run one job from the command line.

    python -m riskflow                       # list the jobs
    python -m riskflow JOB DATA_DIR [--target FOLDER] [--as-of TIME] [--show N]
                                    [--env ENV] [--catalog PREFIX] [--url JDBC_URL]

The job reads its input tables from DATA_DIR and its result is counted and, with
--show, its first rows printed. Jobs that store tables write them under the session's
spark.checkpoint.dir, or under --target, where the next run with that target continues.
Jobs that depend on the time take it from --as-of, by default the current time. --env,
--catalog and --url choose the environment, the catalog namespace and the database of
jobs that use them.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from riskflow.plans import dimensions, generation, insights, nightly, policies, reporting, storage, stream, telemetry, waves

MODULES = (policies, telemetry, generation, dimensions, storage, stream, nightly, reporting, waves, insights)


def jobs() -> dict:
    """Every public function of the job modules that takes (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m riskflow", description="Run one riskflow job.")
    parser.add_argument("job", nargs="?", help="job name; omit to list the jobs")
    parser.add_argument("data_dir", nargs="?", help="folder with the input tables")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--target", help="folder with tables that this run continues, for jobs that keep some")
    parser.add_argument("--as-of", help="run time in UTC, as in 2026-03-30 or 2026-03-30T02:00 (default: now)")
    parser.add_argument("--env", choices=nightly.ENVIRONMENTS, help="environment whose tables the job writes")
    parser.add_argument("--catalog", help="prefix of the catalog namespace that the job writes to")
    parser.add_argument("--url", help="JDBC address of the job's database")
    args = parser.parse_args(arguments)
    registry = jobs()
    if not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return
    if args.job not in registry or not args.data_dir:
        parser.error(f"give a job from the list and a data folder, not {args.job!r}")
    parameters = inspect.signature(registry[args.job]).parameters
    if args.target and "target" not in parameters:
        parser.error(f"{args.job} keeps no tables between runs")
    if args.as_of and "as_of" not in parameters:
        parser.error(f"{args.job} does not depend on the time")
    chosen = {name: getattr(args, name) for name in ("env", "catalog", "url") if getattr(args, name)}
    if unknown := chosen.keys() - parameters.keys():
        parser.error(f"{args.job} takes no --{min(unknown)}")
    options = {"target": args.target} if args.target else {}
    options |= chosen
    if "as_of" in parameters:
        options["as_of"] = args.as_of or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    spark = SparkSession.builder.appName(f"riskflow-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir, **options)
    print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
