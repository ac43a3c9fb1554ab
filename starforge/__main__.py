"""Command line: ``python -m starforge <command> <source_dir> [options]``.

Commands:
  build            rebuild all marts and print the rows of each model
  run JOB          run one job and print (or save) its result
  check            run the fifty data checks; exit status 1 when any check fails
  list             list the jobs
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starforge import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starforge", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["build", "run", "check", "list"])
    parser.add_argument("args", nargs="*", help="source_dir for build/check; JOB source_dir for run")
    parser.add_argument("--master", default=None, help="Spark master (default: the platform's)")
    parser.add_argument("--output", default=None, help="write the result of 'run' as Parquet here")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    ns = parser.parse_args(argv)
    if ns.command == "list":
        print("\n".join(job_names()))
        return 0

    from pyspark.sql import SparkSession

    from starforge.operators.quality import assert_passed
    from starforge.session import configure

    builder = SparkSession.builder.appName("starforge")
    if ns.master:
        builder = builder.master(ns.master)
    spark = configure(builder.getOrCreate())
    if ns.command == "run":
        name, source_dir = ns.args
        df = getattr(jobs, name)(spark, source_dir)
    else:
        (source_dir,) = ns.args
        df = (jobs.build_warehouse if ns.command == "build" else jobs.quality_report)(spark, source_dir)
    if ns.output:
        df.write.mode("overwrite").parquet(ns.output)
    else:
        df.show(ns.rows, truncate=False)
    if ns.command == "check":
        try:
            assert_passed(df)
        except AssertionError as e:
            print(e, file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
