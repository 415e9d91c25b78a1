"""Run one report job from the command line.

    python -m stockledger JOB BASE_DIR [--as-of DATE] [--out PATH] [--show N]

JOB is a function name in :mod:`stockledger.jobs` without its ``_job``
suffix (for example ``growth_summary`` or ``weekly_brand_valuation``).
With ``--out`` the result is written as Parquet; otherwise ``--show`` rows
are printed. ``python -m stockledger --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from stockledger import jobs


def available_jobs() -> dict:
    return {
        name[: -len("_job")]: fn
        for name, fn in vars(jobs).items()
        if name.endswith("_job") and callable(fn) and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stockledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=50)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.base_dir:
        parser.error(f"unknown job or missing BASE_DIR: {args.job}")
    from pyspark.sql import SparkSession

    from stockledger.session import apply_recommended_conf

    spark = SparkSession.builder.appName(f"stockledger-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    fn = table[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    df = fn(spark, args.base_dir, **kwargs)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
