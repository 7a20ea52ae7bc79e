"""Run one estatelens job from the command line.

    python -m estatelens <job> <data_folder> [--out <folder>] [--rows N]

The job is any function of ``(spark, data_folder)`` in ``estatelens.plans``
or ``estatelens.streaming`` (for example ``price_stats``, ``train_price_model``,
``score_and_log``, ``stream_score``).  Without ``--out`` the first rows are
printed; with it the result is written there as Parquet (the folder must not
exist yet).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from estatelens.plans import analysis, explanations, history_jobs, model_selection, price_ranges, reports, scoring, training
from estatelens.streaming import reject_monitor, scoring_stream, visits

MODULES = [analysis, reports, training, model_selection, explanations, price_ranges, scoring, history_jobs, scoring_stream, reject_monitor, visits]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and inspect.isfunction(fn) and fn.__module__ == module.__name__:
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return fn
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m estatelens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_folder")
    parser.add_argument("--out")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"estatelens-{args.job}").getOrCreate()
    result = job(spark, args.data_folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
