"""Run one job from the command line and write its result as Parquet.

    python -m barflow JOB ROOT OUT [--master local[8]]

JOB is the name of a job function in ``barflow.plans`` or ``barflow.streaming``
(for example ``trusted_features`` or ``landing_to_trusted``), ROOT the folder
holding the stored tables, OUT the folder for the result.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from barflow.plans import event_jobs, extraction_jobs, landing_jobs, market
from barflow.session import local_session
from barflow.streaming import arrival_cleaning, landing_stream, price_upsert

JOB_MODULES = (market, landing_jobs, extraction_jobs, event_jobs, price_upsert, landing_stream, arrival_cleaning)


def find_job(name: str):
    """The public function ``name`` of (spark, root) in one of the job modules."""
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            params = list(inspect.signature(job).parameters)
            if params[:2] == ["spark", "root"] and len(params) == 2:
                return job
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m barflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("out")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if args.master:
        spark = local_session(args.master.removeprefix("local[").removesuffix("]") or "*")
    else:
        spark = SparkSession.builder.getOrCreate()
    job(spark, args.root).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
