"""Run one job over a folder of tables: ``python -m plantflux JOB FOLDER [--out PATH] [--show N]``.

JOB is the name of a function in ``plantflux.plans`` with the signature
``(spark, folder) -> DataFrame`` (for example ``time_weighted_avg`` or
``export_solar``). The result is written as Parquet to ``--out`` or shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from plantflux.session import build_session

PLAN_MODULES = ("summary_reports", "retrieval_reports", "channel_reports", "catalog_reports",
                "validation_reports", "export_jobs", "stream_jobs")


def find_job(name: str):
    """The plan function called ``name``."""
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"plantflux.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
            return fn
    raise SystemExit(f"no job called {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m plantflux", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = find_job(args.job)(spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
