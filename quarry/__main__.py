"""Run one job from the command line.

    python -m quarry JOB FOLDER [--name value ...] [--out PATH] [--show N]

JOB is ``module.function`` from ``quarry.plans`` (for example
``movies.similar_movies``); FOLDER holds the input tables.  Other options
become keyword arguments of the job (integers and decimals are converted),
so ``--item 50`` asks ``similar_movies`` about movie 50.  The result is
written as parquet to ``--out`` or, without it, its first ``--show`` rows
(default 20) are printed.
"""

from __future__ import annotations

import argparse
import importlib


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def parse(argv: list[str] | None = None):
    parser = argparse.ArgumentParser(prog="python -m quarry")
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    known, rest = parser.parse_known_args(argv)
    params = {}
    it = iter(rest)
    for key in it:
        if not key.startswith("--"):
            parser.error(f"unexpected argument {key!r}")
        params[key[2:].replace("-", "_")] = _value(next(it))
    return known, params


def main(argv: list[str] | None = None) -> None:
    from quarry.session import build_session

    args, params = parse(argv)
    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"quarry.plans.{module_name}"), func_name)
    spark = build_session()
    result = job(spark, args.folder, **params)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
