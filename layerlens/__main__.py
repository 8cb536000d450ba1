"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files layerlens.zip -m layerlens label_counts_by_group /data/xray --out /data/out/counts
    python -m layerlens --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from layerlens.plans import analysis, evaluation, images, ingest, lake, training


def available_jobs() -> dict:
    """Every public plan function of (spark, base_dir) by name."""
    jobs = {}
    for module in (lake, analysis, evaluation, training, images, ingest):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"] and all(
                    p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="layerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("base_dir", nargs="?", help="folder holding the collection's Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet (default: show 20 rows)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.base_dir:
        parser.error(f"unknown job {args.job!r} or missing base_dir (see --list)")
    from layerlens.session import build_session

    spark = build_session(app_name=f"layerlens-{args.job}")
    result = jobs[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
