"""Command line: run one job over a folder of fleet tables.

    python -m fleetcast JOB TABLES_DIR [--out PATH] [--show N] [--checkpoint-dir DIR] [--set NAME=VALUE ...]

``--set`` gives the job one of its settings, such as ``instant``, ``machine``,
``ratio`` or ``version``. Without ``--out`` the first rows are printed; with it the result is written as
Parquet. Stored tables and models go below the session's checkpoint folder,
which ``--checkpoint-dir`` sets when the session has none.
"""

from __future__ import annotations

import argparse
import inspect

from fleetcast import jobs
from fleetcast.session import build_session


# Helpers of the jobs module that take the same arguments but are not jobs.
NOT_JOBS = {"ensure_model", "input_version", "scoring_table", "default_instant"}


def job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items()
        if inspect.isfunction(f) and not n.startswith("_") and n not in NOT_JOBS
        and f.__module__ == jobs.__name__
        and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"]
    )


def settings_of(job, given: list[str]) -> dict:
    """Settings as ``NAME=VALUE`` for the parameters of a job. Whole numbers and decimals
    become numbers, all else stays text."""
    accepted = inspect.signature(job).parameters
    free = any(p.kind is p.VAR_KEYWORD for p in accepted.values())
    out = {}
    for setting in given:
        name, sign, value = setting.partition("=")
        if not sign or name in ("spark", "tables_dir") or not (free or name in accepted):
            raise SystemExit(f"{job.__name__} has no setting {setting!r}; it takes {', '.join([*accepted][2:]) or 'none'}")
        for kind in (int, float):
            try:
                out[name] = kind(value)
                break
            except ValueError:
                out[name] = value
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="fleetcast", description="Run a fleetcast job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", help="default: as spark-submit sets it")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a setting of the job")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    settings = settings_of(job, args.set)
    spark = build_session(args.master)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    df = job(spark, args.tables_dir, **settings)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
