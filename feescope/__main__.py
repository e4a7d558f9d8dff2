"""Command-line entry point: ``python -m feescope JOB --data FOLDER [--output FOLDER]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from types import ModuleType

from pyspark.sql import DataFrame

from feescope.plans import (
    audit,
    catalog,
    features,
    intake,
    market,
    serving,
    streams,
    training,
)
from feescope.plans.options import DEFAULTS, Options
from feescope.schema import MissingColumnsError
from feescope.session import build_session
from feescope.sources.sheets import BrokenSheetError
from feescope.sources.tables import write_table

_JOB_MODULES = (intake, features, catalog, audit, serving, market, streams, training)


def available_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text}")
    return key, value


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="feescope",
        description="Price analytics for money transfers on Apache Spark.",
        epilog="\n".join(["jobs:", *summaries]).replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--data", required=True, help="folder of input tables, each <name>.parquet"
    )
    parser.add_argument(
        "--output",
        help="folder for what the job stores, and for its result under results/",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print (default 20)"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    has_options = any(
        "options" in inspect.signature(job).parameters for job in jobs.values()
    )
    for option in fields(Options) if has_options else ():
        help_text = f"{option.metadata['meaning']} (default {option.default})"
        parser.add_argument(
            f"--{option.name.replace('_', '-')}", type=int, metavar="N", help=help_text
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    jobs = available_jobs(modules)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {"output_dir": args.output} if "output_dir" in job_params else {}
    if overrides := {
        name: value
        for name in vars(DEFAULTS)
        if (value := vars(args).get(name)) is not None
    }:
        if "options" not in job_params:
            parser.error(f"{args.job} has no use for {', '.join(overrides)}")
        try:
            job_kwargs["options"] = Options(**overrides)
        except ValueError as exc:
            parser.error(str(exc))

    spark = build_session(args.master, dict(args.conf))
    try:
        result_df = job(spark, args.data, **job_kwargs)
    except (FileNotFoundError, MissingColumnsError, BrokenSheetError) as exc:
        raise SystemExit(f"feescope: {exc}") from exc
    if args.output:
        result_df = write_table(result_df, f"{args.output}/results", args.job)
    result_df.show(args.show, truncate=40)


if __name__ == "__main__":
    main()
