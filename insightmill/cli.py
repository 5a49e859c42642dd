"""Run one job from a shell or a scheduler."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from insightmill import jobs
from insightmill.models import Model, dry_run, hosted_model
from insightmill.registry import UnresolvedPromptError
from insightmill.session import build_session
from insightmill.sources import Inputs, SchemaError, Warehouse
from insightmill.streaming import Pace


class UsageError(ValueError):
    """Raised when the CLI options are invalid for the selected job."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, then save or show its result."""
    logging.basicConfig(level=logging.WARNING)
    parser = build_parser()
    options = parser.parse_args(argv)
    try:
        get_job_arguments(options)
    except UsageError as error:
        parser.error(str(error))
    spark = build_session(
        f"insightmill {options.job}", options.master, dict(options.conf)
    )
    try:
        result = run_job(spark, options)
        if options.save:
            result.write.parquet(options.save, mode="errorifexists")
        else:
            result.show(options.show, truncate=60)
    except (SchemaError, UnresolvedPromptError) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
    finally:
        spark.stop()


def run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the job specified by the parsed CLI options."""
    job_kwargs = get_job_arguments(options)
    if options.output:
        job_kwargs["output"] = Warehouse(spark, options.output, options.schema)
    source = Inputs(options.source, dict(options.table))
    if options.from_warehouse:
        source = Warehouse(spark, options.from_warehouse).over(source)
    return getattr(jobs, options.job)(spark, source, **job_kwargs)


def get_job_arguments(options: argparse.Namespace) -> dict[str, Any]:
    """Validate the options without Spark and return the job's kwargs, excluding `output`."""
    job = getattr(jobs, options.job)
    parameters = inspect.signature(job).parameters
    stub_models = getattr(job, "stand_ins", {})
    accepted = [name for name, p in parameters.items() if p.kind is p.KEYWORD_ONLY]
    job_kwargs = {}
    for name, text in options.set:
        is_str_param = name in accepted and isinstance(parameters[name].default, str)
        job_kwargs[name] = text if is_str_param else _parse_json_value(name, text)
    if options.every:
        job_kwargs["pace"] = Pace(every=options.every)
    if options.dry_run:
        job_kwargs |= stub_models | (
            {"judge_model": dry_run.JUDGE} if options.judge_model else {}
        )
    else:
        if "model" in stub_models:
            job_kwargs["model"] = _build_hosted_model(
                options, options.model, "json_object"
            )
        if "judge_model" in stub_models or options.judge_model:
            job_kwargs["judge_model"] = _build_hosted_model(
                options, options.judge_model or options.model, None
            )
    if options.schema and not options.output:
        raise UsageError("--schema needs --output")
    for name in [*job_kwargs, *(["output"] if options.output else [])]:
        if name not in accepted:
            raise UsageError(
                f"{options.job} takes no {name}; its parameters are {accepted}"
            )
    return job_kwargs


def build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {_get_job_summary(getattr(jobs, name))}"
        for name in jobs.__all__
    )
    parser = argparse.ArgumentParser(
        prog="insightmill",
        usage="%(prog)s JOB --source FOLDER [options]",
        description=__doc__,
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument(
        "job", choices=jobs.__all__, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--set", **key_value_kwargs, help="a parameter of the job; repeatable"
    )
    parser.add_argument(
        "--every", help='keep a stream running, at an interval such as "1 minute"'
    )

    data = parser.add_argument_group("data")
    data.add_argument("--source", help="folder that holds <table>.parquet")
    data.add_argument(
        "--table", **key_value_kwargs, help="path or catalog name of one input table"
    )
    data.add_argument(
        "--from-warehouse", help="warehouse whose tables take the place of inputs"
    )
    data.add_argument(
        "--output", help="warehouse folder; without it, writes go to scratch space"
    )
    data.add_argument(
        "--schema", help="catalog schema in which to publish the output tables"
    )
    data.add_argument("--save", help="new folder for the job's result, as Parquet")
    data.add_argument(
        "--show", type=int, default=20, help="rows to print without --save"
    )

    model = parser.add_argument_group("model")
    backend = model.add_mutually_exclusive_group()
    backend.add_argument("--endpoint", help="URL of a chat-completions endpoint")
    backend.add_argument(
        "--dry-run", action="store_true", help="use the offline stand-in models"
    )
    model.add_argument("--model", help="name of the model at the endpoint")
    model.add_argument(
        "--judge-model", help="a model that judges, in place of any rule judges"
    )
    model.add_argument(
        "--token-variable", help="executor environment variable with the token"
    )
    model.add_argument("--temperature", type=float, default=0.0)
    model.add_argument(
        "--max-in-flight", type=int, help="most calls at once over the whole job"
    )
    model.add_argument(
        "--rows-per-wave", type=int, help="most calls that a stop can waste"
    )
    model.add_argument(
        "--give-up-after", type=int, help="fail after so many failed calls in a row"
    )
    model.add_argument("--max-attempts", type=int, default=3)
    model.add_argument(
        "--retry-wait", type=float, default=1.0, help="seconds before a first retry"
    )

    spark = parser.add_argument_group("Spark")
    spark.add_argument("--master", help="leave unset under spark-submit")
    spark.add_argument("--conf", **key_value_kwargs, help="a Spark setting; repeatable")
    return parser


def _build_hosted_model(
    options: argparse.Namespace, name: str | None, response_format: str | None
) -> Model:
    if not (options.endpoint and name):
        raise UsageError(
            f"{options.job} calls a model: give --endpoint and --model, or --dry-run"
        )
    return hosted_model(
        name,
        options.endpoint,
        options.token_variable,
        response_format=response_format,
        temperature=options.temperature,
        max_in_flight=options.max_in_flight,
        max_attempts=options.max_attempts,
        retry_wait=options.retry_wait,
        give_up_after=options.give_up_after,
        rows_per_wave=options.rows_per_wave,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_json_value(name: str, text: str) -> Any:
    try:
        return json.loads(text)
    except ValueError:
        raise UsageError(f"the value of {name} must be JSON, got {text!r}") from None


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]
