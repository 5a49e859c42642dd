"""What all jobs that call a model share: no stand-in by accident, and no call paid for twice."""

from collections.abc import Callable
from dataclasses import replace
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from insightmill.models import Journal, Model
from insightmill.operators.judges import ModelJudge, ModelPanel
from insightmill.sources import Source, Warehouse, files

Job = Callable[..., DataFrame]


def model_job(*, published: bool = False, **stand_ins: Model) -> Callable[[Job], Job]:
    """Declare a job's required model parameters, each with the stand-in that rehearses it.

    With an `output` warehouse the models must be given, so made-up replies cannot reach real tables
    by default. Without one the run is a rehearsal in scratch space, and the stand-ins fill in; its
    tables also appear in the catalog if the job is `published`.

    The job's calls are journalled in the warehouse until it succeeds. If it is stopped and run
    again, it takes the replies that it has already paid for from there.
    """

    def decorate(job: Job) -> Job:
        name = job.__name__

        @wraps(job)
        def run(
            spark: SparkSession,
            source: Source,
            *,
            output: Warehouse | None = None,
            **options: Any,
        ) -> DataFrame:
            if output is None:
                rehearsal = Warehouse.scratch(spark, published)
                return job(spark, source, output=rehearsal, **stand_ins | options)
            if missing := sorted(stand_ins.keys() - options.keys()):
                raise TypeError(f"with an output, {name} needs {' and '.join(missing)}")
            journal = open_journal(
                spark, _resolve_run_folder(spark, output.path(f"_journals/{name}"))
            )
            options = {
                key: _attach_journal(value, journal) for key, value in options.items()
            }
            result = job(spark, source, output=output, **options)
            files.write_success_marker(spark, journal.folder)
            return result

        run.stand_ins = stand_ins
        return run

    return decorate


def open_journal(spark: SparkSession, folder: str) -> Journal:
    """The journal in `folder`, with the waves that are already complete there."""
    waves = (f"{folder}/{name}" for name in files.list_directory(spark, folder))
    return Journal(
        folder, tuple(wave for wave in waves if files.has_success_marker(spark, wave))
    )


def _resolve_run_folder(spark: SparkSession, root: str) -> str:
    """The folder of the job's last run if that never finished, or else a new one."""
    last = max(
        (int(name) for name in files.list_directory(spark, root) if name.isdigit()),
        default=1,
    )
    return f"{root}/{last + 1 if files.has_success_marker(spark, f'{root}/{last}') else last}"


def _attach_journal(option: Any, journal: Journal) -> Any:
    """An option with `journal` on each model in it. A job inside another keeps the outer one."""
    if isinstance(option, Model):
        return replace(option, journal=option.journal or journal)
    if isinstance(option, ModelJudge | ModelPanel):
        return replace(option, model=_attach_journal(option.model, journal))
    if isinstance(option, list | tuple):
        return [_attach_journal(item, journal) for item in option]
    return option
