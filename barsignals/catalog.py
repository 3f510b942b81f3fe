"""Registry of jobs and their output table layouts."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barsignals.plans import bars, board, indicators, research, screen, symbols, upserts
from barsignals.sources import layouts
from barsignals.sources.tables import Layout
from barsignals.streaming import bars as live_bars
from barsignals.streaming import momentum, pulse, signals
from barsignals.streaming import screen as live_screen

Job = Callable[..., DataFrame]

BATCH_MODULES = (screen, board, symbols, bars, indicators, upserts, research)
STREAMING_MODULES = (live_bars, live_screen, signals, momentum, pulse)


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions in the job modules that take `spark` and `data_dir` first."""
    return {
        name: member
        for module in (*BATCH_MODULES, *STREAMING_MODULES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and parameters(member)[:2] == ["spark", "data_dir"]
    }


def get_all_layouts() -> list[Layout]:
    return [member for member in vars(layouts).values() if isinstance(member, Layout)]


def parameters(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]
