"""Finding the library's queries by name, and the SQL that states what they return."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from holdfast import jobs, models, plans, streaming
from holdfast.jobs.archive import heal_archive, scrub_archive
from holdfast.streaming.handovers import export_stream_state

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Every query, job, stream and model. Each can be called with a session and the input folder."""
    return {
        name: getattr(package, name)
        for package in (plans, jobs, streaming, models)
        for name in package.__all__
    }


def all_commands() -> dict[str, Query]:
    """The queries, and the jobs that work on what another job has written."""
    return all_queries() | {
        job.__name__: job for job in (export_stream_state, heal_archive, scrub_archive)
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Plain DuckDB SQL for the query's result with default arguments; none where that is not exact."""
    file = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return file.read_text(encoding="utf-8") if file.exists() else None
