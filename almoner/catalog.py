"""Job registry and loader for each job's reference SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from almoner.plans import (
    browsing,
    intake,
    integrity,
    loading,
    lookups,
    modelling,
    publishing,
    replay,
    reports,
)
from almoner.streaming import donations, expenses, volunteers

Job = Callable[..., DataFrame]

# Every public function defined in these modules is registered as a job.
_JOB_MODULES = (
    reports,
    lookups,
    browsing,
    integrity,
    loading,
    publishing,
    intake,
    replay,
    donations,
    expenses,
    volunteers,
    modelling,
)

JOBS: dict[str, Job] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}

_SHARED_SQL = Path(__file__).parent / "plans" / "sql" / "shared"
_INCLUDE = re.compile(r"^ *-- include (\w+)$", re.MULTILINE)


def load_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query that the job's result is tested against, or None if it has none.

    The query is read from `sql/<job name>.sql` next to the job's module. Each `-- include <name>`
    line expands to the common table expressions in `plans/sql/shared/<name>.sql`.
    """
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _expand_includes(sql_path.read_text("utf-8")) if sql_path.is_file() else None


def _expand_includes(sql: str) -> str:
    return _INCLUDE.sub(
        lambda match: _expand_includes(
            (_SHARED_SQL / f"{match[1]}.sql").read_text("utf-8")
        ),
        sql,
    )
