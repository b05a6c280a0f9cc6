"""DuckDB reference queries that compute the runs' expected results from the input tables.

Each run with a deterministic result has a ``.sql`` file of the same name in its package. The
queries favour clear correctness over performance and share no code with the Spark jobs, so they
serve both as documentation and as an independent check. A ``${name}`` placeholder expands to the
query in ``subqueries/name.sql``.
"""

import re
from importlib import resources
from importlib.resources.abc import Traversable

from trailhouse.plans import Run


def has_statement(run: Run) -> bool:
    """Return whether the run has a reference query.

    Estimates, models and file layouts have none because SQL cannot express their results.
    """
    return _get_sql_file(run).is_file()


def load_statement(run: Run) -> str:
    """Load a run's reference SQL with subqueries inlined. Its timestamps are timezone-naive UTC."""
    return _expand_template(_get_sql_file(run))


def _get_sql_file(run: Run) -> Traversable:
    package = run.__module__.rpartition(".")[0]
    return resources.files(package) / f"{run.__name__}.sql"


def _expand_template(sql_file: Traversable) -> str:
    def expand_subquery(match: re.Match) -> str:
        subquery_file = resources.files(__package__) / "subqueries" / f"{match[1]}.sql"
        return f"(\n{_expand_template(subquery_file)})"

    return re.sub(r"\$\{(\w+)\}", expand_subquery, sql_file.read_text(encoding="utf-8"))
