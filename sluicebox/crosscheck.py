"""Independent DuckDB reference queries for cross-checking job results.

The query for job ``name`` is in ``name.sql`` next to the job's module. Queries read the input
tables through views of the same names and share the definitions in ``trips/trip_layers.sql``.
They are used only by the tests, which compare each job's output with its reference query.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

TRIP_LAYERS_SQL_PATH = Path(__file__).parent / "trips" / "trip_layers.sql"


def load_crosscheck_sql(job: Callable) -> str | None:
    """Return a job's full reference query.

    Return ``None`` for jobs without a single expected result, such as estimates and samples.
    """
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        with_trip_layers(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def with_trip_layers(query: str) -> str:
    """Prepend the shared trip layer definitions to a query."""
    definitions = TRIP_LAYERS_SQL_PATH.read_text(encoding="utf-8")
    return f"{definitions}\nSELECT * FROM (\n{query}\n)"
