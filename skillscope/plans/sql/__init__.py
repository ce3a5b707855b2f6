"""DuckDB statements that state what a job returns, used to check the Spark plans.

Each statement runs over the raw input tables registered as views under
their table names.
"""

from skillscope.plans.sql import departments, offers, surveys


def load_all() -> dict[str, str]:
    """Every statement by job name."""
    out: dict[str, str] = {}
    for module in (offers, surveys, departments):
        out.update(module.STATEMENTS)
    return out
