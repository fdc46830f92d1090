"""Rendering of check queries kept beside the jobs they describe.

Each report module keeps a plain SQL statement of what it computes, written
for DuckDB over the same tables.  Parameters are written ``{name}`` and
rendered here as SQL literals.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from medtally.functions.dates import as_interval


def sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, timedelta):
        return f"INTERVAL '{int(value.total_seconds())} seconds'"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("'", "''") + "'"


def render_sql(template: str, **params) -> str:
    """Fill ``{name}`` slots of ``template`` with SQL literals."""
    values = {}
    for key, value in params.items():
        if key == "lookback" and not isinstance(value, timedelta):
            value = as_interval(value)
        values[key] = sql_literal(value)
    return template.format(**values)
