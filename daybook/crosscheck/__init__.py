"""Independent statements, in DuckDB's SQL, of what the queries return. The tests compare the two.

A query's statement is the file `sql/<function name>.sql` beside its module. It may use the views
of `readings.sql`, and `@text(...)`, `@amount(...)` and `@time(...)` for the readings of a value.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PARSE_MACROS = {
    "text": """
        CASE WHEN $ NOT IN (
            '', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN', '-nan', '-NaN',
            '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ) THEN $ END
    """,
    "amount": r"""
        CASE WHEN regexp_full_match($, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(TRY_CAST(trim($) AS DOUBLE))
             THEN TRY_CAST(trim($) AS DOUBLE) + 0.0 END
    """,
    "time": r"""
        CASE WHEN regexp_full_match($, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                      || '(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?')
              AND left($, 4) BETWEEN '1678' AND '2261'
             THEN TRY_CAST(regexp_replace($, '(Z|[+-]\d\d:\d\d)\z', '') AS TIMESTAMP) - to_minutes(
                 coalesce(60 * TRY_CAST(regexp_extract($, '([+-]\d\d):\d\d\z', 1) AS INT)
                     + TRY_CAST(regexp_replace($, '.*([+-])\d\d:(\d\d)\z', '\1\2') AS INT), 0))
        END
    """,
}


def get_query_sql(query: Callable) -> str | None:
    """The SQL for a query function, over views named like the raw tables; None if it has none."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return build_statement(path.read_text()) if path.exists() else None


def build_statement(select: str) -> str:
    """A whole statement for a query on the shared views, the readings of values spelled out."""
    views = Path(__file__).with_name("readings.sql").read_text()
    return re.sub(
        r"@(text|amount|time)\(([\w.]+)\)",
        lambda call: f"({_PARSE_MACROS[call[1]].replace('$', call[2])})",
        f"{views}\nSELECT * FROM (\n{select})",
    )
