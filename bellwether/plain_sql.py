"""Reference implementations of the queries in plain DuckDB SQL.

They ignore scale and share no code with the Spark jobs, which makes them both a compact specification and
an independent check. Each is stored in a `sql` folder next to its query; `${name}` includes another statement.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _FILES


def plain_sql(name: str) -> str:
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{plain_sql(match.group(1))})",
        _FILES[name].read_text(),
    )
