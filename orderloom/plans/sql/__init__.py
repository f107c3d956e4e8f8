"""What the queries compute, stated a second time in DuckDB SQL so that tests can compare the two.

Each file here is named after its query function and reads the input tables by their names. It may
also read the relations in `shared/` by their file names. A shared relation that reads `$input` is
given that relation as an argument, as in `FROM checked_rows(raw_rows)`.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+)(?:\((\w+)\))?")


def get_equivalent_sql(query_name: str) -> str | None:
    """One self-contained statement for the query, or None if SQL cannot state its result."""
    path = _SQL_DIR / f"{query_name}.sql"
    if not path.exists():
        return None
    relations: dict[str, str] = {}
    body = _resolve(path.read_text(encoding="utf-8"), relations)
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in relations.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{body})" if relations else body


def _resolve(sql: str, relations: dict[str, str]) -> str:
    """Collect the shared relations that the SQL reads, each after those that it reads itself."""

    def define(use: re.Match) -> str:
        keyword, name, argument = use.groups()
        path = _SQL_DIR / "shared" / f"{name}.sql"
        if not path.exists():
            return use.group()
        definition = path.read_text(encoding="utf-8").replace("$input", argument or "")
        instance = f"{name}_of_{argument}" if argument else name
        relations[instance] = _resolve(definition, relations)
        return f"{keyword} {instance}"

    return _TABLE_REFERENCE_PATTERN.sub(define, sql)
