"""Reference implementations of the jobs, as plain DuckDB SQL over the input tables.

The statements favour clarity over performance, so they serve as an independent check of the jobs' results.
Each is stored in a `sql` folder next to its job. A `$name` placeholder expands to the statement with that name.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/**/*.sql")}


def names() -> list[str]:
    """List the jobs that have a reference statement, excluding shared SQL fragments."""
    return sorted(
        name for name, path in _SQL_FILES.items() if path.parent.name == "sql"
    )


def load(name: str) -> str:
    """Load a SQL statement and recursively expand its placeholders."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {placeholder: load(placeholder) for placeholder in template.get_identifiers()}
    )
