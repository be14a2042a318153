"""Independent reference definitions of the built-in queries in DuckDB SQL.

``sql/<name>.sql`` defines query ``<name>`` over views named after the input tables and is not
tuned for scale. A ``{{name}}`` placeholder expands to another definition or a ``sql/parts`` file.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def list_definition_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    filenames = (entry.name for entry in _SQL_FOLDER.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def load_definition(name: str) -> str:
    """Load the SQL for ``name`` as a single statement, expanding placeholders recursively."""
    query_path = _SQL_FOLDER / f"{name}.sql"
    part_path = _SQL_FOLDER / "parts" / f"{name}.sql"
    template = (query_path if query_path.is_file() else part_path).read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_definition(match[1])})", template
    )
