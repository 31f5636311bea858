"""Reference queries in DuckDB SQL for independently validating job output.

Each package stores its statements in ``sql/<name>.sql``. They favour readability over speed.
A statement declares its dependencies in a ``-- uses:`` line, where ``a as b`` substitutes
statement ``a`` for ``b`` in all subsequent statements.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return {path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def build_query(name: str) -> str:
    """Return the named statement as one self-contained query over the source tables."""
    return prepend_dependencies(_read_statement(name))


def prepend_dependencies(sql: str, **replacements: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as CTEs.

    ``replacements`` maps statement names to queries that override them.
    """
    dependencies = dict(replacements)

    def collect_dependencies(statement: str) -> None:
        for line in _USES_PATTERN.findall(statement):
            for reference in line.split(", "):
                name, _, alias = reference.partition(" as ")
                if (alias or name) not in dependencies:
                    collect_dependencies(_read_statement(name))
                    dependencies[alias or name] = _read_statement(name)

    collect_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{query})" for name, query in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _read_statement(name: str) -> str:
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise LookupError(f"no statement named {name!r}")
