"""DuckDB reference queries that define each job's expected output independently of Spark.

Each `.sql` file in this package defines the relation that it is named after. A `-- uses: a, b`
line declares its dependencies on other relations, and `${name}` expands to the contents of a
shared SQL file or to a predicate generated from the schema.
"""

import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

from playshelf.schemas import ATTRIBUTE_TYPES, STRING_ARRAY

DEPENDENCY_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
INCLUDE_PATTERN = re.compile(r"\$\{(\w+)}")
COMPARED_ATTRIBUTES = {
    "differs": list(ATTRIBUTE_TYPES),
    "differs_apart_from_tags": [name for name in ATTRIBUTE_TYPES if name != "tags"],
}


def has_sql(name: str) -> bool:
    return name in _files()


def load_sql(name: str) -> str:
    """Build a query for the relation `name` over the input tables, with dependencies as CTEs."""
    ctes = (
        f"{relation} AS (\n{_render_sql(relation)}\n)"
        for relation in _resolve_dependencies(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


@cache
def _render_sql(name: str) -> str:
    if name in COMPARED_ATTRIBUTES:
        return _build_change_predicate(COMPARED_ATTRIBUTES[name])
    template = _files()[name].read_text(encoding="utf-8").strip()
    return INCLUDE_PATTERN.sub(lambda match: f"\n{_render_sql(match[1])}\n", template)


def _build_change_predicate(columns: Iterable[str]) -> str:
    """Build a predicate for whether rows `s` and `v` differ in `columns`, ignoring tag order."""

    def normalize_column(alias: str, column: str) -> str:
        expr = f"list_sort({alias}.tags)" if column == "tags" else f"{alias}.{column}"
        return (
            f"array_to_string({expr}, ',')"
            if ATTRIBUTE_TYPES[column] == STRING_ARRAY
            else expr
        )

    return " OR ".join(
        f"{normalize_column('s', column)} <> {normalize_column('v', column)}"
        for column in columns
    )


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in DEPENDENCY_PATTERN.findall(_render_sql(name))
        for dep in line.split(", ")
    ]
    transitive_deps = [
        relation for dep in direct_deps for relation in _resolve_dependencies(dep)
    ]
    return list(dict.fromkeys([*transitive_deps, name]))
