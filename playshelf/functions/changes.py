"""Change detection between two states of a game.

An attribute counts as changed only if it is non-null on both sides and the values differ. Arrays
are compared as comma-joined strings.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, sort_array

from playshelf.functions.columns import digest
from playshelf.schemas import ATTRIBUTE_TYPES, STRING_ARRAY


def comparable_state(sort_tags: bool = True) -> Column:
    """Return a row's attributes as a struct, normalized for comparison."""

    def build_attribute_sql(name: str) -> str:
        if ATTRIBUTE_TYPES[name] != STRING_ARRAY:
            return name
        array_sql = "sort_array(tags)" if name == "tags" and sort_tags else name
        return f"concat_ws(',', {array_sql}) AS {name}"

    return expr(f"struct({', '.join(map(build_attribute_sql, ATTRIBUTE_TYPES))})")


def state_digest() -> Column:
    """Hash a row's attributes, ignoring only tag order. Nulls compare as equal."""
    return digest(
        *(sort_array(name) if name == "tags" else name for name in ATTRIBUTE_TYPES)
    )


def has_changed(old_col: str, new_col: str) -> Column:
    """Return whether two `comparable_state` columns differ, or false if either is null."""
    return expr(has_changed_sql(old_col, new_col))


def has_changed_sql(old_col: str, new_col: str) -> str:
    predicate = " OR ".join(
        f"{old_col}.{name} <> {new_col}.{name}" for name in ATTRIBUTE_TYPES
    )
    return f"coalesce({predicate}, false)"


def changed_columns(old_col: str, new_col: str) -> Column:
    """Return the sorted names of attributes that differ between two `comparable_state` columns."""
    exprs = (
        f"IF({old_col}.{name} <> {new_col}.{name}, '{name}', NULL)"
        for name in sorted(ATTRIBUTE_TYPES)
    )
    return expr(f"array_compact(array({', '.join(exprs)}))")
