"""General-purpose column helpers."""

import json
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    count,
    create_map,
    explode,
    from_json,
    isnull,
    lit,
    lpad,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(name: str, existing_names: Iterable[str]) -> str:
    """Return a temporary column name that is not in `existing_names` (case-insensitive)."""
    existing_names = {existing.lower() for existing in existing_names}
    while name.lower() in existing_names:
        name += "_"
    return name


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if any condition is true, otherwise false. Never null."""
    return coalesce(reduce(or_, conditions), lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Return true if every condition is true, otherwise false. Never null."""
    return coalesce(reduce(and_, conditions), lit(False))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    return array_compact(
        array([when(conditions[name], name) for name in sorted(conditions)])
    )


def map_of(values: Mapping[str, Column]) -> Column:
    """Build a map column with literal keys."""
    return create_map(
        [expr for key, value in values.items() for expr in (lit(key), value)]
    )


def constant_array(values: list, element_type: str) -> Column:
    """Build a large array literal from one JSON string to avoid a Py4J call per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def bind_expression(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap `value` so that downstream filters read its result instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression. That repeats
    expensive parsing, and a filter on many columns can make the optimizer derive a constraint
    for every subset of them. Spark does not push a filter below a generator it depends on.
    """
    return explode(array(value))


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def row_count(df: DataFrame) -> Column:
    """Return the row count of `df` as a scalar subquery."""
    return df.select(count("*")).scalar()


def digest(*values: Column | str) -> Column:
    """Return a 128-bit hash of `values`, to group or join on them without shuffling them.

    `xxhash64` skips nulls and ignores array boundaries, so a null flag follows every value.
    """
    hash_input = struct([expr for value in values for expr in (value, isnull(value))])
    hex_hashes = [
        lpad(F.hex(xxhash64(lit(seed), hash_input)), 16, "0") for seed in (1, 2)
    ]
    return unhex(concat(*hex_hashes))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns. As the final sort key, this lets a skewed key span multiple partitions."""
    return F.expr(f"xxhash64({', '.join(map(quote_identifier, df.columns))})")
