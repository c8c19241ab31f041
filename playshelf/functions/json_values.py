"""Strict parsing of loosely typed JSON.

The cleaning and loading rules distinguish a missing key from a null value and 7 from "7", and they
reject trailing content after the document. Parsing each key as a VARIANT preserves both
distinctions. To detect trailing content, the text is parsed as the array `[text, sentinel]`, whose
second element is the sentinel only if nothing follows the document. The sentinel is a hash of the
text itself, so the input cannot spoof it.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    get_json_object,
    lit,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    substring,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from playshelf.functions.columns import bind_expression, map_of
from playshelf.functions.text import SPACE
from playshelf.schemas import STRING, VARIANT, build_schema

INTEGER_PATTERN = rf"\A[{SPACE}]*([+-]?[0-9]+)[{SPACE}]*\z"
DECIMAL_PATTERN = rf"\A[{SPACE}]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[{SPACE}]*\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# In valid JSON, captures the text before the next unquoted number, then the number itself.
NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def build_variant_schema(keys: Iterable[str]) -> StructType:
    """Build a schema that reads each key as a VARIANT to preserve its JSON type."""
    return build_schema(**dict.fromkeys(keys, VARIANT))


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse the `schema` fields of `text` into a struct; null unless it is exactly one JSON object."""
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit('{"items":['), text, lit(',{"_seal":"'), sentinel, lit('"}]}'))
    items_type = ArrayType(StructType([*schema, StructField("_seal", STRING)]))

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = parsed["broken"].isNull() & (
            get(parsed["items"], 1)["_seal"] == sentinel
        )
        return when(is_valid, parsed["items"][0])

    parsed = from_json(
        wrapped, build_schema(items=items_type, broken=STRING), STRICT_JSON_OPTIONS
    )
    return bind_expression(parsed, unwrap_if_valid)


def parse_value(text: Column) -> Column:
    """Parse `text` into a variant; null unless it is exactly one JSON value of any type."""
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return when(is_valid, try_variant_get(parsed, "$[0]", "variant"))

    return bind_expression(try_parse_json(wrapped), unwrap_if_valid)


def parse_variant_map(text: Column | str) -> Column:
    """Parse a valid JSON object into a map from key to variant."""
    return from_json(text, "map<string,variant>")


def json_type(value: Column) -> Column:
    """Return a variant's type: 'string', 'number', 'boolean', 'array', 'object', 'null' or 'missing'."""
    names = {
        "STR": "string",
        "BOO": "boolean",
        "ARR": "array",
        "OBJ": "object",
        "VOI": "null",
    }
    names_by_prefix = map_of({prefix: lit(name) for prefix, name in names.items()})
    name = try_element_at(names_by_prefix, substring(schema_of_variant(value), 1, 3))
    return when(value.isNull(), "missing").otherwise(coalesce(name, lit("number")))


def parse_integer(text: Column) -> Column:
    """Parse `text` as a 64-bit integer, allowing surrounding whitespace; null if invalid."""
    return regexp_extract(text, INTEGER_PATTERN, 1).try_cast("bigint")


def _sql_property(template: str) -> property:
    return property(
        lambda field: expr(template.format(kind=field.kind_sql, text=field.text_sql))
    )


class JsonField:
    """Predicates and conversions for a JSON value, given SQL expressions for its type and text.

    Predicates never return null. Conversions return null on a type mismatch.
    """

    text = _sql_property("{text}")

    is_missing = _sql_property("{kind} = 'MISSING'")
    # Missing or null.
    is_absent = _sql_property("{kind} IN ('MISSING', 'VOID')")
    # Missing, null, false, 0, "", [] or {}.
    is_falsy = _sql_property(
        "{text} IS NULL OR IF({kind} = 'STRING', {text} = '',"
        " {text} IN ('false', '0', '0.0', '-0.0', '[]', '{{}}'))"
    )
    is_string = _sql_property("{kind} = 'STRING'")
    is_boolean = _sql_property("{kind} = 'BOOLEAN'")
    # A number with no fraction or exponent that fits in 64 bits.
    is_integer = _sql_property("{kind} = 'BIGINT'")
    is_number = _sql_property(
        "{kind} IN ('BIGINT', 'DOUBLE') OR startswith({kind}, 'DECIMAL')"
    )

    integer = _sql_property("IF({kind} = 'BIGINT', try_cast({text} AS bigint), NULL)")

    def __init__(self, kind_sql: str, text_sql: str):
        self.kind_sql = kind_sql
        self.text_sql = text_sql

    @classmethod
    def of_variant(cls, column: str) -> "JsonField":
        """Create a field from a variant column. The variant is decoded again on every use."""
        kind_sql = f"coalesce(schema_of_variant({column}), 'MISSING')"
        return cls(kind_sql, f"try_cast({column} AS string)")

    @classmethod
    def of(cls, key: str) -> "JsonField":
        """Create a field for a key already decoded by `with_decoded_keys`."""
        return cls(f"{key}_kind", f"{key}_text")

    @property
    def number(self) -> Column:
        return when(self.is_number, self.text.try_cast("double"))

    @property
    def numeric(self) -> Column:
        """The value as a double, if it is a number or a decimal string."""
        return regexp_extract(self.text, DECIMAL_PATTERN, 1).try_cast("double")

    @property
    def date(self) -> Column:
        """The value as a date, if it is a valid YYYY-MM-DD date string."""
        return when(self.text.rlike(DATE_PATTERN), self.text.try_cast("date"))

    def as_text(self, json_col: str, path: str) -> Column:
        """Return strings and numbers verbatim, and any other value as JSON text.

        Variants reformat numbers and reorder keys, so those rare values are re-read from `path`
        in the raw JSON column `json_col`. Numbers are quoted first to preserve their formatting.
        """
        quoted = regexp_replace(json_col, NEXT_NUMBER_PATTERN, '$1"$2"')
        is_lossless = (
            self.is_string | self.is_absent | (self.is_integer & (self.text != "0"))
        )
        source = when(self.is_number, quoted).otherwise(col(json_col))
        return when(is_lossless, self.text).otherwise(get_json_object(source, path))


def with_decoded_keys(df: DataFrame, struct_col: str, keys: Iterable[str]) -> DataFrame:
    """Decode `keys` from a struct of variants once, adding the columns that `JsonField.of` reads."""
    decoded_exprs = []
    for key in keys:
        source = JsonField.of_variant(f"{struct_col}.{key}")
        target = JsonField.of(key)
        decoded_exprs.append(f"{source.kind_sql} AS {target.kind_sql}")
        decoded_exprs.append(f"{source.text_sql} AS {target.text_sql}")
    return df.selectExpr("*", *decoded_exprs)
