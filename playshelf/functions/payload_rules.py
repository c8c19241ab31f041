"""Rules for converting detail payload fields into typed game attributes."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    isnull,
    lit,
    lower,
    map_keys,
    replace,
    sort_array,
    split_part,
    transform,
    when,
)

from playshelf.functions.json_values import JsonField, parse_integer
from playshelf.functions.text import split_comma_list
from playshelf.schemas import STRING_DEFAULTS

# Payload keys, grouped by conversion rule.
COUNT_KEYS = (
    "positive",
    "negative",
    "average_forever",
    "average_2weeks",
    "median_forever",
    "median_2weeks",
    "ccu",
)
PRICE_KEYS = ("price", "initialprice")
SCALAR_KEYS = (
    "name",
    "genre",
    "languages",
    "owners",
    "discount",
    *STRING_DEFAULTS,
    *COUNT_KEYS,
    *PRICE_KEYS,
)

# The source API's label for a zero price, and its separator for the `owners` range.
FREE_PRICE = "Free to Play"
OWNERS_SEPARATOR = " .. "


@dataclass(frozen=True)
class Conversion:
    """The attributes derived from one payload key, and the condition that flags it as malformed.

    `malformed` may reference those attributes by name.
    """

    attributes: dict[str, Column]
    malformed: Column | None = None


def build_conversions(json_col: str, root_path: str) -> dict[str, Conversion]:
    """Build the conversion for each key of the `payload` struct. `SCALAR_KEYS` must be decoded first.

    The raw payload is at JSON path `root_path` in the column `json_col`.
    """

    def get_text(key: str) -> Column:
        return JsonField.of(key).as_text(json_col, f"{root_path}.{key}")

    return {
        "name": Conversion({"name": get_text("name")}),
        "genre": _convert_list("genre", keep_empty_items=True),
        "languages": _convert_list("languages", keep_empty_items=False),
        "tags": _convert_tags(),
        "owners": _convert_owners(),
        "discount": _convert_discount(),
        **{key: _convert_text(key, get_text(key)) for key in STRING_DEFAULTS},
        **{key: _count(key) for key in COUNT_KEYS},
        **{key: _convert_price(key) for key in PRICE_KEYS},
    }


def _convert_text(key: str, text: Column) -> Conversion:
    return Conversion(
        {key: when(JsonField.of(key).is_falsy, STRING_DEFAULTS[key]).otherwise(text)}
    )


def _count(key: str) -> Conversion:
    """Convert a count field. A missing key defaults to 0, but an explicit null stays null."""
    field = JsonField.of(key)
    value = when(field.is_missing, 0).otherwise(field.integer)
    return Conversion({key: value}, ~(field.is_integer | field.is_absent))


def _convert_price(key: str) -> Conversion:
    field = JsonField.of(key)
    is_free = field.is_absent | (field.text == FREE_PRICE)
    return Conversion(
        {key: when(is_free, 0.0).otherwise(field.numeric / 100)}, isnull(key)
    )


def _convert_discount() -> Conversion:
    field = JsonField.of("discount")
    value = when(field.is_falsy, 0.0).otherwise(field.numeric)
    return Conversion({"discount": value}, isnull("discount"))


def _convert_list(key: str, keep_empty_items: bool) -> Conversion:
    field = JsonField.of(key)
    items = split_comma_list(field.text)
    if not keep_empty_items:
        items = array_remove(items, "")
    value = when(field.is_falsy, array()).otherwise(items)
    return Conversion({key: value}, ~(field.is_string | field.is_falsy))


def _convert_tags() -> Conversion:
    """Lowercase, deduplicate and sort tags so that the same set is never detected as a change."""
    votes_by_tag = col("payload.tags").try_cast("map<string,variant>")
    tags = transform(map_keys(votes_by_tag), lambda tag: lower(tag))
    return Conversion({"tags": coalesce(sort_array(array_distinct(tags)), array())})


def _convert_owners() -> Conversion:
    """Parse a range like '20,000 .. 50,000' into its bounds. A single number is used for both."""
    field = JsonField.of("owners")
    raw_range = when(field.is_missing, "0").when(field.is_string, field.text)
    range_text = replace(raw_range, lit(","))
    separator = lit(OWNERS_SEPARATOR)
    upper_index = when(range_text.contains(separator), 2).otherwise(1)
    attributes = {
        "owners": field.text,
        "min_owners": parse_integer(split_part(range_text, separator, lit(1))),
        "max_owners": parse_integer(split_part(range_text, separator, upper_index)),
    }
    return Conversion(attributes, isnull("min_owners") | isnull("max_owners"))
