"""Validate the detail service's responses and flatten their payloads into typed records."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get_json_object,
    isnotnull,
    isnull,
    size,
    when,
)

from playshelf.functions.columns import true_condition_names, prevent_filter_pushdown
from playshelf.functions.json_values import (
    JsonField,
    parse_object,
    parse_value,
    build_variant_schema,
    with_decoded_keys,
)
from playshelf.functions.payload_rules import SCALAR_KEYS, build_conversions
from playshelf.schemas import ATTRIBUTE_TYPES

# The appid that the service returns for ids that are not games.
PLACEHOLDER_APPID = 999999
MIN_HTTP_ERROR_STATUS = 400

PAYLOAD_KEYS = ("appid", "tags", *SCALAR_KEYS)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate redelivered responses by `response_id`."""
    return responses.dropDuplicates(["response_id"])


def classify_payload(json_col: str, root_path: str) -> Column:
    """Classify the parsed `payload` struct as 'empty', 'placeholder' or 'valid'.

    The raw payload is read from the JSON path `root_path` of the column `json_col`.
    """
    has_no_keys = isnull("payload.appid") & (
        get_json_object(json_col, root_path) == "{}"
    )
    is_placeholder = JsonField.of_variant("payload.appid").number == PLACEHOLDER_APPID
    return (
        when(has_no_keys, "empty")
        .when(is_placeholder, "placeholder")
        .otherwise("valid")
    )


def with_verdict(responses: DataFrame, keys: Iterable[str] = ("appid",)) -> DataFrame:
    """Parse `keys` from each body into a `payload` struct and add the validation `verdict`.

    Each body is parsed once. Only non-object bodies are parsed again, to classify the failure.
    """
    body = col("body")
    succeeded = col("http_status") < MIN_HTTP_ERROR_STATUS
    verdict = (
        when(isnotnull("payload"), classify_payload("body", "$"))
        .when(succeeded.isNull() | ~succeeded, "http_error")
        .when(parse_value(body).isNull(), "unparseable")
        .otherwise("not_object")
    )
    payload = parse_object(when(succeeded, body), build_variant_schema(keys))
    return responses.withColumn("payload", payload).withColumn(
        "verdict", prevent_filter_pushdown(verdict)
    )


def with_attributes(
    payloads: DataFrame, json_col: str = "body", root_path: str = "$"
) -> DataFrame:
    """Replace `payload` with typed attributes and `malformed`, the keys that failed conversion."""
    rules = build_conversions(json_col, root_path)
    attributes = {
        name: value
        for rule in rules.values()
        for name, value in rule.attributes.items()
    }
    error_flags = {
        key: rule.malformed for key, rule in rules.items() if rule.malformed is not None
    }
    passthrough = [name for name in payloads.columns if name != "payload"]
    return (
        with_decoded_keys(payloads, "payload", SCALAR_KEYS)
        .withColumns(attributes)
        .select(
            *passthrough,
            *ATTRIBUTE_TYPES,
            prevent_filter_pushdown(true_condition_names(error_flags)).alias(
                "malformed"
            )
        )
    )


def flatten(responses: DataFrame) -> DataFrame:
    """Add `verdict`, the attributes, `malformed` and `is_clean` to every response, in one pass."""
    is_valid = col("verdict") == "valid"
    classified = with_verdict(responses, PAYLOAD_KEYS)
    # Convert only valid payloads; placeholders are common and would waste work.
    converted = with_attributes(
        classified.withColumn("payload", when(is_valid, col("payload")))
    )
    return converted.withColumn("is_clean", is_valid & (size("malformed") == 0))


def keep_rejected_bodies_only(flattened: DataFrame) -> DataFrame:
    """Null out `body` on clean rows, as it is only needed to diagnose rejections."""
    return flattened.withColumn("body", when(~col("is_clean"), col("body")))


def get_valid_payloads_with_name(responses: DataFrame) -> DataFrame:
    """Return responses with a valid payload, even if some fields are malformed, adding `name`."""
    valid = with_verdict(responses, ("appid", "name")).filter(col("verdict") == "valid")
    return valid.withColumn(
        "name", JsonField.of_variant("payload.name").as_text("body", "$.name")
    )


def get_rejected_payloads(flattened: DataFrame) -> DataFrame:
    """Return the rejected responses with their bodies and rejection reasons."""
    malformed = when(col("verdict") == "valid", col("malformed")).otherwise(array())
    return flattened.filter(~col("is_clean")).select(
        "response_id",
        "appid",
        "load_date",
        "verdict",
        malformed.alias("malformed"),
        "body",
    )
