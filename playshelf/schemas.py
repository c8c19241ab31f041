"""Schema definitions for the input and warehouse tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
TIMESTAMP = TimestampType()
VARIANT = VariantType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Game attributes and their data types, in column order.
ATTRIBUTE_TYPES = {
    "name": STRING,
    "genre": STRING_ARRAY,
    "tags": STRING_ARRAY,
    "positive": BIGINT,
    "negative": BIGINT,
    "developer": STRING,
    "publisher": STRING,
    "score_rank": STRING,
    "owners": STRING,
    "min_owners": BIGINT,
    "max_owners": BIGINT,
    "average_forever": BIGINT,
    "average_2weeks": BIGINT,
    "median_forever": BIGINT,
    "median_2weeks": BIGINT,
    "ccu": BIGINT,
    "price": DOUBLE,
    "initialprice": DOUBLE,
    "discount": DOUBLE,
    "languages": STRING_ARRAY,
}
NUMERIC_ATTRIBUTES = [
    name for name, data_type in ATTRIBUTE_TYPES.items() if data_type in (BIGINT, DOUBLE)
]

# Defaults for string attributes that have no value in the payload.
STRING_DEFAULTS = {"developer": "Unknown", "publisher": "Unknown", "score_rank": "N/A"}

RECORD_SCHEMA = build_schema(appid=BIGINT, **ATTRIBUTE_TYPES, load_date=DATE)
VERSION_SCHEMA = build_schema(
    appid=BIGINT, **ATTRIBUTE_TYPES, valid_from=DATE, valid_to=DATE, is_active=BOOLEAN
)

# row_id and version_id record the write order, which breaks ties between a game's rows.
RECORD_WITH_ID_SCHEMA = StructType([StructField("row_id", BIGINT), *RECORD_SCHEMA])
VERSION_WITH_ID_SCHEMA = StructType(
    [StructField("version_id", BIGINT), *VERSION_SCHEMA]
)

# File name prefix for each landing folder. The run date follows the prefix.
FILE_PREFIXES = {"raw": "games_", "processed": "games_cleaned_"}

INPUT_SCHEMAS = {
    "catalog_pages": build_schema(page_id=BIGINT, body=STRING),
    "detail_responses": build_schema(
        response_id=BIGINT,
        appid=BIGINT,
        load_date=DATE,
        fetched_at=TIMESTAMP,
        http_status=INT,
        body=STRING,
    ),
    "landed_lines": build_schema(line_id=BIGINT, file_name=STRING, line=STRING),
    "staged_games": RECORD_WITH_ID_SCHEMA,
    "game_versions": VERSION_WITH_ID_SCHEMA,
    "rec_requests": build_schema(
        request_id=BIGINT,
        requested_at=TIMESTAMP,
        game_name=STRING,
        top_n=INT,
        max_price=DOUBLE,
        min_owners=BIGINT,
    ),
    "state_lookups": build_schema(lookup_id=BIGINT, appid=BIGINT, as_of=DATE),
    "run_configs": build_schema(run_id=STRING, run_date=DATE, conf=STRING),
    "stop_words": build_schema(word=STRING),
}
