"""Schema definitions and validation for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

Schema = Mapping[str, str]

INFLUENCERS = {
    "influencer_id": "bigint",
    "languages": "array<string>",
    "interests": "array<string>",
    "age": "int",
}
POSTING_HISTORY = {
    "influencer_id": "bigint",
    "post_date": "date",
    "loaded_at": "timestamp_ntz",
}
FAN_PAGES = {
    "page_id": "bigint",
    "name": "string",
    "category": "string",
    "page_language": "string",
    "fan_count": "bigint",
}
PAGE_POSTS = {
    "post_id": "bigint",
    "page_id": "bigint",
    "name": "string",
    "message": "string",
    "created_at": "timestamp_ntz",
}
TOPIC_CORPUS = {"entry_id": "bigint", "page_id": "bigint", "message": "string"}
TOPIC_FEED = {
    "feed_id": "bigint",
    "page_id": "bigint",
    "message": "string",
    "loaded_at": "timestamp_ntz",
}
STOP_WORDS = {"word": "string", "list_name": "string"}

TABLES: Mapping[str, Schema] = {
    "influencers": INFLUENCERS,
    "posting_history": POSTING_HISTORY,
    "fan_pages": FAN_PAGES,
    "page_posts": PAGE_POSTS,
    "topic_corpus": TOPIC_CORPUS,
    "topic_feed": TOPIC_FEED,
    "stop_words": STOP_WORDS,
}

# Data tables used by the batch analyses.
DATA_TABLES = tuple(name for name in TABLES if name not in ("topic_feed", "stop_words"))

# Required columns for jobs that read catalog tables.
PROFILE_LISTS = {
    name: INFLUENCERS[name] for name in ("influencer_id", "languages", "interests")
}
DATED_POSTS = {name: POSTING_HISTORY[name] for name in ("influencer_id", "post_date")}
PAGE_LANGUAGES = {name: FAN_PAGES[name] for name in ("page_id", "page_language")}
POST_MESSAGES = {name: PAGE_POSTS[name] for name in ("post_id", "page_id", "message")}
PAGE_MESSAGES = {name: PAGE_POSTS[name] for name in ("page_id", "message")}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{column} {data_type}" for column, data_type in schema.items())


def _normalize_timestamp_type(sql_type: str) -> str:
    return sql_type.replace("timestamp_ntz", "timestamp")


def type_name(data_type: DataType) -> str:
    """Return the SQL type name, normalizing `timestamp_ntz` to `timestamp`."""
    return _normalize_timestamp_type(data_type.simpleString())


def enforce_schema(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Validate that `df` has the declared columns and types. Extra columns are allowed.

    Time-zone-aware timestamps are converted to `timestamp_ntz` in UTC, so their dates do not
    depend on the session time zone.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for column, expected_type in schema.items():
        if column not in actual_types:
            errors.append(f"{column} is missing")
        elif type_name(actual_types[column]) != _normalize_timestamp_type(
            expected_type
        ):
            errors.append(
                f"{column} is {actual_types[column].simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaError(
            f"{table_name} does not match its declared schema: {'; '.join(errors)}"
        )

    for column in schema:
        if isinstance(actual_types[column], TimestampType):
            epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
            utc_timestamp = F.timestamp_add("MICROSECOND", F.unix_micros(column), epoch)
            df = df.withColumn(column, utc_timestamp)
    return df
