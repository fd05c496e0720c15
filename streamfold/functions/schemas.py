"""Named payload schemas.

A topic's JSON payload is parsed against a schema chosen by name, never inferred, so a
producer that adds or renames fields cannot silently change the table layout.
"""

from __future__ import annotations

from pyspark.sql import types as T

# App-store review payload, field names and types as producers publish them.
RATING_PLAYSTORE = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("author_name", T.StringType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("review_rating", T.IntegerType()),
    T.StructField("review_likes", T.IntegerType()),
    T.StructField("author_app_version", T.DecimalType(10, 0)),
    T.StructField("review_timestamp", T.StringType()),
])

# Reply payload published for a review.
REVIEW_REPLY = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("reply_text", T.StringType()),
    T.StructField("replied_at", T.StringType()),
    T.StructField("agent", T.StringType()),
])

_REGISTRY: dict[str, T.StructType] = {"rating_playstore": RATING_PLAYSTORE,
                                      "review_reply": REVIEW_REPLY}


class UnknownSchemaError(ValueError):
    """Raised when a job names a payload schema that is not registered."""


def register_schema(name: str, schema: T.StructType | str) -> T.StructType:
    """Register (or replace) a payload schema under ``name``; DDL strings are accepted."""
    struct = schema_from(schema)
    _REGISTRY[name] = struct
    return struct


def resolve_schema(name_or_schema: str | T.StructType) -> T.StructType:
    """Look up a registered schema by name; a ``StructType`` or a DDL field list (text with a
    space in it, such as ``"a STRING, b INT"``) passes through as a schema.

    Raises ``UnknownSchemaError`` for a name that is not registered, so a job can fail
    before it starts reading.
    """
    if isinstance(name_or_schema, T.StructType):
        return name_or_schema
    if name_or_schema in _REGISTRY:
        return _REGISTRY[name_or_schema]
    if any(ch.isspace() for ch in name_or_schema):
        return schema_from(name_or_schema)
    raise UnknownSchemaError(f"no payload schema registered as {name_or_schema!r}")


def schema_from(schema: T.StructType | str) -> T.StructType:
    """Turn a DDL field list such as ``"a STRING, b INT"`` into a ``StructType``."""
    if isinstance(schema, T.StructType):
        return schema
    parsed = T.DataType.fromDDL(schema)
    if not isinstance(parsed, T.StructType):
        raise ValueError(f"not a field list: {schema!r}")
    return parsed


def registered_names() -> list[str]:
    """Names of the registered payload schemas."""
    return sorted(_REGISTRY)
