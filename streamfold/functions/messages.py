"""Column-level work on message envelopes: decode, parse, flatten, stamp, and the
outbound producer-frame check.

Every function here is a projection: no shuffle, no Python evaluation, so it fuses into
the scan's stage and runs wherever the rows already are.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfold.functions.schemas import resolve_schema
from streamfold.session import stamp_column

HEADER_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
]))

# The columns a topic reader delivers, as Spark's topic connector types them.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", HEADER_TYPE),
])

# The same envelope after ``decode``: key and value as UTF-8 text.
DECODED_ENVELOPE_SCHEMA = T.StructType([
    T.StructField(f.name, T.StringType()) if f.name in ("key", "value") else f
    for f in ENVELOPE_SCHEMA.fields
])

PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

#: Name of the mark set behind a payload; new for every run, so no message can hold it.
MARK = f"end_{uuid.uuid4().hex}"

PAYLOAD_STATUSES = ("tombstone", "empty", "not_object", "type_error", "clean")


def _fresh_name(df: DataFrame, base: str) -> str:
    name, n = base, 0
    while name in df.columns:
        n += 1
        name = f"{base}_{n}"
    return name


def as_text(col: Column | str) -> Column:
    """Bytes to UTF-8 text; text and NULL pass through unchanged."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def decode(df: DataFrame, columns: tuple[str, ...] = ("key", "value")) -> DataFrame:
    """Decode binary message key and value to text, keeping every other column as is."""
    return df.select(*[as_text(c).alias(c) if c in columns else F.col(c) for c in df.columns])


class PayloadReader:
    """One JSON payload column read once: its fields, and what is wrong with it.

    JSON functions stop reading where an object ends, so the text is read as the first of two
    array elements whose second is a mark that no payload can contain. Text after the object
    then breaks the array, adds to it or cuts it off before the mark.
    """

    def __init__(self, df: DataFrame, schema, source: str, options: dict[str, str] | None = None):
        self.struct = resolve_schema(schema)
        bad, raw = _fresh_name(df, "_corrupt_record"), _fresh_name(df, "_parsed")
        # The reader takes "1,000" for a decimal, so decimals are read as text and cast here.
        read = [T.StructField(f.name, T.StringType()) if isinstance(f.dataType, T.DecimalType) else f
                for f in self.struct.fields]
        elements = T.ArrayType(T.StructType([*read, T.StructField(MARK, T.IntegerType())]))
        whole = T.StructType([T.StructField(MARK, elements), T.StructField(bad, T.StringType())])
        text = as_text(source)
        marked = F.concat(F.lit(f'{{"{MARK}":['), text, F.lit(f',{{"{MARK}":1}}]}}'))
        reader_options = {**(options or {}), "columnNameOfCorruptRecord": bad}
        self.rows = df.withColumn(raw, F.from_json(marked, whole, reader_options))
        found = F.col(f"{raw}.{MARK}")
        payload = F.get(found, F.lit(0))
        self.blank = text.isNull() | (text == "")
        self.is_object = (payload.isNotNull() & F.get(found, F.lit(1))[MARK].isNotNull()
                          & (F.size(found) == 2))
        self.values = {f.name: payload[f.name] for f in self.struct.fields}
        self.misfit = F.col(f"{raw}.{bad}").isNotNull()
        for f in self.struct.fields:
            if isinstance(f.dataType, T.DecimalType):
                given = self.values[f.name]
                self.values[f.name] = F.when(given.rlike(PLAIN_NUMBER), given.try_cast(f.dataType))
                self.misfit = self.misfit | (given.isNotNull() & self.values[f.name].isNull())


def parse(df: DataFrame, schema, *, source: str = "value", into: str = "payload",
          flag: str | None = "corrupt", keep_source: bool = True,
          options: dict[str, str] | None = None) -> DataFrame:
    """Parse a JSON text (or bytes) column against a schema, keeping every row.

    ``schema`` is a registered name, a ``StructType`` or a DDL string. The parsed struct goes to
    ``into``. Permissive rules: unknown fields are ignored, a field whose value does not fit
    its type becomes NULL while the others still fill, and input that is not a JSON object
    gives a struct of NULL fields. NULL or empty input gives a NULL struct. When ``flag`` is
    set, a boolean column of that name says whether the input was non-empty and either not an
    object or held a mistyped field. An object with anything after it is no object, and text
    counts as a decimal only if it is a plain number. ``options`` go to the JSON reader
    (timestamp formats...).
    """
    reader = PayloadReader(df, schema, source, options)
    fields = [F.when(reader.is_object, value).alias(name) for name, value in reader.values.items()]
    payload = F.when(reader.blank, F.lit(None).cast(reader.struct)).otherwise(F.struct(*fields))
    cols = [F.col(c) for c in df.columns if keep_source or c != source]
    cols.append(payload.alias(into))
    if flag:
        corrupt = F.when(reader.blank, F.lit(False)).otherwise(~reader.is_object | reader.misfit)
        cols.append(corrupt.alias(flag))
    return reader.rows.select(*cols)


def settled(column: Column) -> Column:
    """The value of ``column``, computed once for each row whatever filters on it follow.

    Spark moves a later filter below the parsing it depends on and parses again for every
    mention of a field. No filter crosses the one-element ``explode`` used here. A select takes
    one such column.
    """
    return F.explode(F.array(column))


def computed_once(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` so that they are all ``settled``."""
    return df.select(settled(F.struct(*columns)).alias("_row")).select("_row.*")


def flatten(df: DataFrame, struct_col: str = "payload", keep: tuple[str, ...] = ("key",)) -> DataFrame:
    """Keep the ``keep`` columns, then lift the struct's fields to top level in schema order.

    A field that shares its name with a kept column is an error rather than a silent
    duplicate.
    """
    fields = df.schema[struct_col].dataType.fieldNames()
    clash = set(fields) & set(keep)
    if clash:
        raise ValueError(f"payload fields {sorted(clash)} collide with kept columns")
    return df.select(*keep, *[F.col(f"{struct_col}.{f}").alias(f) for f in fields])


def stamp(df: DataFrame, name: str = "current_timestamp", at: datetime | None = None) -> DataFrame:
    """Append a load-time column: the query's processing time, or ``at`` when given.

    Processing time is fixed once per query (once per micro-batch in a stream), so every
    row written together carries the same value.
    """
    return df.withColumn(name, stamp_column(at))


def payload_status(df: DataFrame, schema, *, source: str = "value", into: str = "status") -> DataFrame:
    """Classify every message as tombstone, empty, not_object, type_error or clean.

    ``not_object``: non-empty input that is not a JSON object (junk, truncated, an array, a
    bare string or ``null``). ``type_error``: a JSON object with a field that does not fit
    the schema. Unknown fields do not make a message unclean.
    """
    reader = PayloadReader(df, schema, source)
    status = (F.when(as_text(source).isNull(), "tombstone")
              .when(reader.blank, "empty")
              .when(~reader.is_object, "not_object")
              .when(reader.misfit, "type_error")
              .otherwise("clean"))
    return reader.rows.select(*df.columns, status.alias(into))


#: Columns a topic writer takes: for every type each may arrive in, the type it is written in.
OUTBOUND_TYPES = {
    "value": {"string": "string", "binary": "binary"},
    "key": {"string": "string", "binary": "binary"},
    "topic": {"string": "string"},
    "partition": {"int": "int", "bigint": "int"},
    "headers": {HEADER_TYPE.simpleString(): HEADER_TYPE.simpleString()},
}


class ProducerFrameError(ValueError):
    """A DataFrame does not fit the outbound topic envelope."""


def producer_frame(df: DataFrame) -> DataFrame:
    """The frame in the types a topic writer expects; rows are untouched and none is read.

    Raises ``ProducerFrameError`` for the first column that has no place in ``OUTBOUND_TYPES``,
    ``value`` before all others, as every frame needs one. Names are case-sensitive.
    """
    found = {"value": None} | {name: kind for name, kind in df.dtypes}
    written = {name: OUTBOUND_TYPES.get(name, {}).get(kind) for name, kind in found.items()}
    misfit = next((name for name, kind in written.items() if kind is None), None)
    if misfit is not None:
        fault = ("is a required column" if found[misfit] is None
                 else f"has type {found[misfit]}" if misfit in OUTBOUND_TYPES
                 else "is not a topic envelope column")
        raise ProducerFrameError(f"{misfit} {fault}")
    return df.select([F.col(name).cast(written[name]).alias(name) for name in df.columns])
