"""Decoding of change-data-capture envelopes carried as JSON in topic messages.

An envelope holds ``before`` and ``after`` row images, a ``source`` block, ``op`` (r snapshot read,
c create, u update, d delete), ``ts_ms`` and ``transaction``. Decoding is ``from_json`` with a fixed schema
in permissive mode: field names match case-sensitively, a value that is null, malformed or wrapped in
another object decodes to nulls, and a field of the wrong JSON type (a quoted number where an integer is
expected, a bare number as ``op`` or ``DATA_REF``) decodes to null without affecting its neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.functions.columns import decode_text, epoch_millis, epoch_millis_to_timestamp

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Row images of the two stream tables: the base table and its widened form with COL3 and COL4.
BASE_COLUMNS = ("COL1", "COL2")
WIDENED_COLUMNS = ("COL1", "COL2", "COL3", "COL4")

# The 17 fields of the envelope's source block, in order.
SOURCE_FIELDS = ("version", "connector", "name", "ts_ms", "snapshot", "db", "sequence", "schema", "table",
                 "txId", "scn", "commit_scn", "lcr_position", "rs_id", "ssn", "redo_thread", "user_name")
_SOURCE_LONGS = {"ts_ms", "ssn", "redo_thread"}


def row_image_schema(columns: Sequence[str] = WIDENED_COLUMNS) -> T.StructType:
    """``ID`` as a JSON integer, the payload columns and ``DATA_REF`` (epoch-millisecond text)."""
    fields = [T.StructField("ID", T.LongType())]
    fields += [T.StructField(c, T.StringType()) for c in columns]
    fields.append(T.StructField("DATA_REF", T.StringType()))
    return T.StructType(fields)


ENVELOPE_PARTS = ("before", "after", "source", "op", "ts_ms", "transaction")
# The parts most jobs read; the source block and counters are parsed only when asked for.
CHANGE_PARTS = ("before", "after", "op")


def envelope_schema(columns: Sequence[str] = WIDENED_COLUMNS, parts: Sequence[str] = ENVELOPE_PARTS) -> T.StructType:
    """The typed envelope (or the listed top-level ``parts`` of it). Millisecond counters are longs, so
    they are never misread as seconds."""
    image = row_image_schema(columns)
    source = T.StructType([
        T.StructField(f, T.LongType() if f in _SOURCE_LONGS else T.StringType()) for f in SOURCE_FIELDS
    ])
    types = {"before": image, "after": image, "source": source, "op": T.StringType(), "ts_ms": T.LongType(),
             "transaction": T.StringType()}
    return T.StructType([T.StructField(p, types[p]) for p in ENVELOPE_PARTS if p in parts])


#: Fields that count only as JSON text, not as numbers or other values.
TEXT_FIELDS = ("op", "DATA_REF")
#: Single quotes and NaN are no JSON: a message with them is malformed.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parsed_schema(schema: T.StructType) -> T.StructType:
    """``schema`` with the fields that must be JSON text as variants, which remember the type they had."""
    def parsed(field: T.StructField) -> T.StructField:
        if isinstance(field.dataType, T.StructType):
            return T.StructField(field.name, _parsed_schema(field.dataType))
        return T.StructField(field.name, T.VariantType() if field.name in TEXT_FIELDS else field.dataType)

    return T.StructType([parsed(field) for field in schema])


def _checked(value: Column, schema: T.StructType) -> Column:
    """The parsed struct in the types of ``schema``; a text field that held another type becomes null."""
    def checked(field: T.StructField) -> Column:
        got = value[field.name]
        if isinstance(field.dataType, T.StructType) and any(name in TEXT_FIELDS for name in field.dataType.fieldNames()):
            got = F.when(got.isNotNull(), _checked(got, field.dataType))
        elif field.name in TEXT_FIELDS:
            got = F.when(F.schema_of_variant(got) == "STRING", got.cast("string"))
        return got.alias(field.name)

    return F.struct(*[checked(field) for field in schema])


def with_object(df: DataFrame, text: Column, schema: T.StructType, name: str,
                finish: Callable[[Column], Column] = lambda message: message) -> DataFrame:
    """Add the JSON object in ``text``, after ``finish``, as column ``name``; null for a text that isn't one whole object.

    Spark's parser ignores what follows the first object. So the text is read as the only element of an array that
    another field follows: text after the object breaks that document, and a second object makes the array longer.

    Each text is parsed exactly once. A lambda over one element keeps the parse from being repeated for every field,
    and a generator's output (a one-element ``explode``) cannot be inlined into the filters that follow.
    """
    document = T.StructType([T.StructField("message", T.ArrayType(schema)), T.StructField("complete", T.IntegerType())])
    parsed = F.from_json(F.concat(F.lit('{"message":['), text, F.lit('],"complete":1}')), document, STRICT_JSON)
    whole = lambda found: F.when((found.complete == 1) & (F.size(found.message) == 1),
                                 F.get(F.transform(found.message, lambda m: F.when(m.isNotNull(), finish(m))), F.lit(0)))
    return df.select("*", F.explode(F.transform(F.array(parsed), whole)).alias(name))


def with_envelope(df: DataFrame, columns: Sequence[str] = WIDENED_COLUMNS, name: str = "msg",
                  parts: Sequence[str] = CHANGE_PARTS) -> DataFrame:
    """Add the decoded envelope (its ``parts``) as column ``name``; null where the value isn't one whole JSON object."""
    schema = envelope_schema(columns, parts)
    return with_object(df, decode_text("value"), _parsed_schema(schema), name, lambda message: _checked(message, schema))


def message_id(msg: str = "msg") -> Column:
    """The row key a message is about: ``after.ID``, or ``before.ID`` for a delete; null unless a JSON integer."""
    return F.when(F.col(f"{msg}.op") == "d", F.col(f"{msg}.before.ID")).otherwise(F.col(f"{msg}.after.ID"))


def after_data_ref(msg: str = "msg") -> Column:
    """``after.DATA_REF`` as a whole-second UTC timestamp (null unless epoch-millisecond text)."""
    return epoch_millis_to_timestamp(F.col(f"{msg}.after.DATA_REF"))


def after_data_ref_millis(msg: str = "msg") -> Column:
    return epoch_millis(F.col(f"{msg}.after.DATA_REF"))


def after_image(msg: str = "msg", columns: Sequence[str] = BASE_COLUMNS) -> list[Column]:
    """The typed after-image columns ``id, col1.., data_ref`` of one log row (without the load stamp)."""
    out = [F.col(f"{msg}.after.ID").alias("id")]
    out += [F.col(f"{msg}.after.{c}").alias(c.lower()) for c in columns]
    out.append(after_data_ref(msg).alias("data_ref"))
    return out


def is_json_object(text: Column) -> Column:
    """True when the text is one whole JSON object (false for arrays, scalars, malformed text and text after the object)."""
    parsed = F.from_json(F.concat(F.lit('{"message":['), text, F.lit('],"complete":1}')),
                         "message array<struct<`` variant>>, complete int", STRICT_JSON)
    return F.coalesce((parsed.complete == 1) & (F.size(parsed.message) == 1) & parsed.message[0].isNotNull(), F.lit(False))
