"""Decoding, projecting and defaulting behaviour events; encoding documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.functions.text import utf8_text
from clickstar.schemas import EVENT_FIELD_NAMES, JSON_EVENT_SCHEMA, PROJECTED_FIELDS

# A local time is a date, optionally followed by a space or 'T' and a time of
# day with an optional fraction.  Zones, epoch numbers and other layouts are
# not wall times and give null.
LOCAL_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)?\z"
)

MISSING_URL = "Undefine"
MISSING_PRODUCT = "-1"
UNKNOWN_TERRITORY = -1
# Name of the field behind the event that closes its frame; events have no field like it.
SEAL = "_seal"
FRAMED_EVENT = T.ArrayType(T.StructType([*JSON_EVENT_SCHEMA.fields, T.StructField(SEAL, T.StringType())]))
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_local_time(text: Column) -> Column:
    """Wall-clock timestamp (no zone) of a local-time text, or null."""
    return F.when(text.rlike(LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parsed_event(value: Column) -> Column:
    """The event that a message value holds, or null if the value is not exactly one JSON object.

    The text is parsed as the first element of an array whose second holds a
    hash of the text, so no text can pass for the frame around it.
    """
    text = utf8_text(value)
    seal = F.xxhash64(text).cast("string")
    framed = F.concat(F.lit("["), text, F.lit(f',{{"{SEAL}":"'), seal, F.lit('"}]'))
    found = F.from_json(framed, FRAMED_EVENT, JSON_OPTIONS)
    # The filter names the parse once; naming it twice would parse the text twice.
    framed_alone = F.filter(F.array(found), lambda f: (F.size(f) == 2) & (F.get(f, F.lit(1))[SEAL] == seal))
    return F.get(F.get(framed_alone, F.lit(0)), F.lit(0))


def decode_events(messages: DataFrame, value: str = "value", raw_value: str = "raw_value") -> DataFrame:
    """Parse each message value into the 20-field behaviour event.

    The bytes are decoded as UTF-8 (invalid sequences become U+FFFD) and
    parsed as one JSON object; surrounding white space is allowed.  Text
    fields take a JSON string as is and any other JSON value as its JSON text
    (a boolean gives 'true' or 'false'); ``time_stamp`` needs a JSON integer;
    ``local_time`` must match ``LOCAL_TIME_PATTERN``; ``option`` needs an
    array of objects.  Anything else is null in that field only.  A null,
    empty or non-object value gives all fields null.  The other input columns
    are kept and the value is kept unchanged as ``raw_value``.

    The value is parsed once per message: the parse is produced by a
    one-element ``inline`` generator, so filters on event fields stay above
    it instead of being inlined into one parse per referenced field.
    """
    keep = [c for c in messages.columns if c != value]
    staged = messages.select(
        *keep, F.inline(F.array(F.struct(parsed_event(F.col(value)).alias("_event"), F.col(value).alias(raw_value))))
    )
    fields = []
    for name in EVENT_FIELD_NAMES:
        c = F.col("_event")[name]
        if name == "local_time":
            c = parse_local_time(c)
        fields.append(c.alias(name))
    return staged.select(*keep, *fields, raw_value)


def documents_as_events(docs: DataFrame) -> DataFrame:
    """Documents of the document store as events: local_time checked like a message's."""
    return docs.withColumn("local_time", parse_local_time(F.col("local_time")))


def project_events(events: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The eight fields the warehouse uses, after the ``carry`` columns."""
    return events.select(*(carry or []), *PROJECTED_FIELDS)


def fill_defaults(events: DataFrame) -> DataFrame:
    """Fixed defaults for missing URLs, product and territory.

    A null URL becomes 'Undefine' (an empty one stays empty), a null product
    '-1' and a null territory -1.
    """
    out = events
    for c in ("current_url", "referrer_url"):
        if c in events.columns:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(MISSING_URL)))
    if "product_id" in events.columns:
        out = out.withColumn("product_id", F.coalesce(F.col("product_id"), F.lit(MISSING_PRODUCT)))
    if "territory_id" in events.columns:
        out = out.withColumn(
            "territory_id", F.coalesce(F.col("territory_id"), F.lit(UNKNOWN_TERRITORY)).cast("int")
        )
    return out


def encode_documents(docs: DataFrame) -> DataFrame:
    """Each document as one JSON object text with all 20 fields: (_id, json).

    Nulls are written as explicit JSON nulls, ``time_stamp`` as a JSON
    integer, ``option`` as an array of objects and everything else as JSON
    strings.  Non-ASCII text is written as is.
    """
    return docs.select("_id", document_json().alias("json"))


def document_json() -> Column:
    """The 20 event fields of the current row as one JSON object, nulls explicit."""
    return F.to_json(F.struct(*[F.col(c) for c in EVENT_FIELD_NAMES]), {"ignoreNullFields": "false"})
