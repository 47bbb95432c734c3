"""Message-broker records: parsing and validating JSON payloads.

Records carry ``topic``, ``kafka_partition``, ``kafka_offset``, ``broker_ts``,
``msg_key`` and a JSON ``payload``. Payloads are parsed against a declared
shape (a JSON object of named fields read as text), then each field is
validated with Spark expressions; nothing is parsed row-by-row in Python.

A user_activity record is rejected with the first reason that applies:
``malformed`` (payload NULL or not a JSON object), ``missing_field`` (a
required field absent or JSON null) or ``bad_value`` (a required field that
cannot be used).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.text import ACTIONS, normalized_action

USER_ACTIVITY = "user_activity"
SONG_METADATA = "song_metadata"
ARTIST_METADATA = "artist_metadata"

LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# Payloads are read as an object of text values: numbers keep their JSON
# text, strings their content, nested values their JSON text.
PAYLOAD_SHAPE = T.MapType(T.StringType(), T.StringType())

REQUIRED_ACTIVITY_FIELDS = ("event_id", "user_id", "song_id", "event_ts", "action")

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"

EVENT_COLUMNS = ("event_id", "event_ts", "user_id", "song_id", "action", "device", "ms_played")


def parse_payload(col: str = "payload") -> Column:
    """The payload's fields; NULL unless it is exactly one JSON object. Read
    as the only element of an array, text after the object makes it invalid."""
    alone = F.from_json(F.concat(F.lit("["), F.col(col), F.lit("]")), T.ArrayType(PAYLOAD_SHAPE))
    return F.when(F.size(alone) == 1, alone[0])


def _quoted(field: str, payload: str = "payload") -> Column:
    """True when the object's own ``field`` holds a JSON string (rather than a number)."""
    value = F.try_variant_get(F.try_parse_json(F.col(payload)), f"$.{field}", "variant")
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def json_integer(fields: Column, name: str, payload: str = "payload") -> Column:
    """The field as a bigint when it is a JSON integer or a string of digits."""
    text = fields[name]
    ok = F.when(_quoted(name, payload), text.rlike(r"^[0-9]+$")).otherwise(text.rlike(r"^-?[0-9]+$"))
    return F.when(ok, text.try_cast("bigint"))


# ISO-8601 date and time with a zone designator (Z or an offset).
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def json_instant(fields: Column, name: str, payload: str = "payload") -> Column:
    """ISO-8601 text with a zone, or an integer of epoch milliseconds."""
    text = fields[name]
    millis = F.when(~_quoted(name, payload) & text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))
    iso = F.when(text.rlike(ISO_WITH_ZONE), text.try_cast("timestamp"))
    return F.coalesce(F.when(millis.isNotNull(), F.timestamp_millis(millis)), iso)


def validate_activity(records: DataFrame) -> DataFrame:
    """user_activity records with typed event columns and a ``reason``
    (NULL for valid records). Broker columns pass through."""
    f = parse_payload()
    parsed = records.withColumn("__f", f)
    fields = F.col("__f")
    typed = {
        "event_id": json_integer(fields, "event_id"),
        "user_id": json_integer(fields, "user_id"),
        "song_id": json_integer(fields, "song_id"),
        "event_ts": json_instant(fields, "event_ts"),
        "action": normalized_action(fields["action"]),
        "device": fields["device"],
        "ms_played": json_integer(fields, "ms_played"),
    }
    parsed = parsed.withColumns(typed)
    missing = None
    for name in REQUIRED_ACTIVITY_FIELDS:
        cond = fields[name].isNull()
        missing = cond if missing is None else (missing | cond)
    bad = (F.col("event_id").isNull() | F.col("user_id").isNull() | F.col("song_id").isNull()
           | F.col("event_ts").isNull() | ~F.col("action").isin(*ACTIONS))
    reason = (F.when(fields.isNull(), F.lit(MALFORMED))
              .when(missing, F.lit(MISSING_FIELD))
              .when(bad, F.lit(BAD_VALUE)))
    return parsed.withColumn("reason", reason).drop("__f")


def activity_records(log: DataFrame) -> DataFrame:
    return log.where(F.col("topic") == USER_ACTIVITY)


# ---- catalogue metadata -------------------------------------------------------

SONG_FIELDS = ("song_id", "song_title", "artist_id", "genre", "duration_sec")
ARTIST_FIELDS = ("artist_id", "artist_name", "country")


def _version(fields: Column) -> Column:
    return json_integer(fields, "version")


def song_updates(log: DataFrame) -> DataFrame:
    """song_metadata records as raw song rows (text fields) with ``version``;
    records that are not JSON objects or lack an integer version are dropped.
    ``updated_ts`` is the broker time."""
    recs = log.where(F.col("topic") == SONG_METADATA).withColumn("__f", parse_payload())
    out = recs.select(
        *[F.col("__f")[c].alias(c) for c in SONG_FIELDS],
        F.col("broker_ts").alias("updated_ts"),
        _version(F.col("__f")).alias("version"),
        "kafka_partition", "kafka_offset")
    return out.where(F.col("version").isNotNull())


def artist_updates(log: DataFrame) -> DataFrame:
    """artist_metadata records as raw artist rows with ``version``."""
    recs = log.where(F.col("topic") == ARTIST_METADATA).withColumn("__f", parse_payload())
    out = recs.select(
        *[F.col("__f")[c].alias(c) for c in ARTIST_FIELDS],
        F.col("broker_ts").alias("updated_ts"),
        _version(F.col("__f")).alias("version"),
        "kafka_partition", "kafka_offset")
    return out.where(F.col("version").isNotNull())


# ---- what payloads hold -------------------------------------------------------

def _json_type(value: Column) -> Column:
    """JSON type of a variant. Spark names numbers by their width, and nested types with all they hold."""
    name = F.schema_of_variant(value)
    return (F.when(name == "STRING", "string").when(name == "BOOLEAN", "boolean").when(name == "VOID", "null")
            .when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array").otherwise("number"))


def payload_fields(log: DataFrame) -> DataFrame:
    """One row per record and top-level field of its payload: ``topic``, ``broker_ts``, ``field`` and ``json_type``.
    Records whose payload isn't exactly one JSON object have no row; neither has an empty object.

    Payloads are read as VARIANT, whatever fields they have. A VARIANT can't name a field twice, so
    the rare payloads that do are read as text values, and their types are told from how the text looks."""
    spark = log.sparkSession
    alone = F.concat(F.lit("["), F.col("payload"), F.lit("]"))  # as the only element of an array, nothing can follow the object
    parsed = log.select("topic", "broker_ts", "payload", F.try_parse_json(alone).alias("whole"))
    first, second = (F.try_variant_get("whole", f"$[{i}]", "variant") for i in (0, 1))
    objects = (parsed.where(F.col("whole").isNotNull() & second.isNull()).select("topic", "broker_ts", first.alias("object"))
               .where(F.schema_of_variant("object").startswith("OBJECT")))
    fields = (objects.lateralJoin(spark.tvf.variant_explode(F.col("object").outer()))
              .select("topic", "broker_ts", F.col("key").alias("field"), _json_type(F.col("value")).alias("json_type")))

    texts = F.from_json(alone, T.ArrayType(PAYLOAD_SHAPE), {"allowSingleQuotes": "false"})
    value = F.col("texts")[0][F.col("field")]
    quoted = F.expr(r"""payload rlike concat('"\\Q', field, '\\E"\\s*:\\s*"')""")
    look = (F.when(quoted, "string").when(value.isNull(), "null").when(value.startswith("{"), "object").when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean").otherwise("number"))
    repeated = (parsed.where(F.col("whole").isNull() & F.col("payload").isNotNull()).select("topic", "broker_ts", "payload", texts.alias("texts"))
                .where(F.size("texts") == 1).withColumn("field", F.explode(F.array_distinct(F.map_keys(F.col("texts")[0]))))
                .select("topic", "broker_ts", "field", look.alias("json_type")))
    return fields.union(repeated)
