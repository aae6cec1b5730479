"""Parse raw topic records into the typed silver table.

A record is valid when its value, read as UTF-8, is a JSON object whose
``login.uuid`` is not NULL.  Valid records are flattened into 27 typed columns
and stamped with the record time (ingest) and the micro-batch clock
(processing).  Invalid records are dropped here; ``rejected_messages`` keeps
them with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.columns import street_info

S = T.StringType()
I = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# The declared customer record.  Field names are matched case-sensitively;
# members outside this schema are ignored by the parse.
PAYLOAD_SCHEMA = _struct(
    ("gender", S),
    ("name", _struct(("title", S), ("first", S), ("last", S))),
    (
        "location",
        _struct(
            ("street", _struct(("number", I), ("name", S))),
            ("city", S),
            ("state", S),
            ("country", S),
            ("postcode", S),
            ("coordinates", _struct(("latitude", S), ("longitude", S))),
            ("timezone", _struct(("offset", S), ("description", S))),
        ),
    ),
    ("email", S),
    ("login", _struct(("uuid", S))),
    ("dob", _struct(("date", S), ("age", I))),
    ("registered", _struct(("date", S), ("age", I))),
    ("phone", S),
    ("cell", S),
    ("id", _struct(("name", S), ("value", S))),
    ("picture", _struct(("large", S), ("medium", S), ("thumbnail", S))),
    ("nat", S),
)

# Enough of the record for jobs that need its key alone.
KEY_SCHEMA = _struct(("login", _struct(("uuid", S))))

# Silver columns in table order, with the payload path each one reads.
SILVER_MAPPING: list[tuple[str, str | None]] = [
    ("gender", "gender"),
    ("title", "name.title"),
    ("first_name", "name.first"),
    ("last_name", "name.last"),
    ("street_info", None),
    ("city", "location.city"),
    ("state", "location.state"),
    ("country", "location.country"),
    ("postcode", "location.postcode"),
    ("latitude", "location.coordinates.latitude"),
    ("longitude", "location.coordinates.longitude"),
    ("timezone_offset", "location.timezone.offset"),
    ("timezone_description", "location.timezone.description"),
    ("email", "email"),
    ("user_id", "login.uuid"),
    ("birth_date", "dob.date"),
    ("age", "dob.age"),
    ("registered_date", "registered.date"),
    ("registered_age", "registered.age"),
    ("phone_number", "phone"),
    ("cell_number", "cell"),
    ("id_name", "id.name"),
    ("id_value", "id.value"),
    ("picture_large", "picture.large"),
    ("picture_medium", "picture.medium"),
    ("picture_thumbnail", "picture.thumbnail"),
    ("nationality", "nat"),
]

SILVER_COLUMNS = [name for name, _ in SILVER_MAPPING] + ["injection_timestamp", "processing_timestamp"]

# Lineage kept next to the silver columns: where the record came from and which
# micro-batch read it.  Tie-breaks and batch-wise folds need them.
LINEAGE_COLUMNS = ["topic", "partition", "offset", "batch_id"]

# Payload paths that hold an integer; anything but a JSON integer becomes NULL.
INTEGER_PATHS = ["location.street.number", "dob.age", "registered.age"]
# Payload paths holding decimal text that the silver table reads as a number.
NUMERIC_TEXT_PATHS = ["location.coordinates.latitude", "location.coordinates.longitude"]
# A cast alone would also read type suffixes and hexadecimal floats.
DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def decode_payload(value: Column | str = "value", schema: T.StructType = PAYLOAD_SCHEMA) -> Column:
    """Binary (or text) value -> payload struct; a non-object or empty value gives a struct of NULLs or NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return F.from_json(v.cast("string"), schema, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})


def is_object(text: Column) -> Column:
    """True when the text holds one complete JSON object (text after it is ignored).

    The permissive record parse keeps the fields it read before a syntax error,
    so a truncated record can still show a key; this check rejects it.  Text with
    single quotes is not JSON.
    """
    return F.from_json(text, "map<string, string>", {"allowSingleQuotes": "false"}).isNotNull()


def is_valid(payload: Column, complete: Column) -> Column:
    """A record is kept when it is a complete JSON object with a non-NULL ``login.uuid``."""
    return complete & payload.getField("login").getField("uuid").isNotNull()


def rejection_reason(value: Column | str = "value") -> Column:
    """Why a record fails validation: 'empty', 'not_object' or 'missing_key'; NULL when it is valid."""
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    key = decode_payload(v, KEY_SCHEMA).getField("login").getField("uuid")
    return (
        F.when(v.isNull() | (F.length(v) == 0), F.lit("empty"))
        .when(~is_object(text), F.lit("not_object"))
        .when(key.isNull(), F.lit("missing_key"))
    )


def decoded_records(messages: DataFrame, keep: list[str], schema: T.StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """Decode each value once: columns ``keep`` plus ``_p`` (payload struct) and ``_obj`` (complete object).

    The decode sits in a generator so that the optimizer cannot duplicate the
    JSON parse into every later reference.  The generator also hides which fields
    are used, so jobs that need few of them pass a smaller ``schema``.
    """
    text = F.col("value").cast("string")
    d = F.struct(decode_payload(F.col("value"), schema).alias("p"), is_object(text).alias("obj"))
    out = messages.select(*keep, F.explode(F.array(d)).alias("_d"))
    return out.select(*keep, F.col("_d.p").alias("_p"), F.col("_d.obj").alias("_obj"))


def _leaf(payload: Column | str, path: str) -> Column:
    if isinstance(payload, str):
        return F.col(f"{payload}.{path}")
    c = payload
    for part in path.split("."):
        c = c.getField(part)
    return c


def decimal_number(text: Column) -> Column:
    """Decimal text as a number; NULL if it is anything else."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def flatten_payload(payload: Column | str) -> list[Column]:
    """The 27 silver columns read from a decoded payload (a struct column or its name)."""
    out = []
    for name, path in SILVER_MAPPING:
        if name == "street_info":
            c = street_info(_leaf(payload, "location.street.number"), _leaf(payload, "location.street.name"))
        elif path in NUMERIC_TEXT_PATHS:
            c = decimal_number(_leaf(payload, path))
        else:
            c = _leaf(payload, path)
        out.append(c.alias(name))
    return out


def _bin_of(offset_sql: str, width: int) -> Column:
    """Integer offset bin (offsets are non-negative), exact for any 64-bit offset."""
    return F.expr(f"({offset_sql}) div {int(width)}")


def assign_batches(records: DataFrame, offsets_log: DataFrame, bin_width: int | None = None) -> DataFrame:
    """Attach ``batch_id`` and ``batch_time`` from the stream's offset log.

    A record belongs to the log range ``[start_offset, end_offset)`` of its
    topic and partition.  This is a range join; instead of a broadcast (the log
    grows with the stream) or a nested loop, both sides are cut into offset
    bins of ``bin_width``: each range is exploded into the bins it touches and
    the join becomes an equi-join on ``(topic, partition, bin)`` followed by
    the range test.  With the bin near the mean range length each record meets
    about two candidate ranges, and the join shuffles both sides evenly however
    few topic partitions there are.  Records in no range keep NULLs.
    """
    log = offsets_log.where(F.col("end_offset") > F.col("start_offset"))
    if bin_width is None:
        mean_len = log.agg(F.avg(F.col("end_offset") - F.col("start_offset"))).first()[0]
        bin_width = max(1, int(mean_len or 1))
    ranges = log.select(
        F.col("topic").alias("_topic"),
        F.col("partition").alias("_partition"),
        F.explode(F.sequence(_bin_of("start_offset", bin_width), _bin_of("end_offset - 1", bin_width))).alias("_bin"),
        "start_offset",
        "end_offset",
        "batch_id",
        "batch_time",
    )
    keyed = records.withColumn("_bin", _bin_of("offset", bin_width))
    cond = (
        (keyed["topic"] == ranges["_topic"])
        & (keyed["partition"] == ranges["_partition"])
        & (keyed["_bin"] == ranges["_bin"])
        & (keyed["offset"] >= ranges["start_offset"])
        & (keyed["offset"] < ranges["end_offset"])
    )
    joined = keyed.join(ranges, cond, "left")
    return joined.select(*[keyed[c] for c in records.columns], ranges["batch_id"], ranges["batch_time"])


def parse_records(
    messages: DataFrame,
    offsets_log: DataFrame | None = None,
    clock: Column | None = None,
    bin_width: int | None = None,
    observe_as: str | None = None,
) -> DataFrame:
    """Raw topic rows -> silver rows plus lineage columns.

    The processing clock is the ``batch_time`` of the offset-log range holding
    each record when a log is given (so a rebuild reproduces the same rows),
    otherwise ``clock`` (default ``current_timestamp()``, one value per
    micro-batch).  Repeated input rows stay repeated.  With ``observe_as``
    the records read and kept are counted under that name (in a stream, per
    micro-batch in the query's progress), so dropped records are accounted for.
    """
    decoded = decoded_records(messages, ["topic", "partition", "offset", "timestamp"])
    decoded = decoded.withColumn("_valid", is_valid(F.col("_p"), F.col("_obj")))
    if observe_as:
        decoded = decoded.observe(
            observe_as, F.count(F.lit(1)).alias("records"), F.count_if(F.col("_valid")).alias("valid_records")
        )
    valid = decoded.where(F.col("_valid"))
    flat = valid.select(
        *flatten_payload("_p"),
        F.col("timestamp").alias("injection_timestamp"),
        "topic",
        "partition",
        "offset",
    )
    if offsets_log is not None:
        stamped = assign_batches(flat, offsets_log, bin_width).withColumnRenamed("batch_time", "processing_timestamp")
    else:
        stamped = flat.withColumn("processing_timestamp", clock if clock is not None else F.current_timestamp())
        stamped = stamped.withColumn("batch_id", F.lit(None).cast("bigint"))
    return stamped.select(*SILVER_COLUMNS, *LINEAGE_COLUMNS)


def keyed_records(messages: DataFrame) -> DataFrame:
    """``user_id`` and ``injection_timestamp`` of every valid record, as in the silver table, without decoding the rest."""
    decoded = decoded_records(messages, ["timestamp"], KEY_SCHEMA).where(is_valid(F.col("_p"), F.col("_obj")))
    return decoded.select(F.col("_p.login.uuid").alias("user_id"), F.col("timestamp").alias("injection_timestamp"))


def silver_table(parsed: DataFrame) -> DataFrame:
    """Project parsed rows to the 29 silver columns."""
    return parsed.select(*SILVER_COLUMNS)
