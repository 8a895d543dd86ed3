"""Decoding, typing, auditing and routing of the app's event records.

All operators are stateless column transforms over records shaped like a
broker's (key, value, topic, partition, offset, timestamp), so each works
unchanged on a batch replay or on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.columns import evaluate_once
from platewise.functions.json_events import (
    allow_duplicate_keys,
    as_text,
    field,
    is_object,
    json_kind,
    parse_payload,
    string_only,
    utf8_text,
    whole_only,
)

# The ten string fields of the decoded event table, in order.
DECODED_FIELDS = [
    "event",
    "timestamp",
    "city",
    "cuisine",
    "rating",
    "votes",
    "cost",
    "predicted_rating",
    "query",
    "response",
]

RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestamp_type int"
)

LOCAL_TIME_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
# Event times outside [2000-01-01, 2100-01-01) UTC are treated as unusable.
EARLIEST_MICROS = 946_684_800_000_000
LATEST_MICROS = 4_102_444_800_000_000


def with_payload(records: DataFrame) -> DataFrame:
    """Add ``payload`` (VARIANT or null) and ``is_valid`` (payload is a JSON object)."""
    allow_duplicate_keys(records)
    parsed = evaluate_once(records, {"payload": parse_payload(utf8_text(F.col("value")))})
    return parsed.withColumn("is_valid", is_object(F.col("payload")))


def decode_events(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The ten fixed fields as text; a null, malformed or non-object value gives all ten null."""
    parsed = with_payload(records)
    fields = [
        F.when(F.col("is_valid"), as_text(field(F.col("payload"), name))).alias(name) for name in DECODED_FIELDS
    ]
    return parsed.select("partition", "offset", *fields, *(extra or []))


def local_time(text: Column, zone: str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' read as wall-clock time in ``zone``; other text gives null.

    The zone is appended to the text and parsed with it, so the result does
    not depend on the session time zone.
    """
    return F.when(
        text.rlike(LOCAL_TIME_TEXT),
        F.try_to_timestamp(F.concat(text, F.lit(" " + zone)), F.lit("yyyy-MM-dd HH:mm:ss VV")),
    )


def event_time_unchecked(value: Column, kind: Column, zone: str = "UTC") -> Column:
    """Event time of a variant of JSON ``kind``: a number as epoch seconds, a string as local
    date-time text; no year check for text yet."""
    seconds = F.try_variant_get(value, "$", "decimal(38,9)")
    from_number = F.when(
        (kind == "number") & seconds.between(EARLIEST_MICROS / 1e6, LATEST_MICROS / 1e6),
        F.timestamp_micros(F.round(seconds * 1_000_000).cast("long")),
    )
    return F.coalesce(from_number, F.when(kind == "string", local_time(as_text(value), zone)))


def within_years(ts: Column) -> Column:
    """The time when in [2000-01-01, 2100-01-01) UTC, else null."""
    micros = F.unix_micros(ts)
    return F.when((micros >= EARLIEST_MICROS) & (micros < LATEST_MICROS), ts)


def event_time(value: Column, zone: str = "UTC") -> Column:
    """A JSON number as epoch seconds (to the microsecond) or local date-time text; else null."""
    return within_years(event_time_unchecked(value, json_kind(value), zone))


NORMALIZED_TEXT = ["city", "cuisine", "query", "response"]
NORMALIZED_NUMBERS = ["rating", "cost", "budget", "min_rating", "prediction", "predicted_rating"]
NORMALIZED_WHOLE = ["votes", "results", "sample_id"]
NORMALIZED_COLUMNS = [
    "partition", "offset", "broker_time", "event", "event_time", "city", "cuisine", "rating", "votes", "cost",
    "budget", "min_rating", "results", "prediction", "predicted_rating", "query", "response", "sample_id",
]


def normalize_events(records: DataFrame, zone: str = "UTC") -> DataFrame:
    """One typed row per valid record for every payload shape.

    Text columns take JSON strings only, numeric columns JSON numbers only
    (votes, results and sample_id whole numbers); anything else is null.
    """
    names = ["event", "timestamp", *NORMALIZED_TEXT, *NORMALIZED_NUMBERS, *NORMALIZED_WHOLE]
    typed = with_fields(with_payload(records).where(F.col("is_valid")), names)

    def v(n: str) -> Column:
        return F.col(f"f_{n}")

    def k(n: str) -> Column:
        return F.col(f"k_{n}")

    def whole(n: str) -> Column:
        number = F.try_variant_get(v(n), "$", "double")
        exact = F.try_variant_get(v(n), "$", "decimal(38,0)").try_cast("long")
        return F.when((k(n) == "number") & (number == F.rint(number)), exact)

    typed = typed.withColumn("event_time", event_time_unchecked(v("timestamp"), k("timestamp"), zone))
    cols = {
        "broker_time": F.col("timestamp"),
        "event": F.when(k("event") == "string", as_text(v("event"))),
        "event_time": within_years(F.col("event_time")),
    }
    cols.update({n: F.when(k(n) == "string", as_text(v(n))) for n in NORMALIZED_TEXT})
    cols.update({n: F.when(k(n) == "number", F.try_variant_get(v(n), "$", "double")) for n in NORMALIZED_NUMBERS})
    cols.update({n: whole(n) for n in NORMALIZED_WHOLE})
    return typed.select("partition", "offset", *[cols[c].alias(c) for c in NORMALIZED_COLUMNS[2:]])


def field_types(records: DataFrame) -> DataFrame:
    """One row per valid record and top-level field: the key as written and its JSON type."""
    parsed = with_payload(records).where(F.col("is_valid"))
    entries = F.try_variant_get(F.col("payload"), "$", "map<string,variant>")
    return parsed.select("partition", "offset", F.explode(entries).alias("field", "v")).select(
        "partition", "offset", "field", json_kind(F.col("v")).alias("json_type")
    )


def quarantine_reason(value: Column, payload: Column) -> Column:
    """Why a record is unusable: null_value, bad_json or not_object; null for a usable record."""
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(payload.isNull(), F.lit("bad_json"))
        .when(~is_object(payload), F.lit("not_object"))
    )


def quarantine(records: DataFrame) -> DataFrame:
    """Records that are not JSON objects, with the reason and their raw bytes."""
    parsed = with_payload(records)
    return (
        parsed.withColumn("reason", quarantine_reason(F.col("value"), F.col("payload")))
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "key", "value", "reason")
    )


ROUTES = ["recommendation", "chat_query", "rating_prediction"]


def with_fields(parsed: DataFrame, names: list[str]) -> DataFrame:
    """Add ``f_<name>`` (the field's variant) and ``k_<name>`` (its JSON kind) for each name.

    Done in two projections so every field is looked up and typed once;
    Spark keeps the projections apart rather than repeat costly expressions.
    """
    looked_up = parsed.withColumns({f"f_{n}": field(F.col("payload"), n) for n in names})
    return looked_up.withColumns({f"k_{n}": json_kind(F.col(f"f_{n}")) for n in names})


def _text_of(name: str) -> Column:
    """Strings unquoted, other values as JSON text, null or absent as null."""
    v, k = F.col(f"f_{name}"), F.col(f"k_{name}")
    return F.when(k == "string", as_text(v)).when(k != "null", F.to_json(v))


def _falsy(name: str) -> Column:
    """Absent, null, 0, false or ''."""
    v, k = F.col(f"f_{name}"), F.col(f"k_{name}")
    return (
        k.isNull()
        | (k == "null")
        | ((k == "number") & (F.try_variant_get(v, "$", "double") == 0))
        | ((k == "boolean") & (as_text(v) == "false"))
        | ((k == "string") & (as_text(v) == ""))
    )


def with_predicted_value(parsed: DataFrame) -> DataFrame:
    """Add ``x``: prediction, or predicted_rating when prediction is absent, null, 0, false or ''; a
    JSON number (booleans excluded) as double, anything else null."""
    typed = with_fields(parsed, ["prediction", "predicted_rating"])
    use_fallback = _falsy("prediction")
    x_kind = F.when(use_fallback, F.col("k_predicted_rating")).otherwise(F.col("k_prediction"))
    x_value = F.when(use_fallback, F.col("f_predicted_rating")).otherwise(F.col("f_prediction"))
    return typed.withColumns({"x_kind": x_kind, "x_value": x_value}).withColumn(
        "x", F.when(F.col("x_kind") == "number", F.try_variant_get(F.col("x_value"), "$", "double"))
    )


def _two_decimals(x: Column) -> Column:
    return F.call_function("format_number", x, F.lit("0.00"))


def route_events(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """partition, offset, is_valid, route and the analytics message each event calls for.

    ``keep`` names extra columns to carry along: record columns, or
    ``reason`` for the quarantine reason of an unusable record.
    """
    parsed = with_fields(with_payload(records), ["event", "city", "results", "query"])
    parsed = parsed.withColumn("reason", quarantine_reason(F.col("value"), F.col("payload")))
    parsed = with_predicted_value(parsed).withColumns(
        {
            "t": F.lower(F.coalesce(_text_of("event"), F.lit(""))),
            "city_text": F.coalesce(_text_of("city"), F.lit("unknown city")),
            "results_text": _text_of("results"),
            "query_text": F.coalesce(_text_of("query"), F.lit("unknown query")),
        }
    )
    route = (
        F.when(~F.col("is_valid"), F.lit("invalid"))
        .when(F.col("t").isin(*ROUTES), F.col("t"))
        .otherwise(F.lit("unhandled"))
    )
    recommendation = F.when(
        F.col("results_text").isNotNull(),
        F.concat(
            F.lit("Update trending restaurants: "), F.col("results_text"), F.lit(" recommendations for "), F.col("city_text")
        ),
    ).otherwise(F.concat(F.lit("Update trending restaurants for "), F.col("city_text")))
    prediction = F.when(
        F.col("x").isNotNull(), F.concat(F.lit("Update ML stats: predicted rating = "), _two_decimals(F.col("x")))
    ).otherwise(F.lit("Update ML stats"))
    message = (
        F.when(F.col("route") == "invalid", F.lit(None).cast("string"))
        .when(F.col("route") == "recommendation", recommendation)
        .when(F.col("route") == "chat_query", F.concat(F.lit("Update popular queries: '"), F.col("query_text"), F.lit("'")))
        .when(F.col("route") == "rating_prediction", prediction)
        .otherwise(F.concat(F.lit("Unhandled analytics event type: "), F.col("t")))
    )
    return parsed.withColumn("route", route).select(
        "partition", "offset", "is_valid", "route", message.alias("message"),
        *[F.col(c) for c in (keep or [])],
    )


def _valid_of_type(records: DataFrame, wanted: str) -> DataFrame:
    parsed = with_payload(records).where(F.col("is_valid"))
    return parsed.where(F.lower(string_only(field(F.col("payload"), "event"))) == wanted)


def recommendation_events(records: DataFrame) -> DataFrame:
    """Valid recommendation events: city (strings only) and whole-number results."""
    rec = _valid_of_type(records, "recommendation")
    p = F.col("payload")
    return rec.select(
        "partition", "offset", "timestamp", "payload",
        string_only(field(p, "city")).alias("city"),
        whole_only(field(p, "results")).alias("results"),
    )


def chat_events(records: DataFrame) -> DataFrame:
    """Valid chat_query events with their query (strings only)."""
    chat = _valid_of_type(records, "chat_query")
    return chat.select("partition", "offset", string_only(field(F.col("payload"), "query")).alias("query"))


def prediction_events(records: DataFrame) -> DataFrame:
    """Valid rating_prediction events with x = prediction or its fallback, when a JSON number."""
    pred = with_predicted_value(_valid_of_type(records, "rating_prediction"))
    return pred.select("partition", "offset", "x")


def encode_events(rows: DataFrame, key: Column, fields: list[str], timestamp: Column | None = None) -> DataFrame:
    """Wire records (key, value) for rows: value is JSON of {event, timestamp, ...fields}.

    ``fields`` are column names of ``rows``; ``event`` must be one of them.
    The timestamp defaults to the current epoch seconds.  Null fields are
    written as JSON nulls, so every event of a type has the same fields.
    """
    ts = timestamp if timestamp is not None else F.unix_micros(F.current_timestamp()) / F.lit(1e6)
    body = F.struct(*[F.col(f) for f in fields if f != "timestamp"], ts.alias("timestamp"))
    return rows.select(key.cast("binary").alias("key"), F.to_json(body, {"ignoreNullFields": "false"}).cast("binary").alias("value"))


# Lateness bands, by seconds from event time to broker time: (name, upper bound).
LATENESS_BANDS = [("early", -60.0), ("on_time", 60.0), ("minutes", 3600.0), ("hours", 86400.0)]


def lateness_band(seconds: Column) -> Column:
    band = F.lit("days")
    for name, upper in reversed(LATENESS_BANDS):
        band = F.when(seconds < F.lit(upper), F.lit(name)).otherwise(band)
    return F.when(seconds.isNull(), F.lit("no_event_time")).otherwise(band)


def event_lateness(records: DataFrame, zone: str = "UTC") -> DataFrame:
    """Valid events per broker hour and lateness band, with the largest lateness seen.

    Lateness is broker time minus event time.  The spread of the 'minutes'
    and 'hours' bands shows what watermark an event-time job needs, and a
    large 'early' band points at a time zone mismatch in text timestamps.
    """
    typed = normalize_events(records, zone)
    seconds = (F.unix_micros("broker_time") - F.unix_micros("event_time")) / F.lit(1e6)
    return (
        typed.select(F.date_trunc("hour", "broker_time").alias("broker_hour"), seconds.alias("lateness_s"))
        .groupBy("broker_hour", lateness_band(F.col("lateness_s")).alias("band"))
        .agg(F.count(F.lit(1)).alias("events"), F.max("lateness_s").alias("max_lateness_s"))
    )


# Fields of each app event payload besides event and timestamp, by producer.
INTERACTION_FIELDS = {
    "recommendation": ["city", "budget", "min_rating", "results"],
    "manual_entry": ["city", "rating", "cost"],
    "rating_prediction": ["votes", "cost", "prediction"],
    "chat_query": ["query", "response"],
}


def interaction_events(
    served: DataFrame | None = None,
    manual: DataFrame | None = None,
    predicted: DataFrame | None = None,
    answered: DataFrame | None = None,
) -> DataFrame:
    """Wire records for the app's four interaction events, as one table.

    ``served`` has city, budget, min_rating, results (recommendation
    results); ``manual`` has city, rating, cost (entries typed by hand, also
    sent as recommendation events); ``predicted`` has votes, cost,
    prediction; ``answered`` has query, response.  Each row becomes one
    (key, value) record keyed by its event type.
    """
    parts = []
    for rows, kind in [(served, "recommendation"), (manual, "manual_entry"), (predicted, "rating_prediction"),
                       (answered, "chat_query")]:
        if rows is None:
            continue
        event = "recommendation" if kind == "manual_entry" else kind
        fields = INTERACTION_FIELDS[kind]
        tagged = rows.select(F.lit(event).alias("event"), *fields)
        parts.append(encode_events(tagged, F.lit(event), ["event", *fields]))
    if not parts:
        raise ValueError("no interaction rows given")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


OFFSET_BLOCK = 4096


def with_retries(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Distinct records (one per topic, partition, offset); ``retry`` tells those that repeat the value just before them.

    A window over a whole topic partition would put it in one task, so
    offsets are cut into blocks: the value before is found within the
    block, or for a block's first record at the end of the nearest earlier
    block.  Values are compared by their SHA-256, so that what goes from block
    to block is short however long they are.
    """
    distinct = records.dropDuplicates(["topic", "partition", "offset"]).withColumns(
        {"block": F.floor(F.col("offset") / F.lit(block)), "digest": F.sha2("value", 256)}
    )
    place = ["topic", "partition", "block"]
    in_block = Window.partitionBy(*place).orderBy("offset")
    before = distinct.withColumns({"before": F.lag("digest").over(in_block), "first": F.row_number().over(in_block) == 1})
    last = distinct.select(*place, "digest", F.lead("offset").over(in_block).isNull().alias("last")).where("last")
    carried = last.select(*place, F.lag("digest").over(Window.partitionBy("topic", "partition").orderBy("block")).alias("carried"))
    repeats = F.col("digest") == F.when(F.col("first"), F.col("carried")).otherwise(F.col("before"))
    return before.join(carried, place).withColumn("retry", F.coalesce(repeats, F.lit(False))).drop("block", "digest", "before", "first", "carried")


def duplicate_event_sends(records: DataFrame) -> DataFrame:
    """Per event type: distinct records, producer retries and broker redeliveries.

    A retry is a record whose value bytes equal those of the record just
    before it in its partition (a payload sent twice in a row); a
    redelivery is an extra copy of a (topic, partition, offset) already
    seen.  The type is the lower-cased 'event' string, '' when absent and
    'invalid' for records that are not JSON objects.
    """
    copies = records.groupBy("topic", "partition", "offset").agg((F.count(F.lit(1)) - 1).alias("extra"))
    typed = with_fields(with_payload(with_retries(records)), ["event"])
    t = F.when(~F.col("is_valid"), F.lit("invalid")).otherwise(
        F.lower(F.coalesce(F.when(F.col("k_event") == "string", as_text(F.col("f_event"))), F.lit("")))
    )
    per_record = typed.select("topic", "partition", "offset", t.alias("event"), "retry").join(
        copies, ["topic", "partition", "offset"]
    )
    return per_record.groupBy("event").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("retry"), 1)).alias("retries"),
        F.sum("extra").alias("redelivered"),
    )
