"""Price side of the enrichment: message parsing, quarantine, the per-block price,
the oracle-read producer and the as-of price from on-chain feed updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmart.functions.decimals import try_shift_down
from chainmart.functions.prices import (first_price_token, integer_or_null, price_digits,
                                        price_usd, trimmed, MAX_PRICE_TEXT_LENGTH, PRICE_TEXT)

# Declared message schema of the price topic; the corrupt-record column catches text
# that is not a JSON object.
MESSAGE_SCHEMA = "block STRING, price STRING, _malformed STRING"
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed"}

# Reasons a price message is quarantined, in the order they are tested.
REJECT_REASONS = ("malformed", "block", "price_missing", "price_format", "price_range")


def _decoded(feed: DataFrame) -> DataFrame:
    msg = F.from_json(F.col("payload"), MESSAGE_SCHEMA, _JSON_OPTIONS)
    # The parser stops after the object; as the only item of an array, text after it is an error.
    alone = F.json_array_length(F.concat(F.lit("["), F.col("payload"), F.lit("]"))) == 1
    is_object = F.coalesce(msg.isNotNull() & msg["_malformed"].isNull() & alone, F.lit(False))
    return feed.select(
        "*",
        is_object.alias("_is_object"),
        F.when(is_object, integer_or_null(msg["block"])).alias("_block"),
        F.when(is_object, msg["price"]).alias("_price_text"),
    )


def parse_price_messages(feed: DataFrame) -> DataFrame:
    """Type each price message and mark whether it is usable.

    Output: msg_id, received_at, block, price_text, valid, price.  A message is valid
    when its block is an integer (bare or quoted) and its trimmed price is at most 20
    characters of digits with an optional trailing ``n`` whose value / 10^8 fits
    DECIMAL(16,8).
    """
    d = _decoded(feed)
    price = price_usd(price_digits(F.col("_price_text")))
    valid = F.col("_block").isNotNull() & price.isNotNull()
    return d.select(
        "msg_id", "received_at",
        F.col("_block").alias("block"),
        F.col("_price_text").alias("price_text"),
        valid.alias("valid"),
        F.when(valid, price).alias("price"),
    )


def reject_invalid_messages(feed: DataFrame) -> DataFrame:
    """Messages that cannot be used, each with the first reason that applies."""
    d = _decoded(feed)
    text = trimmed(F.col("_price_text"))
    well_formed = (F.length(text) <= MAX_PRICE_TEXT_LENGTH) & text.rlike(PRICE_TEXT)
    reason = (
        F.when(~F.col("_is_object"), F.lit("malformed"))
        .when(F.col("_block").isNull(), F.lit("block"))
        .when(F.col("_price_text").isNull(), F.lit("price_missing"))
        .when(~well_formed, F.lit("price_format"))
        .when(price_usd(price_digits(F.col("_price_text"))).isNull(), F.lit("price_range"))
    )
    return (d.select("msg_id", "received_at", "payload", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def latest_price_per_block(parsed: DataFrame) -> DataFrame:
    """One current price per block: the valid message received last (ties: larger msg_id).

    A plain aggregation, so a block named by many messages is combined map-side.
    """
    newest = F.max_by(F.struct("msg_id", "received_at", "price"), F.struct("received_at", "msg_id"))
    return (parsed.filter("valid")
            .groupBy("block")
            .agg(newest.alias("m"), F.count(F.lit(1)).alias("messages"))
            .select("block", "m.msg_id", "m.received_at", "m.price", "messages"))


def price_export(reads: DataFrame) -> DataFrame:
    """The price producer: the first ``<digits>n`` token of each captured oracle read.

    Reads without a token (no data, errors, null) give no row.  A minus sign before
    the token is not part of it.
    """
    return (reads.select("read_id", "block", "read_at", first_price_token(F.col("response")).alias("price"))
            .filter(F.col("price").isNotNull()))


def final_round_per_block(rounds: DataFrame) -> DataFrame:
    """The block's final feed answer: the highest round updated in that block."""
    top = F.max_by(F.struct("round_id", "answer"), "round_id")
    return (rounds.groupBy("block").agg(top.alias("r"))
            .select(F.col("block").alias("update_block"), "r.round_id", "r.answer"))


def latest_up_to(numbers: DataFrame, events: DataFrame, bucket_width: int = 1 << 16) -> DataFrame:
    """Backward as-of join: ``number`` with the ``event`` of the greatest ``at`` not above it, null if there is none.

    ``numbers`` has one column ``number`` (distinct) and ``events`` one row for each ``at``.  Numbers
    are cut into ranges of ``bucket_width``; within a range a window carries the last event forward,
    and a small window over the ranges supplies the one carried in from earlier ranges.
    A range holds at most ``bucket_width`` distinct numbers, so no window partition can
    grow with the data, and nothing pairs every number with every event.
    """
    width = F.lit(bucket_width)
    known = events.select("at", "event").withColumn("bucket", F.floor(F.col("at") / width))
    asked = numbers.select("number").withColumn("bucket", F.floor(F.col("number") / width))

    # Last event inside each range, then carried across ranges (one row per range).
    per_range = known.groupBy("bucket").agg(F.max_by("event", "at").alias("last_in_range"))
    ranges = asked.select("bucket").distinct().join(per_range, "bucket", "full_outer")
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = ranges.select("bucket", F.last("last_in_range", ignorenulls=True).over(before).alias("carry"))

    # Inside a range events sort before numbers at the same place, so an event at b applies to b.
    line = (known.select("bucket", "at", F.lit(0).alias("kind"), "event")
            .unionByName(asked.select("bucket", F.col("number").alias("at"), F.lit(1).alias("kind")), allowMissingColumns=True))
    running = Window.partitionBy("bucket").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    return (line.withColumn("in_range", F.last("event", ignorenulls=True).over(running)).filter(F.col("kind") == 1)
            .join(carry, "bucket", "left")
            .select(F.col("at").alias("number"), F.coalesce("in_range", "carry").alias("event")))


def price_as_of_block(numbers: DataFrame, rounds: DataFrame, bucket_width: int = 1 << 16) -> DataFrame:
    """Each block number (distinct, column ``number``) with the latest feed answer at or before it."""
    updates = final_round_per_block(rounds).select(F.col("update_block").alias("at"), F.struct("update_block", "round_id", "answer").alias("event"))
    return latest_up_to(numbers, updates, bucket_width).filter(F.col("event").isNotNull()).select(
        F.col("number").alias("block"), "event.*",
        F.concat(F.col("event.answer").cast("string"), F.lit("n")).alias("price_text"),
        try_shift_down(F.col("event.answer"), 8, 24, 8).alias("price"),
    )
