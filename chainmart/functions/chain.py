"""Per-row chain arithmetic: units, rewards and time keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainmart.functions.decimals import shift_down, try_shift_down

# Fork boundaries of the static block reward: (first block of the era, reward in ETH).
# Below 4,370,000 the reward is 5 ETH, below 7,280,000 it is 3, below 15,537,393 it is 2,
# and from the proof-of-stake merge on it is 0.
REWARD_ERAS = ((4_370_000, 5), (7_280_000, 3), (15_537_393, 2))
WEI_PER_GWEI_PLACES = 9
WEI_PER_ETH_PLACES = 18
PRICE_PLACES = 8


def static_reward_eth(number: Column) -> Column:
    """Static block reward in whole ETH, by block number, as SMALLINT."""
    expr = None
    for first_block_after, reward in REWARD_ERAS:
        cond = number < F.lit(first_block_after)
        expr = F.when(cond, F.lit(reward)) if expr is None else expr.when(cond, F.lit(reward))
    return expr.otherwise(F.lit(0)).cast("smallint")


def base_fee_gwei(base_fee_wei: Column) -> Column:
    """Base fee in gwei, DECIMAL(16,9); a missing base fee (before the fee market) is 0."""
    return try_shift_down(F.coalesce(base_fee_wei, F.lit(0)), WEI_PER_GWEI_PLACES, 16, 9)


def burned_eth(base_fee_wei: Column, gas_used: Column) -> Column:
    """ETH burned by the base fee, DECIMAL(16,9), rounded half up; null without gas_used."""
    wei = F.coalesce(base_fee_wei, F.lit(0)).cast("decimal(20,0)") * gas_used.cast("decimal(12,0)")
    return try_shift_down(wei, WEI_PER_ETH_PLACES, 16, 9)


def withdrawals_gwei(withdrawals: Column) -> Column:
    """Sum of the withdrawal amounts (gwei); an empty or missing list gives 0."""
    return F.aggregate(F.coalesce(withdrawals, F.array()), F.lit(0).cast("bigint"),
                       lambda acc, w: acc + F.coalesce(w["amount"], F.lit(0).cast("bigint")))


def withdrawals_eth(withdrawals_amount_gwei: Column) -> Column:
    """Withdrawn ETH, DECIMAL(16,9), from a gwei total (null counts as 0)."""
    return try_shift_down(F.coalesce(withdrawals_amount_gwei, F.lit(0)), WEI_PER_GWEI_PLACES, 16, 9)


def block_time(unix_seconds: Column) -> Column:
    """Block time as a UTC timestamp."""
    return F.timestamp_seconds(unix_seconds)


def iso_block_time(unix_seconds: Column) -> Column:
    """Block time as text, ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, as block messages carry it."""
    return F.date_format(F.timestamp_seconds(unix_seconds), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def parse_iso_block_time(text: Column) -> Column:
    """Inverse of :func:`iso_block_time`: drops the T and Z, parses to the second (UTC)."""
    return F.try_to_timestamp(F.translate(text, "TZ", " "), F.lit("yyyy-MM-dd HH:mm:ss"))


def minute_start(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts``."""
    return F.date_trunc("minute", ts)


def minute_group_id(minute: Column) -> Column:
    """Twelve-character minute key, ``yyyyMMddHHmm``."""
    return F.date_format(minute, "yyyyMMddHHmm")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session zone is UTC)."""
    return F.to_date(ts)


def day_start(day: Column) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return day.cast("timestamp")


def wei_to_eth(wei: Column, precision: int = 32, scale: int = 16) -> Column:
    """An exact wei amount as ETH, rounded half up to ``scale`` places."""
    return shift_down(wei, WEI_PER_ETH_PLACES, precision, scale)


def instant(time: dt.datetime) -> Column:
    """A time as a literal; one without a zone is UTC, whatever zone this machine is in."""
    return F.lit((time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)).isoformat()).cast("timestamp")


def midnight(day: dt.date) -> Column:
    """00:00 UTC of a date."""
    return instant(dt.datetime.combine(day, dt.time()))
