"""Separate potential duplicate readings from those known to be unique by station and time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from gaugehouse.functions.clock import slot_of_day
from gaugehouse.runtime import materialize
from gaugehouse.schemas import STATION_DAY_KEY

# Maximum number of rows in the broadcast Bloom filter. Each row holds two integers.
FILTER_WORDS = 2**19


def split_duplicates(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into unique rows and potential duplicates, without shuffling either output.

    Each 64-slot bucket of a station-day gets a bitmap with one bit per time, and can only contain
    duplicates if it has more rows than set bits. Those buckets are added to a Bloom filter. All
    rows with the same key, even a null or malformed one, end up in the same output, and hash
    collisions only cause false positives.
    """
    slot = coalesce(slot_of_day(col("obs_time")), F.hash("obs_time"))
    bucket_hash = col("_stretch")
    bucketed = readings.withColumn(
        "_stretch", xxhash64(*STATION_DAY_KEY, shiftright(slot, 6))
    )
    excess_count = count("*") - bit_count(bit_or(bit_mask(slot)))
    candidate_buckets = (
        bucketed.groupBy(bucket_hash)
        .agg(excess_count.alias("surplus"))
        .filter("surplus > 0")
    )

    word_index = pmod(shiftright(bucket_hash, 18), FILTER_WORDS)
    bit1, bit2, bit3 = (
        bit_mask(shiftright(bucket_hash, shift)) for shift in (0, 6, 12)
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = materialize(
        candidate_buckets.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
    )
    joined = bucketed.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    is_candidate = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    unique, candidates = (
        joined.filter(condition).select(readings.columns)
        for condition in (~is_candidate, is_candidate)
    )
    return unique, candidates


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with one bit set, indexed by the low six bits of ``position``."""
    return call_function(
        "shiftleft", lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )
