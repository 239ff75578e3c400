"""Joins and unions."""

import math
import re
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_or,
    broadcast,
    col,
    explode,
    last,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from landfall.functions.stats import cumulative_window
from landfall.functions.values import prevent_inlining
from landfall.session import materialize

# Keys with this fraction of rows are always detected. At most 1 / HOT_KEY_FRACTION are salted.
HOT_KEY_FRACTION = 0.001
MAX_JOIN_PARTITIONS = 4096
MIN_ROWS_PER_PARTITION = 16

# Threshold used when automatic broadcast joins are disabled. Large enough for a code lookup table.
FALLBACK_BROADCAST_BYTES = 64 * 1024

_SLOT_BYTES = 8

# Bloom filter sizing for a false positive rate of about 1 in 200.
_WORD_BITS = 64
_KEYS_PER_WORD = 4
_MAX_BITS_PER_KEY = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sparse: bool = False,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a `lookup` with few rows per key.

    The lookup is broadcast if its measured size fits the threshold. Otherwise both sides are
    shuffled and hot keys are salted. Either side may be read twice, so materialize costly inputs.

    Set `sparse` when few rows match the lookup, so that only potential matches are shuffled.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    if not sparse:
        return salted_join(rows, lookup, keys, how)
    candidates, non_candidates = split_by_bloom_filter(rows, lookup.select(*keys))
    unmatched = non_candidates.join(lookup.limit(0), list(keys), how)
    return salted_join(candidates, lookup, keys, how).unionByName(unmatched)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches for `keys` and non-matches.

    The keys are broadcast as a blocked Bloom filter, where each key sets a few bits in one word.
    The filter is capped at the broadcast threshold, at the cost of more false positives.
    """
    key_count = max(keys.count(), 1)
    max_words = max(_get_broadcast_threshold(rows.sparkSession) // (2 * _SLOT_BYTES), 1)
    word_count = min(math.ceil(key_count / _KEYS_PER_WORD), max_words)
    bits_per_key = word_count * _WORD_BITS / key_count
    if bits_per_key < 1:
        return rows, rows.limit(0)

    # The low 32 hash bits select the bit positions, one byte each. The high 32 select the word.
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key_hash, {8 * byte_index}) & {_WORD_BITS - 1}))"
        for byte_index in range(
            min(round(bits_per_key * math.log(2)), _MAX_BITS_PER_KEY)
        )
    )
    word_index_sql = f"shiftrightunsigned(key_hash, 32) % {word_count}"
    key_hash = xxhash64(
        *(col(key).cast(_get_column_type(rows, key)) for key in keys.columns)
    )
    bloom = materialize(
        keys.select(key_hash.alias("key_hash"))
        .groupBy(F.expr(word_index_sql).alias("bloom_no"))
        .agg(bit_or(F.expr(bitmask_sql)).alias("bloom_word"))
    )

    hashed = rows.withColumn("key_hash", prevent_inlining(key_hash))
    might_contain = F.expr(
        f"{word_index_sql} = bloom_no AND (({bitmask_sql}) & ~bloom_word) = 0"
    )
    return (
        hashed.join(broadcast(bloom), might_contain, "left_semi").drop("key_hash"),
        hashed.join(broadcast(bloom), might_contain, "left_anti").drop("key_hash"),
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `rows` by `keys` without shuffling them. The result may include false positives.

    Use before a join or sort to make the cost of a small update independent of the table's size.
    """
    if fits_broadcast(keys):
        return rows.join(broadcast(keys), keys.columns, "left_semi")
    return split_by_bloom_filter(rows, keys)[0]


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows, measured uncompressed, fit `spark.sql.autoBroadcastJoinThreshold`."""
    row_bytes = sum(
        _estimate_size_bytes(col(field.name), field.dataType) for field in rows.schema
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= _get_broadcast_threshold(
        rows.sparkSession
    )


def join_as_of(
    probes: DataFrame, versions: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add an `as_of` struct with the latest matching version at or before each probe row's time.

    Both sides are unioned into one timeline per key, which avoids join fan-out. Deduplicate each
    side by key and time first, so that the number of distinct times bounds each window partition.
    """
    timeline = probes.withColumn("is_probe", lit(True)).unionByName(
        versions.select(*keys, time_col, struct("*").alias("as_of")),
        allowMissingColumns=True,
    )
    window = cumulative_window(list(keys), time_col, asc_nulls_first("is_probe"))
    latest = last("as_of", ignorenulls=True).over(window)
    return timeline.withColumn("as_of", latest).filter("is_probe").drop("is_probe")


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with hot keys salted, replicating their lookup rows for every salt value.

    The salt is derived from the input partition ID. This spreads even identical rows, and a
    retried task assigns every row the same salt as before.
    """
    salt_count = lit(1)
    if salt_counts := hot_keys(rows, keys):
        hash_sql = _key_hash_sql(keys)
        map_entries = ", ".join(
            f"{key}L, {count}" for key, count in salt_counts.items()
        )
        salt_count = F.expr(
            f"if({_in_list_sql(hash_sql, salt_counts)}, map({map_entries})[{hash_sql}], 1)"
        )

    salt = spark_partition_id() % salt_count
    all_salts = explode(sequence(lit(0), salt_count - 1))
    cast_lookup = lookup.withColumns(
        {key: col(key).cast(_get_column_type(rows, key)) for key in keys}
    )
    salted_lookup = cast_lookup.withColumn("lane", all_salts).hint("shuffle_merge")
    return (
        rows.withColumn("lane", salt)
        .join(salted_lookup, [*keys, "lane"], how)
        .drop("lane")
    )


def apply_with_shared_shuffle(
    rows: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition once for a `transform` whose steps all group by `keys` or a superset of them.

    Hot keys use each step's own shuffle instead, so that Spark can reduce their rows map-side.
    """
    if not (hot_hashes := hot_keys(rows, keys)):
        return transform(rows.repartition(*keys))
    is_hot = F.expr(_in_list_sql(_key_hash_sql(keys), hot_hashes))
    return transform(rows.filter(~is_hot).repartition(*keys)).unionByName(
        transform(rows.filter(is_hot))
    )


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the salt count, keyed by `xxhash64`, of each key that would exceed half a partition.

    A frequent-items sketch finds candidates, mostly false positives, and a second pass counts them.
    """
    hashed = rows.select(xxhash64(*keys).alias("key"))
    if not (candidates := hashed.freqItems(["key"], HOT_KEY_FRACTION).first()[0]):
        return {}
    # Group all other keys under null so that the counts sum to the total row count.
    candidate = F.expr(f"if({_in_list_sql('key', candidates)}, key, NULL)")
    counts = dict(hashed.groupBy(candidate).count().collect())
    rows_per_salt = max(
        sum(counts.values()) / (2 * get_join_partition_count(rows.sparkSession)),
        MIN_ROWS_PER_PARTITION,
    )
    counts.pop(None, None)
    return {
        key: math.ceil(count / rows_per_salt)
        for key, count in counts.items()
        if count > rows_per_salt
    }


def get_join_partition_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, capped at `MAX_JOIN_PARTITIONS`."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_JOIN_PARTITIONS)


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def _in_list_sql(expr: str, numbers: Iterable[int]) -> str:
    """Build a SQL `IN` predicate. It is parsed in one JVM call, while `isin` makes one per value."""
    return f"{expr} IN ({', '.join(f'{number}L' for number in numbers)})"


def _get_column_type(rows: DataFrame, name: str) -> str:
    return rows.schema[name].dataType.simpleString()


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        payload_bytes = sum(
            _estimate_size_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, (StringType, BinaryType)):
        payload_bytes = zeroifnull(octet_length(value))
    elif isinstance(kind, (ArrayType, MapType)):
        payload_bytes = zeroifnull(octet_length(to_json(value))) * _SLOT_BYTES
    else:
        payload_bytes = lit(0)
    return payload_bytes + _SLOT_BYTES


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    if int(number) < 0:
        return FALLBACK_BROADCAST_BYTES
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
