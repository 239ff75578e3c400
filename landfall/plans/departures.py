"""Apply late-arriving departure notices to close or correct stored stays."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, month, struct, year

from landfall.functions.dates import (
    decode_sas_date,
    extract_name,
    date_from_parts,
    split_date,
    stay_days,
)
from landfall.functions.values import admission_number, fill_unknown
from landfall.operators.joins import join_as_of, join_lookup, prefilter_by_keys
from landfall.operators.ranking import dedup_keep_first
from landfall.schemas import (
    DATE,
    LATE_DEPARTURES_SCHEMA,
    LONG,
    PERIOD_COLUMNS,
    RECORD_ORIGIN_SCHEMA,
    columns,
    select_fields,
)
from landfall.session import materialize, run_concurrently
from landfall.sources.merge import replace_rows, upsert
from landfall.sources.tables import IMMIGRATION, US_ENTRIES
from landfall.sources.warehouse import Table, Warehouse

_NOTICE_VERSION_SCHEMA = select_fields(
    LATE_DEPARTURES_SCHEMA, "received_at", "notice_id"
)
_ENTRY_KEY = ["admnum", "extract_file"]
_DEPARTURE_KEY = ["admnum", "day"]

# One row per entry, with the notice that last updated its departure, if any.
STAYS = Table(
    IMMIGRATION,
    "stays",
    columns(
        RECORD_ORIGIN_SCHEMA,
        _NOTICE_VERSION_SCHEMA,
        admnum=LONG,
        arrival_date=DATE,
        departure_date=DATE,
        length_of_stay=LONG,
        **dict.fromkeys(PERIOD_COLUMNS, LONG),
    ),
    PERIOD_COLUMNS,
)

# Raw notices that matched no entry at merge time.
UNMATCHED_NOTICES = Table(IMMIGRATION, "unmatched_notices", LATE_DEPARTURES_SCHEMA)


def insert_new_stays(warehouse: Warehouse, entries: DataFrame) -> None:
    """Insert entries not yet in `STAYS`, using the departure date from their extract."""
    initial_stays = entries.withColumns(
        {f.name: lit(None).cast(f.dataType) for f in _NOTICE_VERSION_SCHEMA}
    )
    _upsert_stays(warehouse, initial_stays)


def merge_notices(warehouse: Warehouse, notices: DataFrame) -> None:
    """Update departures in `STAYS` from notices, appending unmatched ones to `UNMATCHED_NOTICES`.

    A notice matches the latest arrival with its admission number on or before the departure date.
    The most recently received notice for an entry takes precedence, including across merges.
    Matches are never reverted, so load a month's entries before merging its notices.
    """
    matches = _match_notices_to_stays(notices, warehouse.read(STAYS))
    run_concurrently(
        warehouse.spark,
        lambda: _upsert_stays(warehouse, _build_closed_stays(matches)),
        lambda: _append_unmatched_notices(warehouse, notices, matches),
    )


def update_fact_departures(warehouse: Warehouse, notices: DataFrame) -> DataFrame:
    """Update fact table departures using the `merge_notices` rules and return the closed stays.

    The fact table does not track applied notices, so pass every notice received so far. Only
    months with a changed departure are rewritten.
    """
    fact = warehouse.read(US_ENTRIES).withColumn(
        "arrival_date", date_from_parts("arrival")
    )
    # Admission numbers are unique within a month, so `src_pos` is not needed as a tiebreaker.
    stays = fact.withColumns(
        {"extract_file": extract_name(*PERIOD_COLUMNS), "src_pos": lit(0)}
    )
    matches = _match_notices_to_stays(notices, stays)
    _append_unmatched_notices(warehouse, notices, matches)

    closed_stays = materialize(_build_closed_stays(matches))
    updates = (
        prefilter_by_keys(fact, closed_stays.select("admnum"))
        .join(closed_stays, ["admnum", "arrival_date"])
        .filter(~date_from_parts("departure").eqNullSafe(col("departure_date")))
        .withColumns(split_date("departure_date", "departure"))
        .withColumn("length_of_stay", stay_days("arrival_date", "departure_date"))
    )
    replace_rows(warehouse, US_ENTRIES, updates, ["admnum", *PERIOD_COLUMNS])
    return closed_stays


def _with_join_keys(notices: DataFrame) -> DataFrame:
    return notices.select(
        admission_number().alias("admnum"),
        decode_sas_date("depdate").alias("day"),
        *_NOTICE_VERSION_SCHEMA.names,
        struct(*LATE_DEPARTURES_SCHEMA.names).alias("notice"),
    )


def _match_notices_to_stays(notices: DataFrame, stays: DataFrame) -> DataFrame:
    """Return the latest notice per admission number and day, with its matched entry in `as_of`."""
    valid_notices = (
        _with_join_keys(notices).drop("notice").dropna(subset=_DEPARTURE_KEY)
    )
    stays = prefilter_by_keys(stays, valid_notices.select("admnum"))
    arrivals = stays.select(
        *_ENTRY_KEY, "src_pos", col("arrival_date").alias("day")
    ).dropna()
    arrivals = dedup_keep_first(arrivals, _DEPARTURE_KEY, [desc("src_pos")])
    joined = join_as_of(
        _get_latest_notices(valid_notices, _DEPARTURE_KEY), arrivals, ["admnum"], "day"
    )
    return materialize(joined.filter("as_of IS NOT NULL"))


def _build_closed_stays(matches: DataFrame) -> DataFrame:
    closed_stays = matches.select(
        "admnum",
        "as_of.extract_file",
        "as_of.src_pos",
        col("as_of.day").alias("arrival_date"),
        col("day").alias("departure_date"),
        *_NOTICE_VERSION_SCHEMA.names,
    )
    return _get_latest_notices(closed_stays, _ENTRY_KEY)


def _append_unmatched_notices(
    warehouse: Warehouse, notices: DataFrame, matches: DataFrame
) -> None:
    unmatched = join_lookup(
        _with_join_keys(notices),
        matches.select(*_DEPARTURE_KEY),
        _DEPARTURE_KEY,
        "left_anti",
    )
    deduplicated = unmatched.select("notice.*").distinct()
    existing = warehouse.read(UNMATCHED_NOTICES)
    warehouse.append(
        UNMATCHED_NOTICES, deduplicated.join(existing, "notice_id", "left_anti")
    )


def _get_latest_notices(notices: DataFrame, keys: list[str]) -> DataFrame:
    return dedup_keep_first(
        notices, keys, [desc(name) for name in _NOTICE_VERSION_SCHEMA.names]
    )


def _upsert_stays(warehouse: Warehouse, stays: DataFrame) -> None:
    rows = stays.withColumns(
        {
            "length_of_stay": fill_unknown(stay_days("arrival_date", "departure_date")),
            "arrival_year": fill_unknown(year("arrival_date")),
            "arrival_month": fill_unknown(month("arrival_date")),
        }
    )
    upsert(
        warehouse, STAYS, rows, _ENTRY_KEY, rank=struct(*_NOTICE_VERSION_SCHEMA.names)
    )
