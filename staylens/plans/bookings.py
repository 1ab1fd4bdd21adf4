"""Booking records: masking, typed dates, contract checks, stay classes, enriched feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from staylens.functions.dates import nights, parse_date, parse_utc_timestamp
from staylens.functions.stays import stay_category
from staylens.operators.records import mask_fields, violations

# Booking record layout as delivered by the source connector; only id is required.
BOOKING_SCHEMA = StructType(
    [StructField("id", LongType(), False)]
    + [
        StructField(name, dtype)
        for name, dtype in [
            ("date_time", StringType()),
            ("site_name", IntegerType()),
            ("posa_container", IntegerType()),
            ("user_location_country", IntegerType()),
            ("user_location_region", IntegerType()),
            ("user_location_city", IntegerType()),
            ("orig_destination_distance", DoubleType()),
            ("user_id", IntegerType()),
            ("is_mobile", IntegerType()),
            ("is_package", IntegerType()),
            ("channel", IntegerType()),
            ("srch_ci", StringType()),
            ("srch_co", StringType()),
            ("srch_adults_cnt", IntegerType()),
            ("srch_children_cnt", IntegerType()),
            ("srch_rm_cnt", IntegerType()),
            ("srch_destination_id", IntegerType()),
            ("srch_destination_type_id", IntegerType()),
            ("hotel_id", LongType()),
        ]
    ]
)
BOOKING_COLUMNS = [f.name for f in BOOKING_SCHEMA.fields]
VALUE_COLUMNS = BOOKING_COLUMNS[1:]
# Mask written over the booking time before records leave the source.
DATE_TIME_MASK = "0000-00-00 00:00:00"


def mask_booking_time(bookings: DataFrame, mask: str = DATE_TIME_MASK) -> DataFrame:
    """Every record with ``date_time`` replaced by ``mask``, NULLs included."""
    return mask_fields(bookings, {"date_time": mask})


def typed_dates(bookings: DataFrame) -> DataFrame:
    """id with date_time as a UTC TIMESTAMP and srch_ci/srch_co as DATEs; junk becomes NULL."""
    return bookings.select(
        "id",
        parse_utc_timestamp("date_time").alias("date_time"),
        parse_date("srch_ci").alias("srch_ci"),
        parse_date("srch_co").alias("srch_co"),
    )


def stay_nights(bookings: DataFrame) -> DataFrame:
    """Booking columns plus ``nights`` (NULL unless both dates are readable)."""
    return bookings.withColumn("nights", nights(parse_date("srch_ci"), parse_date("srch_co")))


def stay_categories(bookings: DataFrame) -> DataFrame:
    """id, nights and stay_category of every booking."""
    n = stay_nights(bookings.select("id", "srch_ci", "srch_co"))
    return n.select("id", F.col("nights").cast("int"), stay_category(F.col("nights")).alias("stay_category"))


def delivered_classes(deliveries: DataFrame) -> DataFrame:
    """delivery, hotel_id and stay_category of every delivered record."""
    n = nights(parse_date("srch_ci"), parse_date("srch_co"))
    return deliveries.select("delivery", "hotel_id", stay_category(n).alias("stay_category"))


def drop_empty_records(bookings: DataFrame) -> DataFrame:
    """Skip records whose value fields are all NULL (tombstones)."""
    cond = F.lit(False)
    for c in VALUE_COLUMNS:
        cond = cond | F.col(c).isNotNull()
    return bookings.where(cond)


def enrich(bookings: DataFrame) -> DataFrame:
    """The enriched feed: masked booking time plus ``stay_category``; works on streams too."""
    kept = drop_empty_records(bookings)
    n = nights(parse_date("srch_ci"), parse_date("srch_co"))
    return mask_booking_time(kept).withColumn("stay_category", stay_category(n))


def conform(bookings: DataFrame) -> DataFrame:
    """Bookings with ``reasons`` (broken rules, in rule order) and ``valid``."""
    ci, co = parse_date("srch_ci"), parse_date("srch_co")
    rules = [
        ("hotel_id_null", F.col("hotel_id").isNull()),
        ("date_time_invalid", parse_utc_timestamp("date_time").isNull()),
        ("srch_ci_invalid", ci.isNull()),
        ("srch_co_invalid", co.isNull()),
        ("stay_not_positive", ci.isNotNull() & co.isNotNull() & (co <= ci)),
    ]
    checked = bookings.withColumn("reasons", violations(rules))
    return checked.withColumn("valid", F.size("reasons") == 0)


def category_counts(enriched: DataFrame) -> DataFrame:
    """Per stay category: records with a hotel and distinct hotels (batch form)."""
    return enriched.groupBy("stay_category").agg(
        F.count("hotel_id").alias("total_hotels"), F.count_distinct("hotel_id").alias("distinct_hotels")
    )


def category_hotel_counts(enriched: DataFrame) -> DataFrame:
    """Running state for the category counts: records per (stay category, hotel)."""
    return enriched.groupBy("stay_category", "hotel_id").agg(F.count(F.lit(1)).alias("records"))


def roll_up_category_counts(state: DataFrame) -> DataFrame:
    """Category counts from the per-(category, hotel) state."""
    with_hotel = state.where(F.col("hotel_id").isNotNull())
    counts = with_hotel.groupBy("stay_category").agg(
        F.sum("records").alias("total_hotels"), F.count(F.lit(1)).alias("distinct_hotels")
    )
    categories = state.select("stay_category").distinct()
    return categories.join(counts, "stay_category", "left").select(
        "stay_category",
        F.coalesce(F.col("total_hotels"), F.lit(0)).cast("bigint").alias("total_hotels"),
        F.coalesce(F.col("distinct_hotels"), F.lit(0)).cast("bigint").alias("distinct_hotels"),
    )


# Reference SQL (DuckDB).
def _sql_date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND year(try_strptime({c}, '%Y-%m-%d')) >= 1 "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
    )


def _sql_ts(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"AND year(try_strptime({c}, '%Y-%m-%d %H:%M:%S')) >= 1 THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
    )


_SQL_NIGHTS = f"date_diff('day', {_sql_date('srch_ci')}, {_sql_date('srch_co')})"
_SQL_CATEGORY = f"""CASE WHEN {_SQL_NIGHTS} IS NULL OR {_SQL_NIGHTS} <= 0 THEN 'Erroneus data'
  WHEN {_SQL_NIGHTS} <= 4 THEN 'Short stay' WHEN {_SQL_NIGHTS} <= 10 THEN 'Standard stay'
  WHEN {_SQL_NIGHTS} <= 14 THEN 'standard extended stay' ELSE 'Long stay' END"""

BOOKING_MASK_SQL = "SELECT * REPLACE ('0000-00-00 00:00:00' AS date_time) FROM bookings"
BOOKING_DATES_SQL = f"SELECT id, {_sql_ts('date_time')} AS date_time, {_sql_date('srch_ci')} AS srch_ci, {_sql_date('srch_co')} AS srch_co FROM bookings"
STAY_CATEGORIES_SQL = f"SELECT id, CAST({_SQL_NIGHTS} AS INTEGER) AS nights, {_SQL_CATEGORY} AS stay_category FROM bookings"
ENRICHED_BOOKINGS_SQL = f"SELECT * REPLACE ('0000-00-00 00:00:00' AS date_time), {_SQL_CATEGORY} AS stay_category FROM bookings"
BOOKING_CONFORM_SQL = f"""
SELECT id, len(r) = 0 AS valid, r AS reasons FROM (
  SELECT id, list_filter([
    CASE WHEN hotel_id IS NULL THEN 'hotel_id_null' END,
    CASE WHEN {_sql_ts('date_time')} IS NULL THEN 'date_time_invalid' END,
    CASE WHEN {_sql_date('srch_ci')} IS NULL THEN 'srch_ci_invalid' END,
    CASE WHEN {_sql_date('srch_co')} IS NULL THEN 'srch_co_invalid' END,
    CASE WHEN {_SQL_NIGHTS} <= 0 THEN 'stay_not_positive' END], lambda x: x IS NOT NULL) AS r
  FROM bookings)
"""
BOOKING_STREAM_SQL = f"""
SELECT stay_category, count(hotel_id) AS total_hotels, count(DISTINCT hotel_id) AS distinct_hotels
FROM (SELECT hotel_id, {_SQL_CATEGORY} AS stay_category FROM bookings) GROUP BY 1
"""


def quarantine_summary(bookings: DataFrame) -> DataFrame:
    """Bookings per broken rule (a booking can count under several rules)."""
    broken = conform(bookings).where(~F.col("valid")).select(F.explode("reasons").alias("reason"))
    return broken.groupBy("reason").agg(F.count(F.lit(1)).alias("bookings"))


BOOKING_QUARANTINE_SUMMARY_SQL = f"""
SELECT reason, count(*) AS bookings FROM (SELECT unnest(reasons) AS reason FROM ({BOOKING_CONFORM_SQL})) GROUP BY reason
"""
