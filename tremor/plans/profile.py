"""Operational reports on the stored layers: partition profiles, duplicates, counts, paging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.functions.columns import MICROS_PER_DAY, as_date, mag_bucket, utc_day, utc_day_of_ms
from tremor.operators import features as feat
from tremor.sources import tables

# Relative standard error asked of the HyperLogLog++ sketches. The reports promise every
# estimate within 5% of the exact count, which is five standard errors at this setting.
APPROX_RSD = 0.01


def partition_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per stored day partition: rows, distinct ids and missing magnitude, depth and version."""
    raw = tables.event_store(spark, root)
    return raw.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count(F.when(F.col("mag").isNull(), 1)).alias("null_mag"),
        F.count(F.when(F.col("depth_km").isNull(), 1)).alias("null_depth"),
        F.count(F.when(F.col("updated").isNull(), 1)).alias("null_updated"),
    )


PARTITION_ROW_COUNTS_SQL = """
SELECT event_date, COUNT(*)::BIGINT AS "rows", COUNT(DISTINCT id)::BIGINT AS distinct_ids,
       COUNT(*) FILTER (WHERE mag IS NULL)::BIGINT AS null_mag,
       COUNT(*) FILTER (WHERE depth_km IS NULL)::BIGINT AS null_depth,
       COUNT(*) FILTER (WHERE updated IS NULL)::BIGINT AS null_updated
FROM event_store GROUP BY event_date
"""


def duplicate_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Event ids stored more than once, with their version range and number of days."""
    raw = tables.event_store(spark, root)
    return (
        raw.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("updated").alias("min_updated"),
            F.max("updated").alias("max_updated"),
            F.count_distinct("event_date").alias("days"),
        )
        .where(F.col("copies") >= 2)
    )


DUPLICATE_KEY_AUDIT_SQL = """
SELECT id, COUNT(*)::BIGINT AS copies, MIN(updated) AS min_updated, MAX(updated) AS max_updated,
       COUNT(DISTINCT event_date)::BIGINT AS days
FROM event_store GROUP BY id HAVING COUNT(*) >= 2
"""


def approx_distinct_events_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of delivered origin time: estimated distinct events and exact deliveries.

    The distinct count is a HyperLogLog++ sketch merged across tasks, so a hot day costs a
    fixed-size sketch per task instead of a shuffle of every id."""
    f = tables.features(spark, root).where(
        F.col("id").isNotNull() & F.col("properties.time").isNotNull()
    )
    return f.groupBy(utc_day_of_ms(F.col("properties.time")).alias("event_date")).agg(
        F.approx_count_distinct("id", APPROX_RSD).alias("distinct_events"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def approx_bucket_days_present(spark: SparkSession, root: str) -> DataFrame:
    """Per magnitude bucket of the whole raw layer: exact rows and estimated distinct days
    and ids (HyperLogLog++ sketches, merged after partial aggregation)."""
    raw = tables.event_store(spark, root).where(F.col("mag").isNotNull())
    return raw.groupBy(mag_bucket("mag").alias("mag_bucket")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct(utc_day("event_time"), APPROX_RSD).alias("days_present"),
        F.approx_count_distinct("id", APPROX_RSD).alias("distinct_ids"),
    )


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row totals a load logs: feed pages, features received and valid, raw and model rows."""
    received = tables.features(spark, root)
    parts = [
        tables.feed_pages(spark, root).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("feed_pages").alias("name"), "rows"
        ),
        received.agg(
            F.count(F.lit(1)).alias("a"), F.count(F.when(feat.is_valid(), 1)).alias("b")
        ).select(
            F.inline(
                F.array(
                    F.struct(F.lit("features_received").alias("name"), F.col("a").alias("rows")),
                    F.struct(F.lit("features_valid").alias("name"), F.col("b").alias("rows")),
                )
            )
        ),
        tables.event_store(spark, root).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("raw").alias("name"), "rows"
        ),
        tables.mag_rollup(spark, root).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("model").alias("name"), "rows"
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = """
SELECT 'feed_pages' AS name, COUNT(*)::BIGINT AS "rows" FROM feed_pages
UNION ALL SELECT 'features_received', COUNT(*)::BIGINT FROM quake_features
UNION ALL SELECT 'features_valid', COUNT(*)::BIGINT FROM quake_features
  WHERE id IS NOT NULL AND properties."time" IS NOT NULL AND geometry IS NOT NULL
    AND geometry.coordinates IS NOT NULL AND len(geometry.coordinates) >= 2
UNION ALL SELECT 'raw', COUNT(*)::BIGINT FROM event_store
UNION ALL SELECT 'model', COUNT(*)::BIGINT FROM mag_rollup
"""


def date_pruned_scan(spark: SparkSession, root: str, start_date="2022-03-01", end_date="2022-03-31") -> DataFrame:
    """Stored raw rows of an inclusive day window. The predicate is on the partition column,
    so a day-partitioned layer lists and reads only those day directories, and a flat file
    skips row groups by their statistics."""
    raw = tables.event_store(spark, root)
    return raw.where(F.col("event_date").between(F.lit(as_date(start_date)), F.lit(as_date(end_date))))


DATE_PRUNED_SCAN_SQL = """
SELECT * FROM event_store WHERE event_date BETWEEN DATE '2022-03-01' AND DATE '2022-03-31'
"""


# Lengths of time by which a page is looked up, in microseconds: a day, a minute, a second.
PAGE_SPANS: tuple[int, ...] = (MICROS_PER_DAY, 60_000_000, 1_000_000)


def _around_page(rows: DataFrame, first: int, last: int, span: int) -> tuple[DataFrame, int]:
    """The rows of those ``span``-long stretches of time that hold the positions ``first`` to
    ``last``, and how many rows lie before them. Only counts per stretch are put in order."""
    slot = F.floor(F.unix_micros("event_time") / F.lit(span))
    counted = rows.groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    upto = counted.withColumn("upto", F.sum("n").over(Window.orderBy("slot")))
    found = (
        upto.where((F.col("upto") >= first) & (F.col("upto") - F.col("n") < last))
        .agg(
            F.min("slot").alias("start"),
            F.max("slot").alias("end"),
            F.min(F.col("upto") - F.col("n")).alias("before"),
            F.max(F.col("slot").isNull()).alias("undated"),
        )
        .first()
    )
    if found["before"] is None:
        return rows.where(F.lit(False)), 0
    wanted = F.col("event_time").isNull() if found["undated"] else F.lit(False)
    if found["start"] is not None:
        wanted = wanted | (
            (F.col("event_time") >= F.timestamp_micros(F.lit(found["start"] * span)))
            & (F.col("event_time") < F.timestamp_micros(F.lit((found["end"] + 1) * span)))
        )
    return rows.where(wanted), found["before"]


def time_ordered_page(spark: SparkSession, root: str, offset: int = 1, limit: int = 20000) -> DataFrame:
    """One page of stored events in origin-time order (then id, then version with NULL
    first), using a 1-based offset. The page is the feature, so the limit is part of the result.

    A deep page is found by counting: rows per day say which days hold it, then rows per minute and
    second of those, until at most a page of earlier rows is left to sort. Each task then keeps at
    most two pages (``TakeOrderedAndProject``), however deep the offset, unless a single second holds
    more. Positions are numbered over the page only."""
    if offset < 1 or limit < 0:
        raise ValueError("offset is 1-based and limit must be non-negative")
    rows = tables.event_store(spark, root)
    columns = rows.columns
    skip = offset - 1
    for span in PAGE_SPANS:
        if skip <= limit or not limit:
            break
        rows, before = _around_page(rows, skip + 1, skip + limit, span)
        skip -= before
    order = [F.col("event_time").asc(), F.col("id").asc(), F.col("updated").asc_nulls_first()]
    page = rows.orderBy(*order).offset(skip).limit(limit)
    w = Window.orderBy(*order)
    return page.select((F.row_number().over(w) + F.lit(offset - 1)).cast("long").alias("position"), *columns)


TIME_ORDERED_PAGE_SQL = """
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY event_time, id, updated NULLS FIRST))::BIGINT AS position, *
  FROM event_store) WHERE position BETWEEN 1 AND 20000
"""


def area_activity_report(spark: SparkSession, root: str, strong: float = 4.5) -> DataFrame:
    """Stored events per area: all, strong ones, the greatest magnitude and the latest. The area is
    what follows the last comma of the place, in lower case and with single spaces; events without
    one form an area of their own (NULL)."""
    spaced = F.regexp_replace(F.lower(F.substring_index("place", ",", -1)), r"[ \t\n\r]+", " ")
    area = F.nullif(F.trim(spaced), F.lit(""))
    return (
        tables.event_store(spark, root)
        .groupBy(area.alias("area"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("mag") >= strong, 1)).alias("strong_events"),
            F.max("mag").alias("max_mag"),
            F.max("event_time").alias("latest_event"),
        )
    )


AREA_ACTIVITY_REPORT_SQL = r"""
SELECT nullif(trim(regexp_replace(lower(split_part(place, ',', -1)), '[ \t\n\r]+', ' ', 'g')), '') AS area,
       COUNT(*)::BIGINT AS events, COUNT(*) FILTER (WHERE mag >= 4.5)::BIGINT AS strong_events,
       MAX(mag) AS max_mag, MAX(event_time) AS latest_event
FROM event_store GROUP BY 1
"""
