"""Which fields the feed sends, of which type and since when, against those that the loader reads.

Page bodies are read as they are, without a schema, so a new, vanished or retyped field shows up
before a load fails on it or silently stores NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.sources import pages, tables

# The fields that the raw layer reads, by the object that holds them, with their JSON types.
FIELDS_READ: dict[str, dict[str, str]] = {
    "page": {"features": "array"},
    "feature": {"id": "string", "properties": "object", "geometry": "object"},
    "properties": {
        "time": "number",
        "updated": "number",
        "mag": "number",
        "place": "string",
        "type": "string",
        "status": "string",
    },
    "geometry": {"coordinates": "array"},
}
FIELD_MAP = "map<string, variant>"


def _object(v: Column) -> Column:
    """The fields of a JSON object; NULL for any other value."""
    return F.try_variant_get(v, "$", FIELD_MAP)


def json_type(v: Column) -> Column:
    """The JSON type of a variant."""
    kind = F.schema_of_variant(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit("null"))
        .when(F.try_variant_get(v, "$", "array<variant>").isNotNull(), F.lit("array"))
        .when(_object(v).isNotNull(), F.lit("object"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def _level(objects: DataFrame, level: str) -> DataFrame:
    """One row per field of each object in ``fields``, and per field that it should have but lacks."""
    sent = F.transform(
        F.map_entries("fields"), lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("json_type"))
    )
    lacking = F.filter(
        F.array(*[F.lit(f) for f in FIELDS_READ[level]]), lambda f: ~F.array_contains(F.map_keys("fields"), f)
    )
    absent = F.transform(lacking, lambda f: F.struct(f.alias("field"), F.lit("missing").alias("json_type")))
    return objects.where(F.col("fields").isNotNull()).select(
        F.lit(level).alias("level"), "fetched_at", F.inline(F.concat(sent, absent))
    )


def fields_sent(recorded: DataFrame) -> DataFrame:
    """Per level, field and JSON type of the successful pages in ``recorded``: the type that the raw
    layer expects, the number of objects and the first and last time it was fetched."""
    with pages.repeated_keys_allowed(recorded.sparkSession):
        body = pages.whole_json(F.col("body"))
        page = recorded.where(F.col("http_status") == 200).select("fetched_at", _object(body).alias("fields"))
        items = F.try_variant_get(F.col("fields")["features"], "$", "array<variant>")
        feature = page.select("fetched_at", F.explode(items).alias("v")).select("fetched_at", _object(F.col("v")).alias("fields"))
        inner = [
            _level(feature.select("fetched_at", _object(F.col("fields")[name]).alias("fields")), name)
            for name in ("properties", "geometry")
        ]
        found = _level(page, "page").unionByName(_level(feature, "feature"))
        for part in inner:
            found = found.unionByName(part)
    expected = F.lit(None).cast("string")
    for level, fields in FIELDS_READ.items():
        for field, kind in fields.items():
            expected = F.when((F.col("level") == level) & (F.col("field") == field), F.lit(kind)).otherwise(expected)
    return (
        found.groupBy("level", "field", "json_type")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .select("level", "field", "json_type", expected.alias("expected_type"), "occurrences", "first_seen", "last_seen")
    )


def feed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """The fields of all recorded pages, earlier and later ones."""
    return fields_sent(tables.feed_pages(spark, root).unionByName(tables.later_pages(spark, root)))


_EXPECTED = ", ".join(
    f"('{level}', '{field}', '{kind}')" for level, fields in FIELDS_READ.items() for field, kind in fields.items()
)

FEED_SCHEMA_DRIFT_SQL = f"""
WITH expected(level, field, expected_type) AS (VALUES {_EXPECTED}),
bodies AS (
  SELECT fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS o
  FROM (SELECT * FROM feed_pages UNION ALL BY NAME SELECT * FROM later_pages) WHERE http_status = 200),
page AS (SELECT * FROM bodies WHERE json_type(o) = 'OBJECT'),
feature AS (
  SELECT * FROM (
    SELECT fetched_at, unnest(CAST(o->'features' AS JSON[])) AS o FROM page WHERE json_type(o->'features') = 'ARRAY')
  WHERE json_type(o) = 'OBJECT'),
objects AS (
  SELECT 'page' AS level, * FROM page
  UNION ALL SELECT 'feature', * FROM feature
  UNION ALL SELECT 'properties', fetched_at, o->'properties' FROM feature WHERE json_type(o->'properties') = 'OBJECT'
  UNION ALL SELECT 'geometry', fetched_at, o->'geometry' FROM feature WHERE json_type(o->'geometry') = 'OBJECT'),
keys AS (SELECT level, fetched_at, o, unnest(json_keys(o)) AS field FROM objects),
found AS (
  SELECT level, fetched_at, field,
         CASE json_type(o->field) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                                  WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
  FROM keys
  UNION ALL
  SELECT o.level, o.fetched_at, e.field, 'missing' FROM objects o JOIN expected e ON o.level = e.level
  WHERE NOT list_contains(json_keys(o.o), e.field))
SELECT f.level, f.field, f.json_type, e.expected_type, COUNT(*)::BIGINT AS occurrences,
       MIN(fetched_at) AS first_seen, MAX(fetched_at) AS last_seen
FROM found f LEFT JOIN expected e ON e.level = f.level AND e.field = f.field
GROUP BY ALL
"""
