"""Feed page responses: decoding, validation and the paging reader's walk over them.

A page body is parsed once into Spark's binary ``VARIANT`` (``try_parse_json``), which tells
apart a body that is not JSON (NULL), a top-level value without a ``features`` array, and a
usable page, without a second parse. Features are then read field by field from the variant,
so one odd field type makes that field NULL instead of discarding the whole page.

Paging: a reader asks a time slice for offset 1, then advances by the page size of the page
it just read, and stops after a short page (fewer features than the page size, an empty page
included), at a missing offset, or at a failed response. Several attempts at one offset may be
recorded; the latest fetched one (ties: greatest page id) is the one the reader used.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.operators import features as feat

# Verdicts of a recorded page, in the order they are checked.
VERDICTS: tuple[str, ...] = ("http_error", "invalid_json", "no_features", "bad_feature", "ok")
SLICE_KEY: tuple[str, ...] = ("batch_id", "slice_start")


def _get(v: Column, path: str, ddl: str) -> Column:
    return F.try_variant_get(v, path, ddl)


def feature_fields(e: Column) -> dict[str, Column]:
    """Typed fields of one feature held as a variant."""
    return {
        "id": _get(e, "$.id", "string"),
        "time": _get(e, "$.properties.time", "bigint"),
        "updated": _get(e, "$.properties.updated", "bigint"),
        "mag": _get(e, "$.properties.mag", "double"),
        "place": _get(e, "$.properties.place", "string"),
        "type": _get(e, "$.properties.type", "string"),
        "status": _get(e, "$.properties.status", "string"),
        "felt": _get(e, "$.properties.felt", "bigint"),
        "coordinates": _get(e, "$.geometry.coordinates", "array<double>"),
    }


def _is_bad(e: Column) -> Column:
    f = feature_fields(e)
    return (
        f["id"].isNull()
        | f["time"].isNull()
        | f["coordinates"].isNull()
        | (F.size(f["coordinates"]) < 2)
    )


@contextmanager
def repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Let an object repeat a key (the last one counts), for frames built inside the block."""
    key = "spark.sql.variant.allowDuplicateKeys"
    old = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, old)


def whole_json(body: Column) -> Column:
    """The one JSON value that a text consists of, else NULL. The parser ignores whatever follows
    a value, so the text is parsed as the first of exactly two elements of an array, which fails
    for text behind the value, for several values, and for one that closes the array itself."""
    end = "end of page"
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{end}"]'))), "$", "array<variant>")
    whole = (F.size(pair) == 2) & (F.try_variant_get(F.get(pair, 1), "$", "string") == end)
    return F.when(whole, F.get(pair, 0))


def parse(pages: DataFrame) -> DataFrame:
    """Recorded pages (without the body) with ``_features`` (an ``array<variant>``, NULL
    unless the page is a 200 response holding an object with a features array), ``verdict``,
    ``n_features`` and ``n_bad``. Each body is parsed once and each feature checked once."""
    v = whole_json(F.col("body"))
    arr = F.try_variant_get(v, "$.features", "array<variant>")
    keep = [c for c in pages.columns if c != "body"]
    with repeated_keys_allowed(pages.sparkSession):
        read = pages.select(*keep, v.isNull().alias("_invalid"), arr.alias("_arr"))
    parsed = read.select(
        *keep,
        "_invalid",
        "_arr",
        F.when(F.col("_arr").isNotNull(), F.size(F.filter("_arr", _is_bad))).cast("long").alias("_nbad"),
    )
    verdict = (
        F.when(F.col("http_status") != 200, F.lit(VERDICTS[0]))
        .when(F.col("_invalid"), F.lit(VERDICTS[1]))
        .when(F.col("_arr").isNull(), F.lit(VERDICTS[2]))
        .when(F.col("_nbad") > 0, F.lit(VERDICTS[3]))
        .otherwise(F.lit(VERDICTS[4]))
    )
    usable = (F.col("http_status") == 200) & F.col("_arr").isNotNull()
    return parsed.select(
        *keep,
        F.when(usable, F.col("_arr")).alias("_features"),
        verdict.alias("verdict"),
        "_nbad",
    ).select(
        *keep,
        "_features",
        "verdict",
        F.when(F.col("verdict").isin(VERDICTS[3], VERDICTS[4]), F.size("_features").cast("long")).alias(
            "n_features"
        ),
        F.when(F.col("verdict").isin(VERDICTS[3], VERDICTS[4]), F.col("_nbad")).alias("n_bad"),
    )


def explode_features(parsed: DataFrame, keep: tuple[str, ...] = ("page_id", "batch_id")) -> DataFrame:
    """One row per listed feature of usable pages: ``feature_index`` and the typed fields."""
    rows = parsed.where(F.col("_features").isNotNull()).select(
        *keep, F.posexplode("_features").alias("feature_index", "_e")
    )
    fields = feature_fields(F.col("_e"))
    return rows.select(
        *keep,
        F.col("feature_index").cast("int").alias("feature_index"),
        *[c.alias(n) for n, c in fields.items()],
    )


def chosen_responses(meta: DataFrame) -> DataFrame:
    """Per (slice, offset) the response a reader used: latest ``fetched_at``, then greatest
    ``page_id``. A partial ``max`` over a struct, so retries collapse before the shuffle."""
    group = [*SLICE_KEY, "page_offset"]
    others = [c for c in meta.columns if c not in (*group, "fetched_at", "page_id")]
    picked = meta.groupBy(*group).agg(F.max(F.struct("fetched_at", "page_id", *others)).alias("_r"))
    return picked.select(*group, "_r.page_id", *[f"_r.{c}" for c in others])


CONSUMED = "array<struct<page_offset:bigint,page_id:bigint,seq:bigint,usable:boolean,n_features:bigint>>"


def _read_next(state: Column, page: Column) -> Column:
    """The reader's state after passing one recorded response: it reads the one at the offset
    it wants ``next``, and wants none after a failed or short page."""
    size, usable, count = page["page_limit"], page["usable"], page["n_features"]
    read = F.struct(
        page["page_offset"].alias("page_offset"),
        page["page_id"].alias("page_id"),
        (F.size(state["pages"]) + 1).cast("long").alias("seq"),
        usable.alias("usable"),
        F.when(usable, count.cast("long")).otherwise(F.lit(0).cast("long")).alias("n_features"),
    )
    after = F.when(usable & (size >= 1) & (count >= size), page["page_offset"] + size)
    moved = F.struct(after.alias("next"), F.concat(state["pages"], F.array(read)).alias("pages"))
    return F.when(page["page_offset"] == state["next"], moved).otherwise(state)


def slice_walks(parsed: DataFrame) -> DataFrame:
    """One row per recorded slice with ``pages``, the responses that a paging reader consumes in
    reading order (none when offset 1 was never answered). Only page metadata is gathered per
    slice (offsets, sizes and feature counts, never page bodies or features)."""
    meta = chosen_responses(
        parsed.select(
            "page_id",
            *SLICE_KEY,
            "page_offset",
            "page_limit",
            "fetched_at",
            F.col("_features").isNotNull().alias("usable"),
            F.size("_features").alias("n_features"),
        )
    )
    page = F.struct("page_offset", "page_id", "page_limit", "usable", "n_features")
    start = F.struct(F.lit(1).cast("long").alias("next"), F.array().cast(CONSUMED).alias("pages"))
    return (
        meta.groupBy(*SLICE_KEY)
        .agg(F.sort_array(F.collect_list(page)).alias("_found"))
        .select(*SLICE_KEY, F.aggregate("_found", start, _read_next)["pages"].alias("pages"))
    )


def consumed_pages(parsed: DataFrame) -> DataFrame:
    """The responses a paging reader consumes per slice, in reading order (``seq``)."""
    return slice_walks(parsed).select(*SLICE_KEY, F.inline("pages"))


def slice_summary(parsed: DataFrame) -> DataFrame:
    """Per slice: pages read, features read, whether reading failed, last offset read."""
    features = F.aggregate("pages", F.lit(0).cast("long"), lambda n, page: n + page["n_features"])
    return slice_walks(parsed).select(
        *SLICE_KEY,
        F.size("pages").cast("long").alias("pages_read"),
        features.alias("features_read"),
        F.exists("pages", lambda page: ~page["usable"]).alias("failed"),
        F.get(F.reverse("pages"), F.lit(0))["page_offset"].alias("last_offset"),
    )


def consumed_verdicts(parsed: DataFrame, consumed: DataFrame) -> DataFrame:
    """Consumed pages with their verdict; a page fails a run unless its verdict is ``ok``."""
    return consumed.join(parsed.select("page_id", "slice_end", "verdict"), "page_id")


def run_failures(verdicts: DataFrame) -> DataFrame:
    """Per failing run: the first failing consumed page (earliest slice, then reading order)."""
    bad = verdicts.where(F.col("verdict") != VERDICTS[4])
    first = F.min(F.struct("slice_start", "seq", "page_id", "page_offset", "verdict"))
    return bad.groupBy("batch_id").agg(first.alias("_f")).select(
        F.col("batch_id").alias("run_id"),
        F.col("_f.page_id").alias("page_id"),
        F.col("_f.slice_start").alias("slice_start"),
        F.col("_f.page_offset").alias("page_offset"),
        F.col("_f.verdict").alias("verdict"),
    )


def consumed_features(parsed: DataFrame, consumed: DataFrame) -> DataFrame:
    """Typed features of consumed usable pages, with their slice bounds."""
    pages = parsed.where(F.col("_features").isNotNull()).select("page_id", "slice_end", "_features")
    c = consumed.join(pages, "page_id")
    rows = c.select("batch_id", "slice_start", "slice_end", "page_id", F.explode("_features").alias("_e"))
    fields = feature_fields(F.col("_e"))
    return rows.select(
        "batch_id",
        "slice_start",
        "slice_end",
        "page_id",
        *[col.alias(n) for n, col in fields.items()],
    )


def in_slice() -> Column:
    """The feature's origin time lies in ``[slice_start, slice_end)``, so an event exactly on
    a midnight boundary belongs to one slice only."""
    t = F.timestamp_millis(F.col("time"))
    return (t >= F.col("slice_start")) & (t < F.col("slice_end"))


def flat_from_page_features(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Page features flattened to the ten raw columns (plus ``keep``)."""
    cols = feat.flat_columns(
        F.col("id"),
        F.col("time"),
        F.col("updated"),
        F.col("mag"),
        F.col("coordinates"),
        F.col("place"),
        F.col("type"),
        F.col("status"),
    )
    return rows.select(*[F.col(k) for k in keep], *cols)
