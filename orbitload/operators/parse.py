"""Parsing landed service answers into documents and elements.

Bodies are parsed once with ``try_parse_json`` into Spark's VARIANT type, which
keeps the distinctions a load needs and ``from_json`` loses: invalid JSON versus
a valid body of the wrong shape, an absent field versus an explicit null, an
array versus an object. Everything here is a narrow (per-row) transform, so it
runs where the landed rows are read, before any shuffle; the raw bodies never
cross the network.

Response-level reasons, first that applies: ``no_response``, ``http_error``,
``bad_json``, ``no_envelope`` and, for catalogue pages, ``no_page``.
Element-level reasons: ``missing_id``, ``no_approach``, ``bad_number`` for the
feed and ``missing_id``, ``no_approach_array`` for the catalogue.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitload.functions import decimal_or_null, is_decimal_text, whole_number

LARGE_BODY = 20_000_000  # bytes; any shorter body fits the parser
BODIES_READ = 128
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_OBJECT_START = r"^[ \t\n\r]*\{"


def evaluate_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, each evaluated exactly once per row.

    Catalyst pushes filters below projections by substituting the projected
    expressions, so a filter on a parsed value would parse the body again for
    every predicate. A single-row ``inline`` generator is a boundary filters
    on its output cannot cross: parsing and extraction happen once.
    """
    produced = F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()])))
    return frame.select(*frame.columns, produced)


def prepare_session(spark: SparkSession) -> None:
    """Settings that parsing needs; they stay in the session.

    Of repeated keys in a JSON object the last counts. Parquet scans hold no
    more than :data:`BODIES_READ` rows at once: by default a task holds 4,096,
    which are more than an executor's memory for answers of hundreds of kB.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    size = "spark.sql.parquet.columnarReaderBatchSize"
    if int(spark.conf.get(size)) > BODIES_READ:
        spark.conf.set(size, str(BODIES_READ))


def parsed_bodies(responses: DataFrame, **fields: Callable[[Column], Column]) -> DataFrame:
    """``responses`` with ``fields`` and ``_reason`` in place of the body.

    ``fields`` maps column names to functions of the whole body as one JSON
    value, NULL where it is not. They are evaluated where the body is parsed,
    so that neither the body nor its parsed form is copied from row to row: a
    task holds few copies of a large answer.

    The parser stops after the first value, so the body is parsed as the first
    element of an array that ends with the body's own hash, which no body
    holds: anything after the value then shows.

    A body that is too large for the parser looks like a broken one. A second
    reader without that limit tells them apart: a valid one stops the job, by
    its id, instead of being left out.
    """
    prepare_session(responses.sparkSession)
    end = F.xxhash64("body").cast("string")
    ended = F.concat(F.lit("["), "body", F.lit(',"'), end, F.lit('"]'))
    texts = F.from_json(ended, "array<string>", STRICT_JSON)
    too_large = (F.col("http_status") == 200) & (F.octet_length("body") >= LARGE_BODY) & (
        F.size(texts) == 2) & (F.get(texts, F.lit(1)) == end)
    stop = F.raise_error(F.concat(F.lit("answer "), F.col("response_id").cast("string"), F.lit(" is too large to parse")))
    parts = F.coalesce(F.try_parse_json(ended), F.when(too_large, stop.cast("variant")))

    def document(parts: Column) -> Column:
        whole = (F.try_variant_get(parts, "$[1]", "string") == end) & F.try_variant_get(parts, "$[2]", "variant").isNull()
        return F.when(whole, F.try_variant_get(parts, "$[0]", "variant"))

    def values(doc: Column) -> Column:
        reason = _response_reason(F.col("http_status"), F.col("body"), doc)
        return F.struct(*[field(doc).alias(name) for name, field in fields.items()], reason.alias("_reason"))

    # Each transform of a single element gives a name to a value that is used several times.
    produced = F.inline(F.transform(F.transform(F.array(parts), document), values))
    return responses.select(*[c for c in responses.columns if c != "body"], produced)


def _response_reason(status: Column, body: Column, doc: Column) -> Column:
    return (
        F.when(status.isNull() | body.isNull(), F.lit("no_response"))
        .when(status != 200, F.lit("http_error"))
        .when(doc.isNull(), F.lit("bad_json"))
    )


def feed_documents(responses: DataFrame, **extra) -> DataFrame:
    """Landed feed rows with ``days`` (the day map) and ``response_reason``.

    ``days`` is ``map<string, variant>``; ``response_reason`` is NULL for a
    usable response. The body column is dropped once parsed. ``extra`` maps
    column names to functions of the parsed document, evaluated on the same
    parse.
    """
    with_days = parsed_bodies(
        responses,
        days=lambda doc: F.when(
            F.col("http_status") == 200,
            F.try_variant_get(doc, "$.near_earth_objects", "map<string,variant>"),
        ),
        **extra,
    )
    reason = F.coalesce("_reason", F.when(F.col("days").isNull(), F.lit("no_envelope")))
    return with_days.withColumn("response_reason", reason).drop("_reason")


def feed_day_arrays(documents: DataFrame, every_answer: bool = False) -> DataFrame:
    """One row per day key of each usable feed document.

    Adds ``day`` (the key text), ``date`` and ``objects`` (``array<variant>``,
    NULL when the day's value is not an array). With ``every_answer``,
    documents that are unusable or without days have one row with NULL ``day``.
    """
    usable = F.col("response_reason").isNull()
    if every_answer:
        entries = F.explode_outer(F.when(usable, F.col("days")))
    else:
        documents, entries = documents.where(usable), F.explode("days")
    days = documents.select("*", entries.alias("day", "_day_value")).drop("days")
    return evaluate_once(
        days,
        date=F.try_to_date("day", "yyyy-MM-dd"),
        objects=F.try_variant_get("_day_value", "$", "array<variant>"),
    ).drop("_day_value")


def feed_elements(documents: DataFrame, every_answer: bool = False) -> DataFrame:
    """One row per element of every day array of every usable feed document.

    Keeps the document columns and adds ``position`` (zero-based), the ten
    daily fields and ``reason`` (NULL for a valid record). With
    ``every_answer``, documents and days without elements have one row with
    NULL ``position``, whose record is not valid.
    """
    explode = F.posexplode_outer if every_answer else F.posexplode
    elements = (
        feed_day_arrays(documents, every_answer)
        .select("*", explode("objects").alias("position", "_obj"))
        .drop("objects")
    )
    obj = F.col("_obj")
    raw = evaluate_once(
        elements,
        id=F.try_variant_get(obj, "$.id", "string"),
        name=F.try_variant_get(obj, "$.name", "string"),
        est_diameter_min=F.try_variant_get(obj, "$.estimated_diameter.meters.estimated_diameter_min", "double"),
        est_diameter_max=F.try_variant_get(obj, "$.estimated_diameter.meters.estimated_diameter_max", "double"),
        is_potentially_hazardous=F.try_variant_get(obj, "$.is_potentially_hazardous_asteroid", "boolean"),
        _approaches=F.try_variant_get(obj, "$.close_approach_data", "array<variant>"),
    ).drop("_obj")
    first = F.get(F.col("_approaches"), 0)
    texts = evaluate_once(
        raw,
        _n_approaches=F.coalesce(F.array_size("_approaches"), F.lit(0)),
        _date_text=F.try_variant_get(first, "$.close_approach_date", "string"),
        _velocity_text=F.try_variant_get(first, "$.relative_velocity.kilometers_per_hour", "string"),
        _distance_text=F.try_variant_get(first, "$.miss_distance.kilometers", "string"),
        orbiting_body=F.try_variant_get(first, "$.orbiting_body", "string"),
    ).drop("_approaches")
    velocity, distance = F.col("_velocity_text"), F.col("_distance_text")
    reason = (
        F.when(F.col("id").isNull(), F.lit("missing_id"))
        .when(F.col("_n_approaches") == 0, F.lit("no_approach"))
        .when(~(is_decimal_text(velocity) & is_decimal_text(distance)), F.lit("bad_number"))
    )
    context = [c for c in elements.columns if c != "_obj"]
    return texts.select(
        *context,
        "id",
        "name",
        "est_diameter_min",
        "est_diameter_max",
        "is_potentially_hazardous",
        F.try_to_date("_date_text", "yyyy-MM-dd").alias("close_approach_date"),
        decimal_or_null(velocity).alias("velocity_kph"),
        decimal_or_null(distance).alias("miss_distance_km"),
        "orbiting_body",
        reason.alias("reason"),
    )


def browse_documents(responses: DataFrame) -> DataFrame:
    """Landed catalogue rows with ``objects`` (``array<variant>``), page
    metadata and ``response_reason`` (NULL for a usable page)."""

    def answered(doc: Column) -> Column:
        return (F.col("http_status") == 200) & doc.isNotNull()

    fields = parsed_bodies(
        responses,
        is_object=lambda doc: answered(doc) & F.col("body").rlike(JSON_OBJECT_START),
        objects=lambda doc: F.when(answered(doc), F.try_variant_get(doc, "$.near_earth_objects", "array<variant>")),
        page_number=lambda doc: F.when(answered(doc), whole_number(doc, "$.page.number")),
        total_pages=lambda doc: F.when(answered(doc), whole_number(doc, "$.page.total_pages")),
        total_elements=lambda doc: F.when(answered(doc), whole_number(doc, "$.page.total_elements")),
    )
    reason = (
        F.when(F.col("_reason").isNotNull(), F.col("_reason"))
        .when(F.col("objects").isNull(), F.lit("no_envelope"))
        .when(F.col("page_number").isNull() | F.col("total_pages").isNull(), F.lit("no_page"))
    )
    return fields.withColumn("response_reason", reason).drop("_reason")


def browse_elements(documents: DataFrame, every_answer: bool = False) -> DataFrame:
    """One row per element of ``near_earth_objects`` of every usable page.

    Adds ``position``, ``page`` (= page.number), the catalogue fields and
    ``reason`` (NULL for a valid object). Also keeps ``approaches``, the raw
    approach array, for reports that explode the history. With
    ``every_answer``, pages that are unusable or without objects have one row
    with NULL ``position`` and the page's reason.
    """
    usable = F.col("response_reason").isNull()
    if every_answer:
        objects = F.posexplode_outer(F.when(usable, F.col("objects")))
    else:
        documents, objects = documents.where(usable), F.posexplode("objects")
    elements = documents.select("*", objects.alias("position", "_obj")).drop("objects")
    obj = F.col("_obj")
    fields = evaluate_once(
        elements,
        page=F.col("page_number"),
        id=F.try_variant_get(obj, "$.id", "string"),
        name=F.try_variant_get(obj, "$.name", "string"),
        absolute_magnitude_h=F.try_variant_get(obj, "$.absolute_magnitude_h", "double"),
        is_potentially_hazardous=F.try_variant_get(obj, "$.is_potentially_hazardous_asteroid", "boolean"),
        est_diameter_min=F.try_variant_get(obj, "$.estimated_diameter.meters.estimated_diameter_min", "double"),
        est_diameter_max=F.try_variant_get(obj, "$.estimated_diameter.meters.estimated_diameter_max", "double"),
        approaches=F.try_variant_get(obj, "$.close_approach_data", "array<variant>"),
    ).drop("_obj")
    return fields.withColumn("n_close_approaches", F.array_size("approaches").cast("bigint")).withColumn(
        "reason",
        F.when(F.col("position").isNull(), F.col("response_reason"))
        .when(F.col("id").isNull(), F.lit("missing_id"))
        .when(F.col("approaches").isNull(), F.lit("no_approach_array")),
    )
