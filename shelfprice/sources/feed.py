"""Staging of raw JSON Lines feeds.

Each raw line is parsed once, JVM-side, into a VARIANT.  A line is accepted when its
trimmed body is exactly one JSON object whose staging fields have allowed types;
otherwise it is set aside with a reason (``empty``, ``malformed`` or ``bad_value``)
instead of failing the load or vanishing.  Fields bind by name; absent fields are
NULL and unknown fields are ignored.  JSON numbers keep the text they were written
with, and strings keep their decoded characters unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.prices import epoch_millis_day
from shelfprice.functions.text import flatten_description
from shelfprice.settings import PORTAL_B, PortalSpec

# Staging columns of each portal, in table order.
STAGING_COLUMNS = {
    "portal_a": [
        ("site", "string"), ("crawl_date", "date"), ("country", "string"), ("url", "string"),
        ("portal_itemid", "string"), ("product_name", "string"), ("gender", "string"),
        ("brand", "string"), ("category", "string"), ("subcategory", "string"),
        ("price", "string"), ("currency", "string"), ("price_discount", "string"),
        ("sold_out", "boolean"), ("primary_label", "string"), ("image_url", "string"),
        ("text", "string"),
    ],
    "portal_b": [
        ("site", "string"), ("crawl_date", "bigint"), ("country", "string"), ("url", "string"),
        ("subfolder", "string"), ("portal_itemid", "string"), ("product_name", "string"),
        ("gender", "string"), ("brand", "string"), ("category", "string"),
        ("subcategory", "string"), ("price", "string"), ("currency", "string"),
        ("price_discount", "string"), ("sold_out", "boolean"), ("primary_label", "string"),
        ("image_url", "string"), ("text", "string"),
    ],
}

STAGING_DDL = {
    portal: ", ".join(f"{name} {kind}" for name, kind in cols)
    for portal, cols in STAGING_COLUMNS.items()
}

REJECT_COLUMNS = ["line_id", "feed", "file_name", "line_no", "arrived_at", "reason"]

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def trimmed_body(body: Column) -> Column:
    return F.regexp_replace(body, r"^\s+|\s+$", "")


def json_kind(field: Column) -> Column:
    """JSON kind of a parsed field.

    VOID (JSON null), STRING, BOOLEAN, ARRAY, OBJECT, INTEGER or NUMBER (a number with
    a fraction or exponent, even a zero one); NULL when the field is absent.
    """
    kind = F.regexp_extract(F.schema_of_variant(field), r"^[A-Z]+", 0)
    return (
        F.when(kind == "BIGINT", F.lit("INTEGER"))
        .when(kind.isin("DECIMAL", "DOUBLE", "FLOAT"), F.when(F.to_json(field).rlike("^-?[0-9]{19,}$"), F.lit("INTEGER")).otherwise(F.lit("NUMBER")))
        .otherwise(kind)
    )


def _is_absent_or_null(kind: Column) -> Column:
    return kind.isNull() | (kind == "VOID")


def _is_number(kind: Column) -> Column:
    return kind.isin("INTEGER", "NUMBER")


def strings_or_nulls(field: Column) -> Column:
    """True when an array field holds only strings and nulls."""
    elements = F.variant_get(field, "$", "array<variant>")
    return F.forall(elements, lambda e: F.is_variant_null(e) | F.to_json(e).startswith('"'))


def _scalar_ok(kind: Column) -> Column:
    return _is_absent_or_null(kind) | (kind == "STRING") | _is_number(kind)


def _as(field: Column, kind_name: str) -> Column:
    return F.variant_get(field, "$", kind_name)


#: What comes before a number outside of strings, and the number; strings are skipped whole.
_NUMBER = r'\G((?:"(?:[^"\\]|\\.)*+"|[^"0-9-])*+)(-?[0-9][0-9.eE+-]*)'


def with_text_numbers(body: Column) -> Column:
    """A JSON text parsed with every number as the string of characters it was written with.

    Parsers keep a number's value only, so that 1250.50 becomes 1250.5.
    """
    return F.try_parse_json(F.regexp_replace(body, _NUMBER, r'$1"$2"'))


def _scalar_text(field: Column, kind: Column, written: Column, path: str) -> Column:
    """Text of a single value; a number's comes from ``written``, the parse by :func:`with_text_numbers`."""
    return F.when(_is_number(kind), F.variant_get(written, path, "string")).otherwise(F.try_variant_get(field, "$", "string"))


def is_one_object(trimmed: Column, parsed: Column) -> Column:
    """True when trimmed text is exactly one complete JSON object.

    The variant parser stops after the first value, so trailing text such as a
    second object is caught by parsing the text as the only element of an array.
    """
    return (
        trimmed.startswith("{")
        & trimmed.endswith("}")
        & (F.json_array_length(F.concat(F.lit("["), trimmed, F.lit("]"))) == 1)
        & parsed.isNotNull()
    )


def parse_feed(lines: DataFrame, spec: PortalSpec) -> DataFrame:
    """Parse one portal's lines into staging columns plus ``reason`` (NULL when accepted).

    The result keeps the line's metadata columns so that accepted rows and rejects can
    both be taken from one parse.  Each line is parsed once into a VARIANT; the work is layered (variant, fields, types, reason, values) so that
    every expression is computed once per line.
    """
    columns = STAGING_COLUMNS[spec.name]
    meta = ["line_id", "feed", "file_name", "line_no", "arrived_at"]
    trimmed = F.col("_body")
    v = F.col("_v")

    base = lines.filter(F.col("feed") == spec.name).select(
        *meta, trimmed_body(F.col("body")).alias("_body")
    )
    parsed = base.select(*meta, "_body", F.try_parse_json(trimmed).alias("_v"))
    one_object = is_one_object(trimmed, v)
    fields = parsed.select(
        *meta, "_body",
        (trimmed == "").alias("_empty"),
        F.coalesce(one_object, F.lit(False)).alias("_object"),
        *[F.variant_get(v, f"$.{name}", "variant").alias(f"_x_{name}") for name, _ in columns],
    )
    typed = fields.select(
        "*", *[json_kind(F.col(f"_x_{name}")).alias(f"_k_{name}") for name, _ in columns]
    )
    scalar_names = [
        name for name, kind_name in columns
        if kind_name == "string" and not (name == "text" and spec.name == PORTAL_B.name)
    ]
    some_number = reduce(Column.__or__, [_is_number(F.col(f"_k_{name}")) for name in scalar_names])
    typed = typed.withColumn("_numbers", F.when(some_number, with_text_numbers(trimmed)))

    checks = []
    values = []
    for name, kind_name in columns:
        kind = F.col(f"_k_{name}")
        field = F.col(f"_x_{name}")
        if name == "crawl_date" and spec.date_encoding == "date":
            text = _as(field, "string")
            date = F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
            checks.append(_is_absent_or_null(kind) | ((kind == "STRING") & date.isNotNull()))
            values.append(date)
        elif name == "crawl_date":
            checks.append(_is_absent_or_null(kind) | (kind == "INTEGER"))
            values.append(_as(field, "bigint"))
        elif name == "sold_out":
            checks.append(_is_absent_or_null(kind) | (kind == "BOOLEAN"))
            values.append(_as(field, "boolean"))
        elif name == "text" and spec.name == PORTAL_B.name:
            is_list = (kind == "ARRAY") & strings_or_nulls(field)
            checks.append(_is_absent_or_null(kind) | (kind == "STRING") | is_list)
            listed = flatten_description(_as(field, "array<string>"))
            values.append(F.when(is_list, listed).otherwise(_as(field, "string")))
        else:
            checks.append(_scalar_ok(kind))
            values.append(_scalar_text(field, kind, F.col("_numbers"), f"$.{name}"))

    fields_ok = F.lit(True)
    for check in checks:
        fields_ok = fields_ok & F.coalesce(check, F.lit(False))
    reason = (
        F.when(F.col("_empty"), F.lit("empty"))
        .when(~F.col("_object"), F.lit("malformed"))
        .when(~fields_ok, F.lit("bad_value"))
    )
    with_reason = typed.withColumn("reason", reason)
    return with_reason.select(
        *meta,
        "reason",
        *[
            F.when(F.col("reason").isNull(), value).cast(kind_name).alias(name)
            for value, (name, kind_name) in zip(values, columns)
        ],
    )


# Catalyst pushes a filter on ``reason`` through the projections above and would
# re-evaluate the whole parse inside the filter.  Consumers therefore split parsed
# lines after a barrier: a write partitioned by ``outcome`` (``land_feed``) or a
# persisted frame (``accepted_rows`` / ``rejected_rows`` on a persisted parse).

def outcome() -> Column:
    return F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))


def staging_names(spec: PortalSpec) -> list[str]:
    return ["line_id"] + [name for name, _ in STAGING_COLUMNS[spec.name]]


def accepted_rows(parsed: DataFrame, spec: PortalSpec) -> DataFrame:
    """Staging rows (line_id plus the portal's staging columns) of accepted lines."""
    return parsed.filter(F.col("reason").isNull()).select(*staging_names(spec))


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def land_feed(lines: DataFrame, spec: PortalSpec, path: str, batch_id: int | None = None) -> None:
    """Parse once and write every line, partitioned by outcome (accepted or rejected).

    A batch of a stream is added to what is stored, by crawl day as well; repeating it replaces its own lines.
    """
    landed = parse_feed(lines, spec).withColumn("outcome", outcome())
    if batch_id is None:
        landed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("outcome").parquet(path)
        return
    day = snapshot_day(spec, F.col("crawl_date"))
    landed.withColumns({"crawl_day": day, "batch_id": F.lit(batch_id)}).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("outcome", "crawl_day", "batch_id").parquet(path)


def snapshot_day(spec: PortalSpec, crawl_date: Column) -> Column:
    """The snapshot date of a staged crawl_date value."""
    if spec.date_encoding == "epoch_millis":
        return epoch_millis_day(crawl_date)
    return crawl_date


def inferred_fields(lines: DataFrame, body: str = "body") -> DataFrame:
    """``lines`` with a column for every field that occurs in any of them, typed by its values.

    Fields with values of several kinds become text.  Lines that aren't one JSON object have NULL fields and
    their ``body`` in ``_corrupt_record``.  Other columns stay in front; a field of the same name gets the
    prefix ``field_``.
    """
    trimmed = trimmed_body(F.col(body))
    keep = [c for c in lines.columns if c != body]
    whole = F.when(is_one_object(trimmed, F.try_parse_json(trimmed)), trimmed)
    kinds = lines.select(F.schema_of_variant_agg(F.try_parse_json(whole))).first()[0]
    corrupt = F.when(whole.isNull(), F.col(body))
    if not kinds.startswith("OBJECT<"):
        return lines.select(*keep, corrupt.alias("_corrupt_record"))
    schema = re.sub(r"(?<=[<:])( ?)(VARIANT|VOID)(?=[,>])", r"\1STRING", kinds).replace("OBJECT<", "STRUCT<")
    parsed = lines.select(*keep, corrupt.alias("_corrupt_record"), F.from_json(whole, schema).alias("_fields"))
    names = [f.name for f in parsed.schema["_fields"].dataType]
    taken = {c.lower() for c in (*keep, "_corrupt_record")}
    return parsed.select(
        *keep,
        *[F.col("_fields")[name].alias(f"field_{name}" if name.lower() in taken else name) for name in names],
        "_corrupt_record",
    )


def day_filter(spec: PortalSpec, day) -> Column:
    """Predicate selecting one snapshot date (None: no date), written to reach the scan."""
    if day is None:
        return F.col("crawl_date").isNull()
    if spec.date_encoding == "epoch_millis":
        start = (day.toordinal() - 719_163) * 86_400_000
        return (F.col("crawl_date") >= F.lit(start)) & (F.col("crawl_date") < F.lit(start + 86_400_000))
    return F.col("crawl_date") == F.lit(day)


def map_by_paths(lines: DataFrame, paths: Sequence[str], columns: Sequence[str], body: str = "body") -> DataFrame:
    """Bind JSON fields to text columns through an ordered list of JSON paths.

    The n-th path (such as ``$.offer.price`` or ``$.text[0]``) fills the n-th of ``columns``; one that leads
    nowhere gives NULL, and numbers keep their written text.  Other input columns are kept
    in front, and ``accepted`` tells whether the body is one JSON object with single values at all paths.
    """
    if len(columns) != len(paths):
        raise ValueError(f"{len(paths)} paths for {len(columns)} columns")
    keep = [c for c in lines.columns if c != body]
    trimmed, parsed = F.col("_body"), F.col("_v")
    parsed_lines = lines.withColumn("_body", trimmed_body(F.col(body))).withColumns(
        {"_v": F.try_parse_json("_body"), "_numbers": with_text_numbers(F.col("_body"))}
    )
    found = parsed_lines.select(
        *keep, "_numbers", is_one_object(trimmed, parsed).alias("_object"),
        *[F.variant_get(parsed, path, "variant").alias(f"_x_{i}") for i, path in enumerate(paths)],
    )
    fields = [F.col(f"_x_{i}") for i in range(len(paths))]
    single = [F.coalesce(~json_kind(field).isin("OBJECT", "ARRAY"), F.lit(True)) for field in fields]
    values = [_scalar_text(field, json_kind(field), F.col("_numbers"), path) for field, path in zip(fields, paths)]
    return found.select(
        *keep, *[value.alias(name) for value, name in zip(values, columns)],
        F.coalesce(reduce(Column.__and__, single, F.col("_object")), F.lit(False)).alias("accepted"),
    )
