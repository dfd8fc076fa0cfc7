"""Expressions over JSON held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.schemas import OBJECT_FIELDS


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(c: str | Column) -> Column:
    """True when the text is a JSON object; False for other JSON, invalid text or NULL."""
    return F.coalesce(F.json_object_keys(_c(c)).isNotNull(), F.lit(False))


def is_one_json_value(c: str | Column) -> Column:
    """True when the text is exactly one valid JSON value; False for any other text, NULL for NULL.

    Spark's JSON functions ignore whatever follows the first value.  A text that is valid both as the
    only element of an array and as the only value of an object has nothing after it.
    """
    col = _c(c)
    return F.when(col.isNotNull(), F.try_parse_json(F.concat(F.lit('{"v":'), col, F.lit("}"))).isNotNull()
                  & F.coalesce(F.json_array_length(F.concat(F.lit("["), col, F.lit("]"))) == 1, F.lit(False)))


def is_one_json_object(c: str | Column) -> Column:
    """True when the text is exactly one JSON object with nothing after it; False otherwise, NULL included."""
    return F.coalesce(_c(c).rlike(r"^\s*\{") & is_one_json_value(c), F.lit(False))


def is_json_array(c: str | Column) -> Column:
    """True when the text is a JSON array (possibly empty); False otherwise, NULL included."""
    return F.coalesce(F.json_array_length(_c(c)).isNotNull(), F.lit(False))


def canonical_json(c: str | Column) -> Column:
    """Canonical JSON text (keys sorted, no insignificant white space) or the text itself
    when it does not parse, so that equal JSON values compare equal as text."""
    col = _c(c)
    return F.coalesce(F.to_json(F.try_parse_json(col)), col)


def json_array_elements(c: str | Column, element: T.StructType) -> Column:
    """The parsed elements of a JSON array text, or NULL when the text is not an array.

    Elements are parsed one by one, so an element that is not an object is NULL and leaves
    the others as they are.
    """
    col = _c(c)
    texts = F.from_json(col, T.ArrayType(T.StringType()))
    return F.when(is_json_array(col), F.transform(texts, lambda e: F.when(is_json_object(e), F.from_json(e, element))))


# Parse schema of an object record.  Booleans are typed so that only JSON booleans
# are accepted; everything else is read as text (strings as their value, other
# scalars and nested values as their JSON text) and typed afterwards.
RECORD_PARSE_SCHEMA = T.StructType([
    T.StructField(name, T.BooleanType() if kind == "boolean" else T.StringType())
    for name, kind in OBJECT_FIELDS])


def object_record_struct(body: str | Column) -> Column:
    """The body parsed once against the object parse schema (booleans typed, the rest text)."""
    return F.from_json(_c(body), RECORD_PARSE_SCHEMA)


def typed_record_fields(parsed: str) -> list[Column]:
    """The 57 typed object columns from a struct column made by :func:`object_record_struct`.

    Absent keys and JSON null give NULL.  bigint columns take JSON integers or text
    holding an integer; boolean columns only JSON booleans; string columns take strings,
    other values as their JSON text.
    """
    out = []
    for name, kind in OBJECT_FIELDS:
        value = F.col(parsed).getField(name)
        if kind == "bigint":
            value = value.try_cast("bigint")
        out.append(value.alias(name))
    return out


def json_kind(v: Column) -> Column:
    """Kind of a VARIANT value: object, array, string, integer, number, boolean or null."""
    schema = F.schema_of_variant(v)
    return (F.when(v.isNull() | (schema == "VOID"), "null")
            .when(schema.startswith("OBJECT"), "object")
            .when(schema.startswith("ARRAY"), "array")
            .when(schema == "STRING", "string")
            .when(schema == "BOOLEAN", "boolean")
            .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | schema.rlike(r"^DECIMAL\(\d+,0\)$"),
                  "integer")
            .otherwise("number"))
