"""JSON helpers built on Spark's variant type (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from partline.functions.text import col_of

# Variant type names that hold a JSON number.
_NUMERIC = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def json_object(c) -> Column:
    """Parse JSON text into ``map<string, variant>``; NULL unless an object."""
    # The parser stops after the first value; the mark behind it must follow.
    both = F.from_json(F.concat(F.lit("["), col_of(c), F.lit(',{"":0}]')), "array<map<string,variant>>")
    whole = F.filter(F.array(both), lambda x: (F.size(x) == 2) & F.map_contains_key(F.get(x, F.lit(1)), ""))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def _is_number(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return kind.isin(*_NUMERIC) | kind.startswith("DECIMAL")


def _number_text(v: Column) -> Column:
    """Text that is the same for equal numbers.  From 2**53 on, where doubles
    skip whole numbers, it is that of the whole number."""
    number = F.try_variant_get(v, "$", "double")
    whole = F.when(F.abs(number) >= 2.0 ** 53, F.try_variant_get(v, "$", "decimal(38,0)"))
    return F.coalesce(whole.cast("string"), number.cast("string"))


def json_canon(v: Column) -> Column:
    """Comparable text of a variant value.

    Numbers compare by value (5 equals 5.0), JSON null is the text ``null``,
    everything else compares by its JSON form (object keys are sorted).
    A missing value (SQL NULL) stays NULL.
    """
    return F.when(v.isNull(), F.lit(None).cast("string")) \
            .when(_is_number(v), F.concat(F.lit("n:"), _number_text(v))) \
            .otherwise(F.to_json(v))


def json_get(m: Column, key: str) -> Column:
    """Member ``key`` of a parsed object (variant), NULL when absent."""
    return F.try_element_at(m, F.lit(key))


def _object_test(v: Column) -> Column:
    # Any object converts to an empty struct; nothing else does.  Cheaper
    # than computing the full schema of the value.
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def parse_object(c) -> Column:
    """Parse JSON text into a variant; NULL unless the text is a JSON object."""
    # The parser stops after the first value; the mark behind it must follow.
    both = F.try_parse_json(F.concat(F.lit("["), col_of(c), F.lit(',"end"]')))
    v = F.try_variant_get(both, "$[0]", "variant")
    return F.when(_object_test(v) & (F.try_variant_get(both, "$[1]", "string") == "end"), v)


def member(v: Column, key: str) -> Column:
    """Member ``key`` of a variant object (names match exactly), NULL when absent."""
    return F.try_variant_get(v, "$['" + key.replace("'", "\\'") + "']", "variant")


def integral_long(v: Column) -> Column:
    """A variant JSON integer as a 64-bit integer; NULL for anything else."""
    kind = F.schema_of_variant(v)
    integral = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | \
        (kind.startswith("DECIMAL") & kind.endswith(",0)"))
    return F.when(integral, F.try_variant_get(v, "$", "bigint"))


def number_long(v: Column) -> Column:
    """Any variant JSON number cast to a 64-bit integer; NULL otherwise."""
    kind = F.schema_of_variant(v)
    numeric = kind.isin(*_NUMERIC) | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, "$", "bigint"))


def number_double(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    numeric = kind.isin(*_NUMERIC) | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, "$", "double"))


def text_value(v: Column) -> Column:
    """A variant as text: strings unquoted, JSON null as NULL, others as JSON."""
    kind = F.schema_of_variant(v)
    return F.when(kind == "STRING", F.try_variant_get(v, "$", "string")) \
            .when(kind == "VOID", F.lit(None).cast("string")) \
            .otherwise(F.to_json(v))


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def is_object(v: Column) -> Column:
    return _object_test(v)


def json_long(m: Column, key: str) -> Column:
    """Member ``key`` as a 64-bit integer; NULL when absent, null or not integral."""
    return integral_long(json_get(m, key))


def json_number_as_long(m: Column, key: str) -> Column:
    """Member ``key`` cast to a 64-bit integer when it is any JSON number."""
    return number_long(json_get(m, key))


def json_double(m: Column, key: str) -> Column:
    return number_double(json_get(m, key))


def json_string(m: Column, key: str) -> Column:
    """Member ``key`` as text: strings unquoted, other values as JSON."""
    return text_value(json_get(m, key))


def json_is_string(m: Column, key: str) -> Column:
    return is_string(json_get(m, key))


def json_is_object(m: Column, key: str) -> Column:
    return is_object(json_get(m, key))


def same_json(x: Column, y: Column) -> Column:
    """Two variant values are equal as JSON: same text, or equal numbers
    (5 equals 5.0).  A missing value (SQL NULL) equals only another missing
    one; JSON null is a value."""
    text_equal = F.to_json(x) == F.to_json(y)
    return F.when(x.isNull() | y.isNull(), x.isNull() & y.isNull()) \
            .when(text_equal, F.lit(True)) \
            .otherwise(F.coalesce(_is_number(x) & _is_number(y) &
                                  (_number_text(x) == _number_text(y)), F.lit(False)))


def changed_keys(before: Column, after: Column) -> Column:
    """Sorted names whose values differ between two parsed objects.

    A key on one side only counts as changed; NULL differs from any value.
    One pass pairs the two maps by key.
    """
    diff = F.map_zip_with(before, after, lambda k, x, y: ~same_json(x, y))
    return F.array_sort(F.map_keys(F.map_filter(diff, lambda k, v: v)))
