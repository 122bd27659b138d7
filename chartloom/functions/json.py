"""Spark SQL expressions for strict JSON parsing.

Leaf values are parsed as variants. Unlike parsing directly into typed columns, this distinguishes
a missing key (SQL null) from a JSON null, and a number from a quoted number.

The expressions are SQL strings because they add up to hundreds of nodes, and building each node
through the Column API takes several JVM calls.
"""

from pyspark.sql import SparkSession

from chartloom.schemas import MAX_LENGTH, Schema

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'corrupt'
)"""


def pushdown_barrier(expr: str) -> str:
    """Wrap ``expr`` to block predicate pushdown, so downstream filters do not recompute it.

    The optimizer inlines a projected expression into every filter that it pushes below the
    projection, but it cannot push those filters below a generator.
    """
    return f"explode(array({expr}))"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in the session's variants, keeping the last value as structs do.

    By default, any duplicate key fails the whole document, even if the key is unused. Spark only
    exposes this as a session config, not as an expression option.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _seal(text: str) -> str:
    return f"CAST(xxhash64({text}) AS STRING)"


def parse_document(text: str, fields: str) -> str:
    """Parse ``text`` as one object with the DDL ``fields``, for use with :func:`unwrap_document`.

    Spark ignores trailing content after the first JSON value, so the text is parsed as an array
    element between two sentinels that hold its checksum. The input could close the array early,
    but it cannot forge a sentinel because it would have to contain its own hash.
    """
    sentinel = f"""'{{"_seal":"', {_seal(text)}, '"}}'"""
    envelope = f"""concat('{{"documents":[', {sentinel}, ',', {text}, ',', {sentinel}, ']}}')"""
    schema = f"documents array<struct<{fields}, _seal string>>, corrupt string"
    return pushdown_barrier(
        f"from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS})"
    )


def unwrap_document(parsed: str, text: str) -> str:
    """Return the parsed object, or null unless ``text`` is exactly one object of that schema."""
    sentinel_checks = (
        f"get({parsed}.documents, {index})._seal = {_seal(text)}" for index in (0, 2)
    )
    conditions = [
        f"{parsed}.corrupt IS NULL",
        f"size({parsed}.documents) = 3",
        *sentinel_checks,
    ]
    return f"IF({' AND '.join(conditions)}, get({parsed}.documents, 1), NULL)"


def get_variant_field(variant: str, key: str) -> str:
    """Return the variant at ``key``, or null if it is missing or ``variant`` is not an object."""
    return f"try_variant_get({variant}, '$.{key}')"


def cast_variant(variant: str, data_type: str) -> str:
    """Cast a variant to ``data_type``; a JSON null becomes a SQL null."""
    return f"try_variant_get({variant}, '$', '{data_type}')"


def text_or_null(variant: str) -> str:
    """Return the value of a JSON string, or null for any other type."""
    return f"IF(schema_of_variant({variant}) = 'STRING', {cast_variant(variant, 'string')}, NULL)"


def cast_variant_struct(variants: str, schema: Schema) -> str:
    """Cast a struct of variants to the types in ``schema``."""
    fields = (
        f"{cast_variant(f'{variants}.{name}', data_type)} AS {name}"
        for name, data_type in schema.items()
    )
    return f"struct({', '.join(fields)})"


def _is_type_mismatch(variant: str, data_type: str) -> str:
    if data_type == "string":
        mismatch = f"schema_of_variant({variant}) <> 'STRING'"
    else:
        mismatch = f"schema_of_variant({variant}) <> 'BIGINT' OR {cast_variant(variant, data_type)} IS NULL"
    return f"NOT is_variant_null({variant}) AND ({mismatch})"


def field_error(variants: str, typed_values: str, schema: Schema) -> str:
    """Validate a struct of ``variants`` against the string and integer columns of ``schema``.

    ``typed_values`` is the same struct after :func:`cast_variant_struct`. Evaluates to the first
    applicable error of ``missing_key``, ``wrong_type`` and ``too_long``, or null if valid.
    """
    missing = (f"{variants}.{name} IS NULL" for name in schema)
    wrong_type = (
        _is_type_mismatch(f"{variants}.{name}", data_type)
        for name, data_type in schema.items()
    )
    too_long = (
        f"length({typed_values}.{name}) > {limit}"
        for name, limit in MAX_LENGTH.items()
        if name in schema
    )
    return f"""CASE
        WHEN {" OR ".join(missing)} THEN 'missing_key'
        WHEN {" OR ".join(wrong_type)} THEN 'wrong_type'
        WHEN {" OR ".join(too_long)} THEN 'too_long'
    END"""
