"""Parse search response bodies into pages, and explode pages into hits and artist credits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions import json
from chartloom.operators.ranking import first_row_per_key
from chartloom.schemas import RESPONSE_KEY, SEARCH_HIT, UNKNOWN

_BODY_DDL = """
    tracks struct<items array<struct<
        id variant, name variant, artists array<variant>, album variant, duration_ms variant
    >>>
"""

_UNKNOWN_EXPR = f"CAST('{UNKNOWN}' AS VARIANT)"

# Extract each item's five fields as variants. A field is null only if a required key is missing.
_FIELDS_EXPR = f"""
    transform(items, item -> IF(item IS NULL, NULL, struct(
        item.id AS track_id,
        coalesce(item.name, {_UNKNOWN_EXPR}) AS track_name,
        IF(size(item.artists) > 0, {json.get_variant_field("item.artists[0]", "name")}, {_UNKNOWN_EXPR})
            AS artist_name,
        coalesce(
            {json.get_variant_field("item.album", "name")},
            IF(schema_of_variant(item.album) NOT IN ('VOID', 'OBJECT<>'), NULL, {_UNKNOWN_EXPR})
        ) AS album_name,
        coalesce(item.duration_ms, CAST(0 AS VARIANT)) AS duration_ms
    )))
"""

_HITS_EXPR = f"""
    transform(fields, item -> IF(item IS NULL, NULL, {json.cast_variant_struct("item", SEARCH_HIT)}))
"""

_ITEM_ERRORS_EXPR = f"""
    zip_with(fields, hits, (item, hit) ->
        IF(item IS NULL, NULL, {json.field_error("item", "hit", SEARCH_HIT)}))
"""

_ERROR_EXPR = f"""
    CASE WHEN body IS NULL THEN 'no_body'
         WHEN document IS NULL THEN 'malformed'
         WHEN items IS NULL THEN 'no_items'
         ELSE get(array_compact({_ITEM_ERRORS_EXPR}), 0) END
"""

_CREDITS_EXPR = f"""
    transform(items, item -> struct(
        {json.cast_variant("item.id", "string")} AS track_id,
        transform(item.artists, artist -> trim({json.text_or_null(json.get_variant_field("artist", "name"))}))
            AS artists
    ))
"""


def deduplicate_pages(pages: DataFrame, *tie_breakers: str) -> DataFrame:
    """Keep one page per search request, preferring valid pages over invalid ones."""
    return first_row_per_key(
        pages, RESPONSE_KEY, [F.asc_nulls_first("error"), *tie_breakers]
    )


def parse_pages(responses: DataFrame) -> DataFrame:
    """Parse, validate and deduplicate responses, returning one row per response key.

    ``hits`` and ``credits`` have one element per page item. ``error`` is null for a valid page;
    otherwise it holds the failure reason, and ``body`` retains the raw text for quarantine.

    Identical responses are deduplicated map-side, so each body is parsed only once.
    """
    json.allow_duplicate_keys(responses.sparkSession)
    pages = (
        responses.groupBy(*RESPONSE_KEY)
        .agg(F.sort_array(F.collect_set("body")).alias("bodies"))
        .select(*RESPONSE_KEY, F.posexplode_outer("bodies").alias("answer", "body"))
        .selectExpr("*", f"{json.parse_document('body', _BODY_DDL)} AS parsed")
        .selectExpr("*", f"{json.unwrap_document('parsed', 'body')} AS document")
        .selectExpr("*", "document.tracks.items")
        .selectExpr("*", f"{_FIELDS_EXPR} AS fields")
        .selectExpr("*", f"{_HITS_EXPR} AS hits")
        .selectExpr("*", f"{json.pushdown_barrier(_ERROR_EXPR)} AS error")
        .selectExpr(
            *RESPONSE_KEY,
            "answer",
            "error",
            "IF(error IS NULL, NULL, body) AS body",
            "hits",
            f"{_CREDITS_EXPR} AS credits",
        )
    )
    return deduplicate_pages(pages, "answer").drop("answer")


def explode_hits(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per non-null hit, with its zero-based position ``pos``."""
    return (
        pages.filter(F.isnull("error"))
        .select(*RESPONSE_KEY, F.posexplode_outer("hits").alias("pos", "hit"))
        .filter(F.isnotnull("hit"))
        .select(*RESPONSE_KEY, "pos", "hit.*")
    )


def explode_credits(pages: DataFrame) -> DataFrame:
    """Return ``country``, ``track_id`` and trimmed ``artists`` for each item that has artists.

    The array preserves credit order; missing or non-string artist names are null.
    """
    return (
        pages.filter(F.isnull("error"))
        .select("country", F.inline_outer("credits"))
        .filter(F.size("artists") > 0)
    )
