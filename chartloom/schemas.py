"""Schemas, keys and limits for the chart data. Schemas are never inferred from files."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# A snapshot is one market's chart on one day; a run is one market's pass over all search terms.
SNAPSHOT_KEY = ("country", "fetch_date")
CHART_ENTRY_KEY = (*SNAPSHOT_KEY, "track_id")
RUN_KEY = ("country", "run_at")
RESPONSE_KEY = (*RUN_KEY, "query_idx")
MESSAGE_OFFSET_KEY = ("partition_no", "msg_offset")

# Placeholder for names missing from the search response.
UNKNOWN = "Unknown"

# Maximum string length per column in code points, listed in validation order.
MAX_LENGTH = {
    "track_id": 100,
    "track_name": 300,
    "artist_name": 300,
    "album_name": 300,
    "country": 10,
}

# Popularity scores are clamped to this range.
MIN_SCORE = 50
MAX_SCORE = 99

# The national markets with their display names, in display order.
NATIONAL_MARKETS = {
    "FR": "France",
    "US": "United States",
    "JP": "Japan",
    "BR": "Brazil",
    "GB": "United Kingdom",
}

# Default search terms for a run, in query order.
DEFAULT_TERMS = (
    "pop hits",
    "top charts",
    "hits 2025",
    "popular music",
    "trending songs",
)

MARKETS = {"country": "string", "country_name": "string"}

SEARCH_TERMS = {"query_idx": "bigint", "term": "string"}

SEARCH_RESPONSES = {
    "country": "string",
    "run_at": "timestamp_ntz",
    "query_idx": "bigint",
    "body": "string",
}

SEARCH_HIT = {
    "track_id": "string",
    "track_name": "string",
    "artist_name": "string",
    "album_name": "string",
    "duration_ms": "int",
}

LOAD_BATCHES = {
    "batch_id": "bigint",
    "country": "string",
    "fetch_date": "date",
    "loaded_at": "timestamp_ntz",
}

BATCH_TRACKS = {
    "row_id": "bigint",
    "batch_id": "bigint",
    "track_id": "string",
    "track_name": "string",
    "artist_name": "string",
    "album_name": "string",
    "popularity": "int",
    "duration_ms": "int",
}

RAW_TRACKS = {
    "id": "bigint",
    "track_id": "string",
    "track_name": "string",
    "artist_name": "string",
    "album_name": "string",
    "country": "string",
    "popularity": "int",
    "duration_ms": "int",
    "fetch_date": "date",
    "fetched_at": "timestamp_ntz",
}

# Business columns of a snapshot row, excluding load metadata (row ID and timestamp).
SNAPSHOT_COLUMNS = (
    *CHART_ENTRY_KEY,
    "track_name",
    "artist_name",
    "album_name",
    "popularity",
    "duration_ms",
)

MESSAGE = {
    "track_id": "string",
    "track_name": "string",
    "artist_name": "string",
    "country": "string",
    "popularity": "int",
}

FEED_MESSAGES = {
    "partition_no": "bigint",
    "msg_offset": "bigint",
    "sent_at": "timestamp_ntz",
    "payload": "binary",
}

LIVE_FEED = {"id": "bigint", **MESSAGE, "received_at": "timestamp_ntz"}

INPUT_TABLES = {
    "markets": MARKETS,
    "search_terms": SEARCH_TERMS,
    "search_responses": SEARCH_RESPONSES,
    "load_batches": LOAD_BATCHES,
    "batch_tracks": BATCH_TRACKS,
    "raw_tracks": RAW_TRACKS,
    "feed_messages": FEED_MESSAGES,
    "live_feed": LIVE_FEED,
}


def to_ddl(schema: Schema) -> str:
    """Format ``schema`` as a Spark DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
