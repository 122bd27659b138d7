"""Batch table specs for the warehouse. Streaming jobs define theirs in their own modules.

Dated tables are partitioned by day and sorted by market. Partitioning by market would create too
many small partitions.
"""

from chartloom import schemas
from chartloom.sources.warehouse import TableSpec

STAGING = "staging"
ANALYTICS = "analytics"
EXPORTS = "exports"


def _snapshot_table_spec(
    namespace: str, name: str, schema: schemas.Schema
) -> TableSpec:
    return TableSpec(
        namespace, name, schema, partition_by="fetch_date", sort_by=("country",)
    )


RAW_TRACKS = _snapshot_table_spec(STAGING, "raw_tracks", schemas.RAW_TRACKS)

INVALID_RESPONSES = _snapshot_table_spec(
    STAGING,
    "broken_responses",
    {**schemas.SEARCH_RESPONSES, "error": "string", "fetch_date": "date"},
)

FAILED_RUNS = _snapshot_table_spec(
    STAGING,
    "failed_runs",
    {
        "country": "string",
        "run_at": "timestamp_ntz",
        "n_responses": "bigint",
        "n_missing": "bigint",
        "n_broken": "bigint",
        "reason": "string",
        "fetch_date": "date",
    },
)

REJECTED_BATCHES = _snapshot_table_spec(
    STAGING, "refused_batches", {**schemas.LOAD_BATCHES, "reason": "string"}
)

CONFORMED_ROWS = _snapshot_table_spec(STAGING, "conformed_rows", schemas.RAW_TRACKS)

# Rows from unknown batches have no fetch date, so this table is partitioned by error type.
REJECTED_ROWS = TableSpec(
    STAGING,
    "rejected_rows",
    {
        **schemas.BATCH_TRACKS,
        "country": "string",
        "fetch_date": "date",
        "fetched_at": "timestamp_ntz",
        "error": "string",
    },
    partition_by="error",
)

RUN_LOG = TableSpec(
    STAGING,
    "run_log",
    {
        "run_id": "string",
        "task": "string",
        "attempt": "int",
        "succeeded": "boolean",
        "error": "string",
        "finished_at": "timestamp_ntz",
        "run_date": "date",
    },
    partition_by="run_date",
)

# Consumed rows also store their topic partition and offset; both are null for other sources.
_STORED_FEED_SCHEMA = {
    **schemas.LIVE_FEED,
    "partition_no": "bigint",
    "msg_offset": "bigint",
    "day": "date",
}

LIVE_FEED = TableSpec(ANALYTICS, "live_feed", _STORED_FEED_SCHEMA, partition_by="day")

FEED_ARCHIVE = TableSpec(
    ANALYTICS,
    "feed_archive",
    _STORED_FEED_SCHEMA,
    partition_by="day",
    sort_by=("country", "received_at"),
)

REJECTED_MESSAGES = TableSpec(
    STAGING,
    "rejected_messages",
    {
        **schemas.FEED_MESSAGES,
        "error": "string",
        "received_at": "timestamp_ntz",
        "day": "date",
    },
    partition_by="day",
)

MART_TOP_TRACKS = _snapshot_table_spec(
    ANALYTICS,
    "mart_top_tracks",
    {
        "fetch_date": "date",
        "country": "string",
        "track_name": "string",
        "artist_name": "string",
        "popularity": "int",
        "rank": "bigint",
    },
)

MART_TOP_ARTISTS = _snapshot_table_spec(
    ANALYTICS,
    "mart_top_artists",
    {
        "fetch_date": "date",
        "country": "string",
        "artist_name": "string",
        "nb_tracks_in_top50": "bigint",
        "avg_popularity": "double",
    },
)

_MOMENTUM_SCHEMA = {
    "country": "string",
    "artist_name": "string",
    "pop_today": "double",
    "pop_yesterday": "double",
    "momentum_score": "double",
}

MART_ARTIST_MOMENTUM = TableSpec(
    ANALYTICS, "mart_artist_momentum", _MOMENTUM_SCHEMA, sort_by=("country",)
)

MARTS = {
    "top_tracks": MART_TOP_TRACKS,
    "top_artists": MART_TOP_ARTISTS,
    "artist_momentum": MART_ARTIST_MOMENTUM,
}

MOMENTUM_HISTORY = _snapshot_table_spec(
    ANALYTICS, "momentum_history", {"fetch_date": "date", **_MOMENTUM_SCHEMA}
)

REACH_SUMMARIES = _snapshot_table_spec(
    ANALYTICS,
    "reach_summaries",
    {
        "country": "string",
        "fetch_date": "date",
        "tracks": "binary",
        "artists": "binary",
    },
)

MODEL_QUALITY = TableSpec(
    ANALYTICS,
    "model_quality",
    {"day": "date", "model": "string", "measure": "string", "value": "double"},
    partition_by="day",
)
