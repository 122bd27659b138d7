"""Generate small input tables of edge cases. All data, including the malformed JSON, is synthetic.

The data satisfies only the tables' key and non-null constraints. It includes problems that real
loads might have: duplicate tracks within a slice, extreme scores, oversized strings, references to
missing batches and terms, frequent ties, and timestamps in the test session's daylight-saving gap.
"""

import json
import random
from datetime import date, datetime, time, timedelta

DAYS = [
    date(2024, 3, 16) + timedelta(days=n) for n in (0, 1, 2, 4, 5, 8, 9, 10, 13, 14, 15)
]
GAP_HOUR = datetime(2024, 3, 31, 2)
COUNTRIES = [
    "FR",
    "FR",
    "FR",
    "US",
    "JP",
    "fr",
    "FR-002K",
    "",
    "a/b=c",
    "FR' OR '1'='1",
]
NAMES = [
    *("Ann", "Ann", "Ann", " Ann", "ann ", "Ann\t", "An\N{NO-BREAK SPACE}n", "an  n"),
    *("Zoé", "Zoe\N{COMBINING ACUTE ACCENT}"),
    *("Bo", "Cy", "Di", "Ed", 'Say "hi"\\', "two\nlines", "ルツヒト", "～", "🎵" * 25),
    *("", "  ", "Unknown", None),
]
TRACK_IDS = [*(f"t{n}" for n in range(24)), "T1", "t1 ", "", None]
SCORES = [
    *range(70, 76),
    *range(70, 76),
    50,
    99,
    100,
    0,
    -3,
    -4,
    None,
    2**31 - 1,
    -(2**31),
]
DURATIONS = [122_100, 300, 299, -300, 0, None, 2**31 - 1, 180_000]
SEARCH_TERMS = [(7, "last"), (-1, "same"), (2**40, "same"), (3, "it's {odd}")]

BAD_ITEMS = [
    *(5, "text", [], {}, {"name": "no id"}, {"id": 7}, {"id": "x" * 101}),
    *({"id": "a", "name": 1}, {"id": "a", "name": "é" * 301}),
    *(
        {"id": "a", "artists": value}
        for value in ("Ann", {}, [None], [{}], [{"name": 1}], ["Ann"])
    ),
    *({"id": "a", "album": value} for value in ("", [], {"id": 1}, {"name": ["x"]})),
    *({"id": "a", "duration_ms": value} for value in ("5", 5.0, 2**31, True)),
]
BAD_BODIES = [
    *(
        None,
        "",
        "<html>",
        "null",
        "[]",
        "{}",
        '{"tracks": []}',
        '{"tracks": {"items": {}}}',
    ),
    *(
        '{"tracks": {"items": null}}',
        '{"tracks": {"items": [',
        '{"tracks": {"items": []}} tail',
    ),
    *(json.dumps({"tracks": {"items": [{"id": "fine"}, item]}}) for item in BAD_ITEMS),
]


def _random_track(rng):
    return {
        "track_id": rng.choice(TRACK_IDS),
        "track_name": rng.choice(NAMES),
        "artist_name": rng.choice(NAMES),
        "popularity": rng.choice(SCORES),
    }


def _random_full_track(rng):
    return {
        **_random_track(rng),
        "album_name": rng.choice(NAMES),
        "duration_ms": rng.choice(DURATIONS),
    }


def _generate_raw_tracks(rng):
    rows = [
        {**_random_full_track(rng), "country": country, "fetch_date": day}
        for day in DAYS
        for country in COUNTRIES
        for _ in range(rng.choice([0, 1, 4, 25, 40]))
    ]
    # Each track ID shares a title with the next, linking all editions into one long chain.
    rows += [
        {
            "track_id": f"c{n * 7 % 40}",
            "track_name": f"Edition {n + step}",
            "artist_name": "Bo",
        }
        | {"country": "GB", "fetch_date": DAYS[step]}
        for n in range(40)
        for step in (0, 1)
    ]
    ids = rng.sample(range(-1_000, 2**40), len(rows))
    for row, row_id in zip(rows, ids, strict=True):
        loaded_at = datetime.combine(row["fetch_date"], time(2, 30, 0, 1))
        row.update(
            id=row_id, fetched_at=loaded_at + timedelta(days=rng.choice([0, 0, 2]))
        )
    return rows


def _random_search_item(rng):
    if rng.random() < 0.05:
        return None
    guest = rng.choice(
        [{"name": f"Guest {rng.randrange(400)}"}, {"name": 5}, {}, None, "Bo"]
    )
    lead = {"name": rng.choice([rng.choice(NAMES), f"Lead {rng.randrange(400)}"])}
    optional_fields = {
        "name": rng.choice([*NAMES, "é" * 300]),
        "artists": rng.choice(
            [None, [], [lead], [lead, guest], [lead, lead, guest, {"name": " Cy"}]]
        ),
        "album": rng.choice([None, {}, {"name": rng.choice(NAMES), "extra": [1]}]),
        "duration_ms": rng.choice(DURATIONS),
        "Name": 5,
    }
    track_id = rng.choice(
        [None, f"t{rng.randrange(12)}", *[f"t{rng.randrange(300)}"] * 8]
    )
    included_fields = {
        key: value for key, value in optional_fields.items() if rng.random() < 0.8
    }
    return {"id": track_id, **included_fields}


def _generate_search_responses(rng):
    rows = []
    for run_index in range(70 + len(BAD_BODIES)):
        run_at = GAP_HOUR + timedelta(
            days=rng.choice([-6, 0, 0, 1]), seconds=53 * run_index
        )
        term_indexes = [index for index, _ in SEARCH_TERMS if rng.random() < 0.97]
        term_indexes += [5] * (rng.random() < 0.2)
        n_items = rng.choice([0, 3, 20])
        bodies = [
            json.dumps(
                {
                    "tracks": {
                        "items": [_random_search_item(rng) for _ in range(n_items)]
                    }
                }
            )
            for _ in term_indexes
        ]
        if run_index >= 70:
            bodies[-1] = BAD_BODIES[run_index - 70]
        country = rng.choice(COUNTRIES)
        rows += [
            (country, run_at, *response)
            for response in zip(term_indexes, bodies, strict=True)
        ]
    return rows + rng.choices(rows, k=40)


def _generate_batches(rng):
    days = [DAYS[0], DAYS[-1], DAYS[-1] + timedelta(days=1)]
    batches = [
        (
            n,
            rng.choice(COUNTRIES),
            rng.choice(days),
            GAP_HOUR + timedelta(minutes=40 * (n % 3)),
        )
        for n in range(40)
    ]
    rows = [
        {**_random_full_track(rng), "row_id": row_id, "batch_id": rng.randrange(6, 43)}
        for row_id in rng.sample(range(-500, 2**40), 600)
    ]
    for column in ("track_id", "track_name", "artist_name", "album_name") * 2:
        rng.choice(rows)[column] = "é" * 100 + " " * 201
        rng.choice(rows)[column] = "🎵" * 100
    return batches, rows


def _random_message(rng):
    return {**_random_track(rng), "country": rng.choice([*COUNTRIES, None])}


def _generate_payloads(rng):
    valid_json = json.dumps(_random_message(rng) | {"country": "FR"})
    overrides = [
        {"popularity": value} for value in ("77", 77.0, 1e22, True, 2**31, [1])
    ]
    overrides += [{"track_id": 5}, {"country": {}}, {"track_name": "é" * 301}]
    overrides += [{"extra": {"country": 1}}]
    texts = [
        "",
        "null",
        "[]",
        "{}",
        f"[{valid_json}]",
        valid_json[:-1],
        f"{valid_json} x",
        f"{valid_json},{valid_json}",
    ]
    texts += [
        valid_json.replace("country", "Country"),
        valid_json.replace('"', "'"),
        f" {valid_json}\n",
    ]
    texts += [json.dumps(json.loads(valid_json) | override) for override in overrides]
    texts += [
        json.dumps(_random_message(rng), ensure_ascii=rng.random() < 0.5)
        for _ in range(500)
    ]
    undecodable = [None, b"\xff" + valid_json.encode(), valid_json.encode("utf-16")]
    return undecodable + [text.encode() for text in texts]


def _random_timestamp(rng):
    seconds = rng.choice([0, 30, 60, 120, 181, 240, 3_540, 3_599])
    hours = rng.choice([-27, -26, -3, -2, 0, 1])
    return GAP_HOUR + timedelta(
        hours=hours, seconds=seconds, microseconds=rng.choice([0, 0, 1])
    )


def generate_tables(seed=0):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    batches, batch_rows = _generate_batches(rng)
    payloads = _generate_payloads(rng)
    offsets = rng.sample([*range(99_700, 100_300), 2**45], len(payloads))
    return {
        "markets": [
            ("FR", "France"),
            ("US", None),
            ("GB", "Britain"),
            ("", ""),
            ("ZZ", "Nowhere"),
        ],
        "search_terms": SEARCH_TERMS,
        "search_responses": _generate_search_responses(rng),
        "load_batches": batches,
        "batch_tracks": batch_rows,
        "raw_tracks": _generate_raw_tracks(rng),
        "feed_messages": [
            (rng.choice([0, 0, 0, 3, 70]), offset, _random_timestamp(rng), payload)
            for offset, payload in zip(offsets, payloads, strict=True)
        ],
        "live_feed": [
            {
                **_random_message(rng),
                "id": row_id,
                "received_at": _random_timestamp(rng),
            }
            for row_id in rng.sample(range(-50, 2**40), 700)
        ],
    }
