"""Small synthetic input tables dense in edge cases: ties, nulls, boundaries and malformed text."""

import json
import random
from datetime import timedelta

from playlog.operators.named_queries import NAMED_QUERIES
from tests.support import (
    CSV_HEADER,
    at,
    csv_record,
    genre,
    item,
    artist_response,
    page,
    play,
    poll_response,
)

ARTISTS = [*(f"a{number}" for number in range(12)), "A1", "é", "", None]
TRACKS = [*(f"t{number}" for number in range(14)), "T1", "", None]
NAMES = [
    "Velmo",
    "VELMO ",
    " vel  mo",
    "Vélmo",
    "El🌙o",
    "el%o",
    "a\\b",
    'x,"y"\nz',
    "Ж",
    "",
    None,
]
TITLES = [
    *NAMES,
    "Night drive",
    "Night drove",
    "nightdrive",
    "Nigt driv",
    "🌙",
    "ﬁn",
    "  ",
]
CSV_TITLES = ["Plain", "", '""', '"a,""b""\r\nc"', " null "]
GENRES = ["pop", "Pop", "rock", " ", "", None]
DURATIONS = [180_000, 60_300, 20_000, 30_000, 0, -1, -180_000, 2**31 - 1, None]

# Plays cluster around DST transitions, year and month boundaries, and the tests' current time.
BASE_TIMESTAMPS = [
    "1969-12-31 23:50",
    "2006-01-01 05:40",
    "2022-12-31 23:40",
    "2024-01-01 05:50",
    "2024-03-10 02:10",
    "2024-03-10 07:40",
    "2024-11-03 06:00",
    "2024-11-03 07:00",
    "2024-12-30 18:00",
    "2024-12-31 23:45",
    "2025-01-01 17:45",
    "2025-01-30 16:30",
    "2025-04-01 04:30",
    "2025-04-20 23:30",
    "2025-04-27 23:30",
    "2025-04-28 04:30",
    "2025-04-30 16:30",
    "2025-05-01 04:30",
]
TIME_STEPS = [
    timedelta(seconds=seconds) for seconds in (0.25, 20, 30, 30, 180, 1800, 1800.000001)
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '{"items": [',
    "<html>",
    '{"items": []} tail',
    "{'id': 1}",
]


def tables(seed=0):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    plays = _generate_plays(rng)
    polls = _generate_polls(rng, plays)
    return {
        "plays": plays,
        "excluded_plays": [
            *rng.choices(plays, k=60),
            *[row for row in plays if row["listener_id"] == 6],
            {"listener_id": 1},
            {"played_at_utc": plays[0]["played_at_utc"]},
        ],
        "genres": [
            genre(artist, rng.choice(GENRES), artist_name=rng.choice(NAMES))
            for artist in ARTISTS[4:-1]
        ],
        "saved_tracks": [
            {
                "listener_id": listener,
                "track_id": track,
                "song_name": "Liked",
                "added_at_utc": added_at,
            }
            for listener in (1, 2, 3, 4, 9)
            for track in rng.sample(TRACKS[:-1], 7)
            for added_at in [
                rng.choice([None, at("2025-01-01"), at(rng.choice(BASE_TIMESTAMPS))])
            ]
        ],
        "play_responses": _simulate_landed_responses(rng, polls),
        "artist_responses": _simulate_landed_responses(
            rng, _generate_lookups(rng, polls)
        ),
        "library_responses": _simulate_landed_responses(rng, _generate_pages(rng)),
        "batch_files": [
            {
                "listener_id": n % 3 + 1,
                "written_at": at(f"2025-04-30 00:{n:02}"),
                "content": text,
            }
            for n, text in enumerate(_generate_extracts(rng))
        ],
        "archive_files": [
            {"listener_id": n % 3 + 1, "file_path": f"{n}/day{suffix}", "content": text}
            for n, text in enumerate(_generate_extracts(rng))
            for suffix in rng.choices([".csv", ".csv.bak", ".CSV"], [8, 1, 1])
        ],
        "query_requests": _generate_requests(rng),
    }


def _generate_plays(rng):
    rows = {}
    for listener in range(1, 7):
        for base_time in rng.sample(
            BASE_TIMESTAMPS, len(BASE_TIMESTAMPS) - 3 * (listener - 1)
        ):
            played_at, track = at(base_time), None
            for _ in range(rng.randint(1, 12)):
                track = rng.choice([track, *rng.choices(TRACKS, k=2)])
                dates = [played_at.date(), at(base_time).date(), None]
                rows[listener, played_at] = play(
                    played_at,
                    listener,
                    track,
                    rng.choice(ARTISTS),
                    played_date_utc=rng.choices(dates, [8, 1, 1])[0],
                    song_name=rng.choice(TITLES),
                    artist_name=rng.choice(NAMES),
                    album_name=rng.choice(NAMES),
                    song_link=rng.choice([track, "", None]),
                    song_duration_ms=rng.choice(DURATIONS),
                    last_updated_datetime_utc=rng.choice(
                        [None, played_at, at("2025-04-01")]
                    ),
                    source=rng.choices(["native", "import", "Native"], [6, 4, 1])[0],
                )
                played_at += rng.choice(TIME_STEPS)
    return list(rows.values())


def _generate_polls(rng, plays):
    def generate_item():
        played_at = rng.choice(plays[:150])["played_at_utc"] + rng.choice(
            [0, 0, 7]
        ) * timedelta(1)
        variants = [
            f"{played_at.isoformat()}Z",
            str(played_at),
            "2025-02-30T00:00:00Z",
            None,
        ]
        (timestamp,) = rng.choices(variants, [6, 3, 1, 1])
        overrides = rng.choice(
            [{}, {}, {"album": None}, {"album": {"images": [{}]}}, {"name": None}]
        )
        artist_ids = rng.choices(ARTISTS, k=rng.choices([0, 1, 2, 3], [2, 90, 2, 1])[0])
        full_item = item(timestamp, rng.choice(TRACKS), artist_ids, **overrides)
        return rng.choices(
            [full_item, {"played_at": timestamp}, None, 7], [40, 2, 1, 1]
        )[0]

    return [
        poll_response(
            at("2025-04-29 21:55") + timedelta(hours=2 * poll_no),
            *items,
            listener=listener,
        )
        for listener in (1, 2, 8)
        for poll_no in range(10)
        for items in [[generate_item() for _ in range(rng.choice([0, 3, 12, 50]))]]
    ]


def _generate_lookups(rng, polls):
    return [
        artist_response(
            row["fetched_at"] + timedelta(seconds=delay),
            artist,
            *rng.choices(GENRES[:2], k=rng.randint(0, 2)),
            listener=row["listener_id"],
            name=rng.choice(["Name", "Name", None]),
            requested_id=rng.choice([artist, artist, "a1"]),
        )
        for row in polls
        for delay in (-1, 0, 20, 400, 600, 600.5)
        for artist in [rng.choice(ARTISTS)]
    ]


def _generate_pages(rng):
    page_sequences = [[1], [1], [1, 2], [1, 2, 3], [2], [1, 3], [0, 1]]
    return [
        page(
            f"2025-04-2{day} 10:00",
            page_no,
            *rng.choices(TRACKS, k=rng.choice([0, 6])),
            last=(page_no == page_numbers[-1]) != (rng.random() < 0.1),
            listener=listener,
            title=rng.choice(["Liked", "Liked", "Retitled", None]),
        )
        for listener in range(2, 14)
        for day in range(rng.randint(1, 3))
        for page_numbers in [rng.choice(page_sequences)]
        for page_no in page_numbers
    ]


def _simulate_landed_responses(rng, responses):
    def sample_fault():
        status = rng.choice([403, 500])
        body = rng.choice(MALFORMED_PAYLOADS)
        return rng.choices(
            [{}, {"http_status": status}, {"payload": body}], [10, 1, 1]
        )[0]

    received = [row | sample_fault() for row in responses]
    received += rng.sample(received, len(received) // 5)
    return rng.sample(received, len(received))


def _generate_extracts(rng):
    def maybe_corrupt(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.07 else value

    def generate_line():
        text = csv_record(
            maybe_corrupt(
                f"{rng.choice(BASE_TIMESTAMPS)}:{rng.choice(['00', '07.5Z'])}",
                "",
                '""',
                "soon",
            ),
            title=maybe_corrupt(rng.choice(CSV_TITLES), 'a"b', "a,b"),
            duration=maybe_corrupt(
                rng.choice(["1000", "", "-5"]), "2.5", "-2.5", "3m", "2147483648"
            ),
            date=maybe_corrupt(rng.choice(["", "2024-02-29"]), "2023-02-29"),
            stamp=maybe_corrupt(rng.choice(["", "2025-01-01 00:00:00"]), "junk"),
        )
        return maybe_corrupt(text, text[:-1] + "\r\n")

    bodies = [
        "".join(generate_line() for _ in range(rng.randint(1, 5))) for _ in range(50)
    ]
    fuzzed_bodies = [
        maybe_corrupt(body, body[:-1], body[:-30], body + "\n") for body in bodies
    ]
    return [
        "",
        CSV_HEADER,
        CSV_HEADER.strip(),
        *[CSV_HEADER + body for body in fuzzed_bodies],
    ]


def _generate_requests(rng):
    literal_terms = ["el", "", "ж", "a5", "zzz", None]
    search_terms = [*literal_terms, "EL_O", "%", "_", "v%o", "el\\%o", "a\\\\b", "\\v"]

    def generate_arguments():
        args = {
            "start_date": rng.choice(
                ["0001-01-01", "2024-01-01", "2024-11-03", "2025-04-21"]
            ),
            "end_date": rng.choice(
                ["2024-12-31", "2025-01-01", "2025-04-28", "9999-12-31"]
            ),
            "limit": rng.choice([0, 1, 3, 3, 10**12, None]),
            "artist_filter": rng.choice(search_terms),
            "artist_name_or_id": rng.choice(search_terms),
        }
        invalid_args = [{"limit": limit} for limit in (-1, "3", 1.5)]
        invalid_args += [{"end_date": "2025-02-30"}, {"start_date": None}]
        payloads = [json.dumps(args), json.dumps(args | rng.choice(invalid_args))]
        return rng.choices([*payloads, rng.choice(MALFORMED_PAYLOADS)], [12, 3, 1])[0]

    requests = [
        {
            "request_id": request_id,
            "listener_id": rng.choice([1, 1, 2, 3, 99]),
            "asked_at": at("2025-04-30"),
            "query_name": rng.choice(
                [*NAMED_QUERIES, *NAMED_QUERIES, "TOP_SONGS", None]
            ),
            "arguments": generate_arguments(),
        }
        for request_id in range(400)
    ]
    return requests + requests[:20]
