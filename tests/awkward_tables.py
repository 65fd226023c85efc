"""Small tables covering every edge case that the schemas allow.

All data is synthetic, and the malformed lines and corrupt archives are intentional.
"""

import random
from datetime import datetime, timedelta, timezone
from math import inf, nan

from tests.support import build_zip

MAX_ID = 2**63 - 1
START_OF_2000 = 946_684_800
FEED_START = 1_703_980_800

MOVIES = [
    (1, "Alpha (1995)", "Comedy|Drama"),
    (2, '"Beta" Returns, The (1995)', "Action"),
    (3, "Gamma: Part 2 (Gamma deux) (1998)", "Action"),
    (4, "Trailing (1995) ", "Drama|Comedy"),
    (5, "1984", " Drama | Drama||drama"),
    (6, None, None),
    (7, "", ""),
    (8, "Signed (-12 )", "|"),
    (9, "Tabbed (\t123)", "Action|Éclair"),
    (10, "映画 🎬 (2030)", "Action|Comedy|Drama"),
    (11, "Point (19.5)", "Comedy|Drama"),
    (12, "Range (2003-2006)", "Horror"),
    (13, "Never Rated (1950)", "Western|Action"),
    (-4, "7)", "Comedy"),
    (MAX_ID, "Last (+200)", "Comedy"),
]
RATING_LINES = [
    "1::2::3.5::946684799",
    "1::2::3.5::946684799",
    " 007 ::\t-4::05.50::-1 ",
    "1::1::NA::NA",
    f"{MAX_ID}::{-MAX_ID - 1}::-0.5::0",
    f"1::3::{'9' * 400}::5",
    f"{'0' * 50}8::5::2::946684800",
    None,
    "",
    " \t ",
    "user::movie::rating::time",
    "1::2::3",
    "1::2::3::4::",
    "1::2::3::4::5::6::7",
    "1,2,3,4",
    "1:::2::3::4",
    f"{MAX_ID + 1}::2::3::4",
    "+1::2::3::4",
    "NA::2::3::4",
    '1::"2"::3::4',
    "1::٢::3::4",
    "1::2::::4",
    "1::2::3.::4",
    "1::2::.5::4",
    "1::2::1e3::4",
    "1::2::na::4",
    "1::2::3::4.0",
    "1::2::3::4\n",
]
MOVIE_LINES = [
    "1::First Try (1990)::Drama",
    '2::"Beta" Returns, The (1995)::Action',
    "4::A::B::C",
    "5::Only",
    " 1\t:: Padded (1995) :: Comedy ",
    "-4:::Colon (2001)::",
    "x::No Id (1999)::Drama",
    f"{MAX_ID + 1}::Too Large::Drama",
    "3",
    "",
    None,
]

_USERS = [*range(1, 40), -7, MAX_ID]
_RATED_MOVIES = [movie for movie, _, _ in MOVIES if movie != 13] + [77, 78]
_RATINGS = [half_stars / 2 for half_stars in range(1, 11)] * 4 + [0.0, 3.7, 8.0, -0.2]
_RATINGS += [None, nan, inf, -inf]
_TIMESTAMPS = [
    None,
    0,
    -1,
    START_OF_2000 - 1,
    START_OF_2000,
    START_OF_2000,
    1_600_000_000,
    1_600_000_001,
    FEED_START,
]


def _random_skewed_pair(rng, users=_USERS, movies=_RATED_MOVIES):
    """Return a random (user, movie) pair, skewed so that ID 1 gets about a third of each column."""
    return tuple(
        1 if rng.random() < 1 / 3 else rng.choice(ids) for ids in (users, movies)
    )


def _history(rng):
    rows = [
        (*_random_skewed_pair(rng), rng.choice(_RATINGS), rng.choice(_TIMESTAMPS))
        for _ in range(600)
    ]
    duplicates = [(2, 2, 4.0, START_OF_2000)] * 300
    single_rating_rows = [
        (100 + n, 200 + n // 2, 1.0 + n % 5, START_OF_2000 + n) for n in range(30)
    ]
    return rows + duplicates + single_rating_rows + [(99, 99, None, None)]


def _random_event_time(rng):
    return (
        FEED_START
        + rng.randrange(3) * 86_400
        + rng.randrange(8) * 1800
        + rng.randrange(2)
    )


def _build_rating_feed(rng):
    events = []
    for event_id in range(400):
        ts = _random_event_time(rng)
        delay = timedelta(
            seconds=rng.choice([-5, 1, 3600, 10**6]), microseconds=rng.randrange(2)
        )
        logged_at = datetime.fromtimestamp(ts, timezone.utc) + delay
        pair = _random_skewed_pair(rng, [1, 2, 3, 4, 500], [2, 3, 13, 77, 600])
        rating = 0.5 if pair[1] == 2 else rng.choice(_RATINGS)
        events.append(
            (event_id, *pair, rating, rng.choice([ts] * 9 + [None]), logged_at)
        )
    events += rng.choices(events, k=80)
    rng.shuffle(events)
    return events


def _build_archives(history):
    def to_dat(rows):
        fields = [
            ["NA" if value is None else str(value) for value in row] for row in rows
        ]
        return "".join("::".join(row) + "\n" for row in fields)

    edge_case_lines = "\r\n".join(line for line in RATING_LINES if line is not None)
    first_archive = build_zip(
        ("ratings.dat", to_dat(history[:500])), ("movies.dat", to_dat(MOVIES[:3]))
    )
    contents = [
        first_archive,
        build_zip(
            ("a/ratings.dat", to_dat(history[500:])), ("b/ratings.dat", edge_case_lines)
        ),
        build_zip(
            ("a/movies.dat", to_dat(MOVIES)),
            ("b/movies.dat", "\r".join(MOVIE_LINES[:-1])),
        ),
        build_zip(("notes.txt", "1::1::5::1")),
        first_archive[: len(first_archive) // 2],
        None,
    ]
    return [
        (index, f"delivery-{index}.zip", content)
        for index, content in enumerate(contents)
    ]


def build_tables():
    """Return the rows of every table, keyed by table name."""
    rng = random.Random(1)
    history = _history(rng)
    probe_pairs = [
        _random_skewed_pair(rng, [*_USERS, 500, 99], [*_RATED_MOVIES, 13, 600])
        for _ in range(200)
    ]
    return {
        "ratings": history,
        "movies": MOVIES,
        "probe_ratings": [
            (index, *pair, rng.choice(_RATINGS), rng.choice(_TIMESTAMPS))
            for index, pair in enumerate(probe_pairs)
        ],
        "rating_feed": _build_rating_feed(rng),
        "score_requests": [
            (
                index,
                *_random_skewed_pair(rng, [2, 3, 30, 500, None], [2, 3, 13, 77, 600]),
                _random_event_time(rng),
            )
            for index in range(150)
        ],
        "movie_updates": [
            (9, 1, "Alpha (1996)", "Comedy|Drama", False),
            (1, 1, None, None, True),
            (2, 2, "Renamed", "Action", False),
            (8, 2, None, None, True),
            (3, 6, None, None, False),
            (4, 7, "", None, False),
            (5, 900, "New (2024)", "Drama", False),
            (6, 901, None, None, True),
        ],
        "rating_lines": [
            (index, f"part-{index % 3}.dat", line)
            for index, line in enumerate(RATING_LINES)
        ],
        "movie_lines": list(enumerate(MOVIE_LINES)),
        "rating_archives": _build_archives(history),
    }
