"""Five small test tables covering the edge cases of every rule. All data is synthetic, and the
malformed CSV records are intentional."""

import random

from catalytics.schema import MODEL_FEATURES, UNIT_FEATURES
from catalytics.sources.records import INDEXED_HEADER
from tests.support import csv_record, make_listing, make_message, track

NAN = float("nan")

LISTINGS = [
    make_listing(-7, "plain"),
    make_listing(1, "twice", album_name=None),
    make_listing(2, "twice", track_genre="Rock", popularity=80),
    make_listing(3, "bad first", track_name=None),
    make_listing(4, "bad first"),
    make_listing(5, None),
    make_listing(6, None, popularity=10),
    make_listing(7, "zero", duration_ms=0),
    make_listing(8, "negative", duration_ms=-1),
    make_listing(9, "no length", duration_ms=None),
    make_listing(10, "longest", duration_ms=900_000),
    make_listing(11, "too long", duration_ms=900_001),
    make_listing(12, "endless", duration_ms=2**40, artists=None),
    make_listing(
        13, "clipped", energy=1.2, valence=-0.1, liveness=None, popularity=120
    ),
    make_listing(
        14,
        "nan",
        danceability=NAN,
        tempo=NAN,
        loudness=-0.0,
        popularity=-5,
        explicit=None,
    ),
    make_listing(
        15, "hit", popularity=70, track_genre="  Indian\t", artists='A, "B" \\ C\nD'
    ),
    make_listing(
        16, "near hit", popularity=69, track_genre="\u3000DESIGN\xa0\n", loudness=0.0
    ),
    make_listing(17, "tie down", duration_ms=7_500, track_genre=" \t"),
    make_listing(
        18, "tie up", duration_ms=8_100, track_genre="Électro  Pop", track_name=" "
    ),
    make_listing(19, "PLAIN", explicit=True, track_name="🎶" * 3000),
    make_listing(20, "plain ", track_genre=None),
    make_listing(21, "plain ", track_genre=None, popularity=None),
    *(
        make_listing(2**40 + 1000 * n, "hot", popularity=n, track_genre=f"g{n % 3}")
        for n in range(40)
    ),
]


def _tracks():
    rng = random.Random(1)
    genre_sizes = {
        "a49": 49,
        "b50": 50,
        "c99": 99,
        "d100": 100,
        "e100": 100,
        "design": 60,
        "": 55,
    }
    artist_variants = ["Band", "band", "Band ", "", "é", "e\u0301", "🎶", "ｚ"]
    for genre, size in genre_sizes.items():
        for n in range(size):
            features = {name: rng.randrange(65) / 64 for name in UNIT_FEATURES}
            features[rng.choice([*UNIT_FEATURES, *["album_name"] * 30])] = None
            yield track(
                None if (genre, n) == ("b50", 0) else f"{genre}-{n}",
                track_genre=genre,
                artists=rng.choice([*artist_variants, f"a{n}"]),
                popularity=n if size == 100 else rng.randrange(101),
                explicit=rng.choice([0, 0, 1, None]),
                loudness=-60.0 if n == 0 else -rng.randrange(80) / 8,
                tempo=0.1,
                **features,
            )
    null_features = dict.fromkeys(set(MODEL_FEATURES) - {"duration_min"})
    for n in range(50):
        yield track(
            f"silent-{n}", track_genre="indian desi", popularity=33, **null_features
        )
    artist_credits = ["ｚ;🎶; Band", "Band;\xa0ｚ\n;;Band", ";Band ; ", "A, B & C;band"]
    for track_id, artists in zip(("plain", "twice", "hit", "zero"), artist_credits):
        yield track(track_id, artists=artists)


def _build_records():
    def make_edge_case_record(row_no, **overrides):
        return csv_record(make_listing(row_no, f"spoiled {row_no}", **overrides))

    first_file = [
        INDEXED_HEADER,
        *map(csv_record, LISTINGS[:12]),
        "",
        "-- a note --",
        "a,b,",
        "   ",
    ]
    second_file = [INDEXED_HEADER, *map(csv_record, LISTINGS[12:]), INDEXED_HEADER]
    null_like_titles = ["NA", "None", "none", " NA"]
    third_file = [
        *(
            make_edge_case_record(100 + n, track_name=title)
            for n, title in enumerate(null_like_titles)
        ),
        make_edge_case_record(110).replace("Song", '"null"'),
        make_edge_case_record(111).replace("Song", '""'),
        make_edge_case_record(
            112, track_name='"', album_name="ends in \\", artists='""x""'
        ),
        make_edge_case_record(113, duration_ms="3:45", tempo="120 bpm"),
        make_edge_case_record(114, popularity=2**31),
        make_edge_case_record(
            115, popularity="+71", explicit="tRuE", energy=".5", valence="5.e-1"
        ),
        make_edge_case_record(
            116, key=" 5", mode="1.0", explicit="yes", tempo="1d", loudness="-Infinity"
        ),
        make_edge_case_record(117, tempo="1e999", energy="0.5\n", key="٣"),
        make_edge_case_record(118) + ",extra",
        make_edge_case_record(119) + ",",
        make_edge_case_record(120, artists="two\n\nlines,\n") + ',"x,y"',
        '121,short,"Band, The"',
        "122",
        make_edge_case_record(2**63),
        make_edge_case_record("1.5"),
        make_edge_case_record(123, album_name="#1", track_genre="last,\nfield"),
    ]
    files = {"b.csv": first_file, "C +%é=.csv": second_file, "a.csv": third_file}
    file_records = [
        (file_name, record)
        for file_name, records in files.items()
        for record in records
    ]
    return [
        (10 * index, file_name, record)
        for index, (file_name, record) in enumerate(file_records)
    ]


FEED = [
    make_message(1, "plain", hour=1, popularity=60),
    make_message(2, "plain", hour=5, popularity=90),
    make_message(2, "plain", hour=5, popularity=90),
    make_message(30, "first is faulty", hour=2),
    make_message(31, "first is late", hour=2, track_name=None),
    make_message(5, "moves", hour=3, track_genre="Lonely", danceability=NAN),
    make_message(6, None, hour=3, delay=3600),
    make_message(7, None, hour=3.99, delay=3600.001),
    *(
        make_message(100 + n, "hot", hour=n * 7 % 30, popularity=n * 37 % 130)
        for n in range(60)
    ),
    make_message(3, "plain", hour=3, delay=200_000, popularity=75),
    make_message(
        8, "moves", hour=30, track_genre=" ROCK\n", energy=7.0, danceability=None
    ),
    make_message(10, "same moment", hour=23.9, delay=-90_000, popularity=70),
    make_message(9, "same moment", hour=23.9, popularity=69),
    make_message(20, "first is faulty", hour=50, duration_ms=0),
    make_message(21, "first is late", hour=50),
    make_message(11, "twice", hour=24 * 9, duration_ms=900_001),
    make_message(1, "plain", hour=1, popularity=60),
]

SCORES = [
    *(
        ("t", "ties", ["pop", None][n % 2], int(n % 3 == 0), n % 21 / 20)
        for n in range(80)
    ),
    *(("t", "Ties", "pop", n % 2, 0.5) for n in range(5)),
    *(
        ("t", "crowded", "pop", int(n % 5 == 0 or n > 50), 0.3 + n * 1e-12)
        for n in range(60)
    ),
    *(
        (f"t{n % 17}", f"rival {n % 3}", "pop", int(n % 17 < 6), n * 7 % 5 / 4)
        for n in range(70)
    ),
    ("t", "hits only", "pop", 1, 0.9),
    ("t", "no hits", "pop", 0, 0.15000000000000002),
    ("t", "uncounted", "pop", None, 0.9),
    ("t", "uncounted", "pop", 1, None),
]

TRACKS = list(_tracks())
RECORDS = _build_records()

TABLES = {
    "tracks": TRACKS,
    "raw_tracks": LISTINGS,
    "track_csv": RECORDS,
    "track_feed": FEED,
    "holdout_scores": SCORES,
}
