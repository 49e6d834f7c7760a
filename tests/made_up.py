"""Synthetic test data, including deliberately malformed records."""

import random

from tests.support import at, touch, make_journey_touches

# Seven journeys whose transitions include a self-loop on A and a cycle between A and B.
SEVEN_USERS = [
    *make_journey_touches("u1", "AB", converts=True),
    *make_journey_touches("u2", "A"),
    *make_journey_touches("u3", "BA", converts=True),
    *make_journey_touches("u4", "AAC", converts=True),
    *make_journey_touches("u5", "C"),
    *make_journey_touches("u6", "BC"),
    *make_journey_touches("u7", "C"),
]
# u2 converts, a later impression makes u3 non-converting, and u8 is a new user.
INCREMENTAL_BATCH = [
    touch("u2", 80, "C", 1),
    touch("u3", 80, "C"),
    touch("u8", 80, "A", 1),
]

EDGE_CASE_CHANNELS = [
    *[
        None,
        "",
        " ",
        "null",
        "Null",
        "Start",
        " Conversion",
        "mail",
        " Mail",
        "Mail\xa0",
        "Web\t",
    ],
    *[
        "Web > App",
        ">",
        "it's",
        "a, b",
        "Vid\xe9o",
        "Vide\u0301o",
        "\uff21",
        "\U0001f6d2",
    ],
]
EDGE_CASE_UIDS = [None, "", " ", "U1", "u1 "]
CAMPAIGNS = ["c1", "c1", "c1", "c2", "c2", "C2", "", None, "Start", "Conversion", "a>b"]
UNIX_EPOCH_OFFSET_HOURS = -483_600

_rng = random.Random(7)


def _make_edge_case_touch(uid: str | None, start_hour: int, end_hour: int) -> tuple:
    day_aligned_hour = _rng.randrange(start_hour, end_hour, 24)
    random_hour = _rng.uniform(start_hour, end_hour)
    hours = _rng.choices([day_aligned_hour, random_hour, None], [10, 8, 1])[0]
    use_clean_channel = _rng.random() < 0.75
    channel = _rng.choice(
        ["Mail", "Web", "App", "TV"] if use_clean_channel else EDGE_CASE_CHANNELS
    )
    conversion = _rng.choices([0, 1, None, 2, -1], [20, 10, 2, 1, 1])[0]
    return touch(uid, hours, channel, conversion, _rng.choice(CAMPAIGNS))


_UIDS = [f"u{i:x}" for i in range(70)] + EDGE_CASE_UIDS * 2 + ["shared"] * 35

EDGE_CASE_TOUCHES = [
    _make_edge_case_touch(_rng.choice(_UIDS), 0, 1200) for _ in range(400)
]
EDGE_CASE_TOUCHES += [
    *_rng.sample(EDGE_CASE_TOUCHES, 20),
    *[touch("stuck", 5, "Web > App", 1)] * 120,
    *[touch("silent", hour, None, None) for hour in range(12)],
    *[touch("no channel", 3, None, 1), touch("no time", None, "TV", 1)],
    *[
        touch("clock", UNIX_EPOCH_OFFSET_HOURS, "Radio"),
        touch("clock", UNIX_EPOCH_OFFSET_HOURS - 0.5, "TV", 1),
    ],
    *[touch("clock", 9, "Web", 1)],
    *[
        touch("border", 0, "Mail"),
        touch("border", 168, "TV", 1),
        touch("border", 336.001, "TV", 1),
    ],
]

EDGE_CASE_BATCHES = [
    (
        batch_id,
        *_make_edge_case_touch(_rng.choice([*_UIDS, "new"]), end_hour - 72, end_hour),
    )
    for batch_id, end_hour in [(-(2**31), 1224), (4, 1260), (9, 1272)]
    for _ in range(25)
]
EDGE_CASE_BATCHES += [(4, *row) for row in _rng.sample(EDGE_CASE_TOUCHES, 10)]
EDGE_CASE_BATCHES += [(9, *row[1:]) for row in EDGE_CASE_BATCHES[:5]]
EDGE_CASE_BATCHES += [
    (9, *touch("latest", 1270, "Cinema", 1)),
    (4, *touch("no channel", 1250, "TV")),
]

EDGE_CASE_SPEND = [
    ("c1", 1000.0, {"Mail": 0.5, "Web": 0.25, "Poster": 0.25}, at(100)),
    ("c1", 1000.0, {"Mail": 0.5, "Web": 0.25, "Poster": 0.25}, at(100)),
    ("c1", 0.29, {"App": 0.5, " Mail": 0.5, "TV": 0.0}, None),
    ("c2", -150.0, {"TV": 1.25, "": -0.25}, at(-5)),
    ("c2", None, {"Mail": 1.0}, at(0)),
    ("C2", 10.0, {"Web": None, "App": 1.0}, at(600)),
    ("unserved", float("inf"), {"Blimp": 1.0}, at(0)),
    ("unserved", 5.0, {"Kite": float("nan")}, at(0)),
    ("", 0.0, {}, at(0)),
    ("Start", 7.0, None, at(0)),
    (None, 80.6, {"Web": 0.1667, "App": 0.8337}, at(48)),
]

EDGE_CASE_VISITORS = [
    (
        _rng.choice([uid for uid in _UIDS if uid is not None]),
        _rng.choice(["north", "North", None]),
        _rng.choice(["phone", None]),
        at(_rng.choice([1, 2, None])),
    )
    for _ in range(120)
]

EDGE_CASE_PURCHASES = [
    (
        purchase_id,
        _rng.choice([*_UIDS, "stranger"]),
        at(_rng.choice([*range(0, 1900, 24), None, None, None])),
        _rng.choice([19.99, 250.0, -19.99, 0.0, None]),
    )
    for purchase_id in range(90)
]
EDGE_CASE_PURCHASES += EDGE_CASE_PURCHASES[:9]
EDGE_CASE_PURCHASES += [(90, "border", at(720), 5.0), (91, "border", at(720.001), 7.0)]

_EXPORTS = {
    "plain.csv": [
        "uid,time,interaction,channel,conversion",
        "a,2025-03-03T10:00:00Z,impression,Mail,0",
        "a,2025-03-03T10:00:00Z,impression,Mail,0",
        "a,2025-03-03 11:00:00,conversion,Web,+1",
        "b,2025-03-03T12:00:00.250+02:00,click, Web ,-1",
        "",
        '"c","2025-03-04T00:00:00Z","","a, b","1"',
        "d,2025-02-30T00:00:00Z,impression,C:\\TV,1.0",
        "d,03/04/2025 10:00,impression,TV,true",
        "d,n/a,impression,TV,99999999999",
        "uid,time,interaction,channel,conversion",
        "# export resumed",
        "e,2025-03-05T00:00:00Z",
        "e,2025-03-05T00:00:01Z,conversion,App,1,retry,2",
        ",,,,",
    ],
    "_odd/name \u691c.csv": [
        "",
        "   ",
        "user,seen_at",
        "f,2025-03-06 00:00:00,click,\U0001f6d2,1",
    ],
    "": [
        "g,2025-03-06 00:00:00,taken for a header,Mail,1",
        "g,2025-03-07 00:00:00,click,Mail,1",
    ],
    "header only.csv": ["uid,time,interaction,channel,conversion"],
    "blank.csv": [" "],
}
EDGE_CASE_LINES = [
    (line_index * 10 + file_index, file_name, line)
    for file_index, (file_name, lines) in enumerate(_EXPORTS.items())
    for line_index, line in reversed(list(enumerate(lines)))
]

EDGE_CASE_TABLES = {
    "touches": EDGE_CASE_TOUCHES,
    "touch_batches": EDGE_CASE_BATCHES,
    "touch_lines": EDGE_CASE_LINES,
    "ad_spend": EDGE_CASE_SPEND,
    "visitors": EDGE_CASE_VISITORS,
    "purchases": EDGE_CASE_PURCHASES,
}
