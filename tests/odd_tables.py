"""Small input tables consisting mostly of edge cases.

All data is synthetic, including the deliberately corrupted files. Values are sampled from short
lists so that nulls, ties, duplicate rows and duplicate keys are frequent.
"""

import gzip
import ipaddress
import json
import random
from datetime import timedelta

from daypart import schemas
from tests.support import at, instant

LOGINS = [
    None,
    "",
    "guest",
    "guest",
    "guest",
    "Guest",
    "fake user",
    "fake user ",
    "mammoth",
    "Moth",
]
LOGINS += ["zo\u00eb", "zoe\u0308", "\uff5e", "\U0001f3ae"]
EVENTS = [
    None,
    "login",
    "login",
    "login",
    "logoff",
    "logoff",
    "logoff",
    "Login",
    "crash",
]
VALID_ADDRESSES = [
    "0.0.0.0",
    "0.0.0.9",
    "10.0.0.0",
    "10.0.0.255",
    "10.0.1.0",
    "10.0.255.255",
    "10.1.0.0",
]
VALID_ADDRESSES += [
    "10.200.0.1",
    "11.0.0.0",
    "100.64.7.21",
    "100.64.7.255",
    "240.0.0.1",
    "255.255.255.255",
]
INVALID_ADDRESSES = [
    None,
    "",
    "::1",
    "10.0.0",
    "10.0.0.256",
    "10.0.0.01",
    " 10.0.0.1",
    "10.0.0.1\n",
]
INVALID_ADDRESSES += [
    "10.0.0.\u0663",
    "10.0.0.1.2",
    "10.0.0.1:80",
    "-1.0.0.0",
    "1e1.0.0.0",
]
ADDRESSES = VALID_ADDRESSES * 3 + INVALID_ADDRESSES
ZONES = [
    "UTC",
    "America/Denver",
    "Asia/Kathmandu",
    "Pacific/Funafuti",
    None,
    "",
    "utc",
    "Nowhere/Town",
]
PLACES = [None, "", "Alta", "alta", "\uff5e", "\U0001f3d9"]

# Timestamps near the Unix epoch, both Denver DST transitions, and day, week and year boundaries.
BASE_TIMESTAMPS = [
    "1969-12-31 23:30",
    "2024-03-10 01:45",
    "2024-03-10 08:30",
    "2024-11-03 07:30",
    "2024-10-20 12:00",
]
BASE_TIMESTAMPS += ["2024-11-14 23:30", "2024-11-28 23:30", "2024-12-29 23:30"]
TIME_DELTAS = [
    timedelta(minutes=m, microseconds=us)
    for m in (0, 10, 30, 60, 120)
    for us in (0, 0, 1, 999_999)
]
LOAD_TIMES = [
    "2024-03-10 09:30",
    "2024-10-15 00:00",
    "2024-10-15 00:00:01",
    "2024-10-15 00:10:01",
]
LOAD_TIMES += [
    "2024-10-15 00:20:02",
    "2024-11-01 00:00",
    "2024-11-03 07:30",
    "2024-11-03 08:30",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    1727000000,
    "2024-02-30T00:00:00",
    "2024-03-01",
    "2024-03-01T10:00",
]
INVALID_TIMESTAMPS += [
    "2024-03-01T25:00:00",
    "2024-03-01T10:00:00.1234567",
    "2024-03-01T10:00:00Z\n",
]

IP_RANGES = [
    (-5, 3),
    (9, 9),
    ("10.0.0.0", "10.0.0.255"),
    ("10.0.1.0", "10.1.0.0"),
    ("10.0.0.0", "10.255.255.255"),
    ("10.0.255.255", "10.1.0.7"),
    ("100.64.7.0", "100.64.7.255"),
    ("100.64.7.255", "100.64.8.0"),
    ("240.0.0.9", "240.0.0.0"),
    ("255.255.255.0", 2**40),
    ("255.255.255.255", "255.255.255.255"),
    (None, None),
    (None, "11.0.0.0"),
    ("11.0.0.0", None),
    (2**33, 2**34),
]

MALFORMED_FILES = {
    "empty.json": b"",
    "blank.json": b" \n",
    "cut.json": b'[{"user_login": "a"}, {"user_lo',
    "repeated_key.json": b'[{"a": {"b": 1, "b": 2}}]',
    "escaped_repeated_key.json": b'{"a": 1, "\\u0061": 2}',
    "leading_zero.json": b'[{"slot": 017}]',
    "trailing_comma.json": b"[{},]",
    "two_values.json": b"[{}]\n[{}]",
    "two_values_and_a_comma.json": b"[{}],[{}]",
    "extra_bracket.json": b"[{}]]",
    "closes_early.json": b"1,0] [2",
    "single_quotes.json": b"[{'a': 1}]",
    "not_a_number.json": b"[NaN]",
    "raw_tab.json": b'["a\tb"]',
    "byte_order_mark.json": b"\xef\xbb\xbf[{}]",
    "latin1.json": b'[{"motto": "ol\xe9"}]',
    "surrogate.json": b'["\xed\xa0\x80"]',
    "gzip_in_disguise.json": gzip.compress(b"[{}]"),
    "empty.json.gz": b"",
    "plain.json.gz": b"[{}]",
    "cut.json.gz": gzip.compress(b"[{}]")[:-3],
    "junk_after.json.gz": gzip.compress(b"[{}]") + b"junk",
    "nothing_inside.json.gz": gzip.compress(b""),
}

EDGE_CASE_FILES = {
    "no_records.json": b"[]",
    "null.json": b"null",
    "scalars.json": b'[null, 17, "heartbeat", [{"user_login": "nested"}], {}]',
    "lone_object.json": b'\r\n{"user_login": 7, "User_Login": "x", "": true, "a.b": [1, 2.5], "agent": null}\r',
    "two_members.json.gz": gzip.compress(b'[{"user_login":')
    + gzip.compress(b' "\\u661f \\"a\\""}]'),
    "nested.json": b'[{"device": {"agent": "x"}, "mods": ["m", 1], "ping_ms": 7}, {"device": "agent", "mods": [1], '
    b'"ping_ms": "7"}, {"device": {"agent": 1}, "mods": "m", "ping_ms": true}, {"mods": [], "ping_ms": 1.5}]',
    "lines.json": b'[\r\n\r\n{"note": "a,b ], },{"},\r{"agent": ""}\n]\n\n',
}

FILE_NAMES = [
    "a.json",
    "2024/12/01/b.json.gz",
    "_c.json",
    ".d.json",
    "_e/f.json",
    "g h%20[1]{2}*.json",
]
FILE_NAMES += ["day=1/\u661f.json", "A.json", "10:00:00.json", "i?#+\\.json"]


def build():
    rng = random.Random(7)
    files = _generate_stage_files(rng)
    landed_logs = _generate_landed_logs(rng)
    names = [f"live/{n}.json" for n in range(5, 70)] + [
        "live/a.json",
        "live/cut.json",
        "live/no_records.json",
    ]
    loads = [
        (load_id, name, instant(rng.choice(LOAD_TIMES)), rng.choice([0, 9, 10, 10]))
        for load_id, name in enumerate(names + names[::9])
    ]
    texts = [
        json.dumps(_generate_record(rng), ensure_ascii=rng.random() < 0.5)
        for _ in range(400)
    ]
    texts += [
        None,
        "null",
        "17",
        "[]",
        "{",
        '{"fake user": 1}',
        '{"user_login": "\\u006doth"}',
        *texts[:20],
    ]
    texts += [
        '{"user_login": "moth"} 1',
        '{"user_login": "moth"}]',
        '{"device": {"agent": "x"}}',
    ]
    return {
        "stage_files": files,
        "game_logs": [(text,) for text in texts],
        "landed_logs": landed_logs,
        "file_loads": loads,
        "ip_locations": _generate_ip_locations(rng),
        "time_of_day_lu": [
            (hour, f"part {hour // 5}") for hour in range(24) if hour != 13
        ],
        "logs_enhanced": _generate_logs_enhanced(rng),
    }


def _generate_timestamp(rng):
    return (
        None
        if rng.random() < 0.05
        else at(rng.choice(BASE_TIMESTAMPS)) + rng.choice(TIME_DELTAS)
    )


def _generate_record(rng):
    timestamp = _generate_timestamp(rng)
    iso_timestamp = timestamp and timestamp.isoformat(rng.choice("T ")) + rng.choice(
        ["", "Z", "+05:45", "-08:00"]
    )
    record = {
        "datetime_iso8601": (
            iso_timestamp if rng.random() < 0.9 else rng.choice(INVALID_TIMESTAMPS)
        ),
        "user_event": rng.choice(EVENTS),
        "user_login": rng.choice([*LOGINS, 7, True]),
        "ip_address": rng.choice(ADDRESSES),
        "agent": rng.choice([None] * 12 + ["", "null", "headset"]),
    }
    return {
        key: value
        for key, value in record.items()
        if value is not None or rng.random() < 0.5
    }


def _generate_stage_files(rng):
    contents = {"top.json": b"[1]", "Live/a.json": b"[{}]", "lively/a.json": b"[{}]"}
    for folder in ("launch", "revised", "live"):
        contents |= {
            f"{folder}/{name}": content
            for name, content in (MALFORMED_FILES | EDGE_CASE_FILES).items()
        }
        for name in FILE_NAMES:
            payload = json.dumps(
                [_generate_record(rng) for _ in range(40)], indent=rng.choice([None, 1])
            ).encode()
            contents[f"{folder}/{name}"] = (
                gzip.compress(payload) if name.endswith(".gz") else payload
            )
    modified_times = [
        "2024-09-01 00:00",
        "2024-12-01 00:00",
        "2024-12-04 23:59:59",
        "2024-12-05 00:00",
    ]
    return [
        (path, instant(rng.choice(modified_times)), content)
        for path, content in contents.items()
    ]


def _generate_landed_logs(rng):
    rows = []
    for file_no in range(60):
        for load_time in rng.sample(LOAD_TIMES, rng.choice([1, 1, 1, 2])):
            for row_no in range(1, 11):
                event = (
                    _generate_timestamp(rng),
                    rng.choice(EVENTS),
                    rng.choice(LOGINS),
                    rng.choice(ADDRESSES),
                )
                rows.append(
                    (f"live/{file_no}.json", row_no, instant(load_time), *event)
                )
    return rows + rng.sample(rows, 30)


def _generate_ip_locations(rng):
    rows = []
    for bounds in IP_RANGES * 2:
        start, end = (
            int(ipaddress.ip_address(b)) if isinstance(b, str) else b for b in bounds
        )
        join_key = rng.choice([None, 2**62] + [start and start >> 16] * 6)
        location = [rng.choice(PLACES) for _ in range(3)]
        rows.append(
            (
                str(bounds[0]),
                str(bounds[1]),
                start,
                end,
                *location,
                rng.choice(ZONES),
                join_key,
            )
        )
    return rows + rows[2:5]


def _generate_logs_enhanced(rng):
    rows = []
    for _ in range(600):
        values = (
            rng.choice(ADDRESSES),
            rng.choice(LOGINS),
            rng.choice(EVENTS),
            _generate_timestamp(rng),
            *(rng.choice(PLACES) for _ in range(3)),
            rng.choice(ZONES),
            rng.choice([None, _generate_timestamp(rng)]),
            rng.choice([None, "Mon", "Sun"]),
            rng.choice([None, "part 0", "part 1"]),
        )
        rows.append(dict(zip(schemas.ENRICHED.names, values, strict=True)))
    return rows + rows[:60] + [{"ip_address": address} for address in VALID_ADDRESSES]
