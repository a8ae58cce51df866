"""Small edge-case tables. All text is synthetic, and much of it is deliberately malformed."""

from __future__ import annotations

import json
import random
from datetime import datetime
from pathlib import Path

from opslens.plans.data import TABLES
from tests.support import add_parquet_file, at

HOURS = 3600
TIMESTAMPS = [
    at(n)
    for n in (0, 1, 29.999, 30, 59, 60, 64, 65, 70, 245, 965, 12 * HOURS, 22 * HOURS)
]
# This local time falls in a DST gap in the test session's time zone.
TIMESTAMPS += [
    at(38 * HOURS),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 2, 31, 5),
]

VALID_TIMES = [f"{timestamp:%Y-%m-%d %H:%M:%S}" for timestamp in TIMESTAMPS]
VALID_TIMES += ["2000-01-01 00:00:00", "1970-01-01 00:00:05", "1969-12-31 23:59:59"]
INVALID_TIMES = [
    *("", " ", "\t", " x", "2024-02-28", "2024-02-30 10:00:00", "2024-02-28 24:00:00"),
    *(
        "2024-02-28 10:00:60",
        "2024-02-28T10:00:00",
        "2024-2-28 10:00:00",
        "2024-02-28 10:00:00\n",
    ),
    *("2024-02-28 10:00:00.5", "2024-02-28 10:00:0Z", "２０２４-02-28 10:00:00"),
]
TIMES = VALID_TIMES * 3 + INVALID_TIMES
NUMBERS = [
    *(
        "0",
        "21",
        "20",
        "021",
        "+21",
        "-5",
        "999",
        "1000",
        "4999",
        "5000",
        "4999.75",
        "5000.0",
    ),
    *(
        " 7000\r",
        "5.",
        ".5",
        "1e4",
        "NaN",
        "12d",
        "",
        "٢١",
        "2147483648",
        "9223372036854775808",
    ),
]
NAMES = [
    *(
        "a",
        "A",
        "a ",
        "a,b",
        "a-b",
        "b",
        "",
        'say "hi"',
        "it's",
        "back\\slash",
        "two\nlines",
    ),
    *(
        "cr\r",
        "\r\n",
        "é",
        "e\u0301",
        "😀",
        "\uff5e",
        "x=y",
        "x==",
        "%2F",
        "#",
        "null",
        "_a",
    ),
]
HOSTS = ["rack1", "rack11.example", "Rack1", "r%", "r_ck", "", "gate", "😀x"]
NON_OBJECT_BODIES = [None, "", " \t\r\n", "null", "[]", "[{}]", "7", '"text"']
NON_OBJECT_BODIES += ["{", "{} x", "{}{}", "{'a':1}"]


def write_edge_case_tables(output_dir: Path) -> str:
    choice = random.Random(1).choice
    orders = [
        (
            n,
            choice([1, 2, None]),
            choice([*NAMES[:7], None]),
            choice([5, -7, 2_000_000_000, None]),
        )
        + (choice([*TIMESTAMPS, None]), choice(TIMESTAMPS))
        for n in range(60)
    ]
    users = [*NAMES[:9], "7", None]

    def generate_profile() -> tuple:
        return (
            choice(users),
            choice([*NAMES, None]),
            choice([-3, 0, 18, 29, None]),
            choice(["F", "", None]),
        )

    tables = {
        "api_log": [
            (
                -n,
                choice([-1, 0, 1, 6]),
                choice(range(400)),
                choice([*HOSTS, None]),
                choice(TIMESTAMPS),
                line,
            )
            for n, line in enumerate(_generate_api_lines(choice))
        ],
        "app_log": [
            (n, choice(TIMESTAMPS), line)
            for n, line in enumerate(_generate_app_lines(choice))
        ],
        "call_json": [
            (n, choice(TIMESTAMPS), body)
            for n, body in enumerate(_generate_calls(choice))
        ],
        "event_envelopes": [
            (n, choice(["web", "a/b é"]), choice(TIMESTAMPS), body)
            for n, body in enumerate(_generate_events(choice))
        ],
        "order_messages": [
            (n, choice(TIMESTAMPS), body)
            for n, body in enumerate(_generate_orders(choice))
        ],
        "user_profiles": [(-n, *generate_profile()) for n in range(14)],
        "profile_changes": [
            (n, choice(TIMESTAMPS), n % 3 > 0, *generate_profile()) for n in range(40)
        ],
        "product_orders": [
            *orders,
            *orders[:9],
            *orders[:3],
            (99, 3, "x", None, at(0), at(0)),
        ],
        "score_lines": [
            (choice(NAMES), line) for line in _generate_score_lines(choice)
        ],
        "host_classes": [
            *((3, "rack1", "hall"), (2, "rack11", "canary"), (4, "rack1", "shadowed")),
            *((5, "r%", "hall"), (6, "r_", "odd"), (7, "😀", "")),
        ],
        "offset_commits": [
            (
                n,
                choice(["monitor", "archiver", "Monitor"]),
                choice([-1, 0, 9]),
                choice(range(400)),
            )
            + (choice(TIMESTAMPS[:3]),)
            for n in range(30)
        ],
    }
    for name, rows in tables.items():
        add_parquet_file(output_dir / f"{name}.parquet", TABLES[name], rows[::2])
        add_parquet_file(output_dir / f"{name}.parquet", TABLES[name], rows[1::2])
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for name, schema in TABLES.items():
        add_parquet_file(output_dir / f"{name}.parquet", schema, [])
    return str(output_dir)


def _generate_log_lines(
    choice, field_values: dict[str, list[str]], count: int
) -> list[str | None]:
    """Generate log lines, some with a prefix or a missing, duplicated or reordered field."""
    lines = [
        None,
        "",
        " \t\r\n",
        "noise",
        "t=",
        "t=a=b",
        "&&t&=&==x&out=1",
        "w=a&s=0&err_no=500",
    ]
    for _ in range(count):
        fields = [f"{name}={choice(values)}" for name, values in field_values.items()]
        index, name = choice(range(len(fields))), choice(list(field_values))
        mutation = choice(
            ["none", "none", "lose", "lose second", "repeat", "bare", "swap", "prefix"]
        )
        if mutation.startswith("lose"):
            del fields[index if mutation == "lose" else 1]
        elif mutation in ("repeat", "bare"):
            fields.insert(
                index,
                name if mutation == "bare" else f"{name}={choice(field_values[name])}",
            )
        elif mutation == "swap":
            fields.append(fields.pop(index))
        elif mutation == "prefix":
            fields[0] = choice(["INFO 😀 ", "port=1 ", "count=2&"]) + fields[0]
        lines.append("&".join(fields))
    return lines + lines[:20]


def _generate_api_lines(choice) -> list[str | None]:
    field_values = {
        **{
            "t": TIMES,
            "f": NAMES,
            "w": NAMES,
            "c": NAMES[3:6],
            "m": ["get"],
            "logid": ["", "7"],
        },
        **{"signid": ["1"], "r": NUMBERS, "s": ["0", "1", "1", "", "00", " 1"]},
        **{
            "err_no": ["0", "500", "500=", "5000"],
            "msg": NAMES,
            "hostname": HOSTS + NAMES,
        },
    }
    bursts = [
        f"t={at(60 * minute)}&w=burst&{alert_fields}"
        for minute, alert_fields, size in (
            *((0, "s=0", 100), (1, "s=1&r=5000", 100), (2, "s=0", 99)),
            *((3, "s=0&r=9000", 100), (5, "s=0", 3000)),
        )
        for _ in range(size)
    ]
    return _generate_log_lines(choice, field_values, 700) + bursts


def _generate_app_lines(choice) -> list[str | None]:
    call_fields = {
        **{"t": TIMES, "ip": HOSTS, "method": NAMES, "id": NUMBERS, "message": [""]},
        **{"status": NAMES, "logId": NAMES, "r": NUMBERS, "s": ["0", "1", "", "1\r"]},
    }
    slow_step_fields = {
        "t": TIMES,
        "id": NUMBERS,
        "algorithms": NAMES,
        "err_msg": NAMES,
    }
    bursts = [
        f"t={at(60 * n)}&method=burst&s=1&r=5000"
        for n in (0, 1)
        for _ in range(199 + n)
    ]
    return (
        _generate_log_lines(choice, call_fields, 400)
        + _generate_log_lines(choice, slow_step_fields, 60)
        + bursts
    )


def _generate_json_bodies(
    choice, field_values: dict[str, list], count: int
) -> list[str | None]:
    """Generate JSON bodies, some with a missing field, a null value or an uppercased key."""
    bodies = [*NON_OBJECT_BODIES, "{}"]
    for _ in range(count):
        body = {name: choice(values) for name, values in field_values.items()}
        name, mutation = choice(list(field_values)), choice(
            ["none"] * 7 + ["lose", "null", "case"]
        )
        if mutation != "none":
            renamed = {name.upper(): body.pop(name)}
            body |= {"lose": {"x": [{name: 1}]}, "null": {name: None}, "case": renamed}[
                mutation
            ]
        bodies.append(
            json.dumps(
                body, ensure_ascii=choice([True, False]), indent=choice([None, 1])
            )
        )
    return (
        bodies
        + bodies[:30]
        + [f" {bodies[-1]}\n", f"{bodies[-1]} junk", bodies[-1][:-1]]
    )


def _generate_calls(choice) -> list[str | None]:
    field_values = {
        "ts": TIMES,
        "m": [*NAMES, 7],
        "status": [200, "200"],
        "logId": NAMES,
        "ip": HOSTS,
    }
    return _generate_json_bodies(choice, field_values, 150)


def _generate_orders(choice) -> list[str | None]:
    boundary_ms = 1_709_085_600_000
    times = [
        boundary_ms - 1,
        boundary_ms,
        boundary_ms,
        str(boundary_ms),
        boundary_ms + 599_999,
        boundary_ms + 600_000,
        boundary_ms + 1_200_000,
    ]
    field_values = {
        "userId": [*NAMES[:11], 7],
        "orderTime": times * 3
        + [0, -1, boundary_ms // 1000, boundary_ms * 10, "007", "soon", " 1"],
        "orderId": [*NAMES, *range(40)],
        "price": [
            "1.5",
            "-2.25",
            "3",
            "1.234",
            "+1",
            "",
            "1,000",
            "9" * 12,
            "9" * 13,
            8,
        ],
    }
    return _generate_json_bodies(choice, field_values, 200)


def _generate_events(choice) -> list[str | None]:
    urls = ["/online/loginTob", "/online/logout"] * 4 + ["/online/logout/", ""]
    headers = ["tid,uid,visit_time,visit_url"] * 6 + [
        *(
            "tid,uid,visit_time,page,stay_ms",
            "tid,uid,visit_time,visit_url,a,b",
            "",
            ",",
            "tid",
        ),
        *("tid,uid,visit_time,visit_url,tid", "uid,tid,visit_time,referrer"),
    ]
    ids = ["21", "22"] * 15 + NUMBERS
    column_values = [ids, ids, TIMES, urls, ids]
    tsv_rows = [
        "\t".join(map(choice, column_values[:width])) for width in [3, 4, 4, 5, 5] * 60
    ]
    field_values = {
        "businessUnit": ["shop", "Shop", "a/b 😀", ""],
        "protocolName": ["active_users", "active_users", "page_view"],
        "version": ["1", 1],
        "keys": headers,
        "data": [*tsv_rows, *["", "\t"] * 10],
    }
    return _generate_json_bodies(choice, field_values, 500)


def _generate_score_lines(choice) -> list[str | None]:
    numbers = ["3", "12"] * 20 + NUMBERS
    lines = [
        ",".join(
            [
                choice(NAMES),
                choice(NAMES),
                choice(NAMES),
                *(choice(numbers) for _ in range(width)),
            ]
        )
        for width in [5, 6, 6, 6, 7] * 40
    ]
    return [None, "", " \t", "season,player", *lines, *lines[:10]]
