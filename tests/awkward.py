"""Generate a small low-cardinality dataset with frequent ties, boundary values, nulls and duplicates.

All data is synthetic, including the model replies and the deliberately malformed CSV and JSON.
"""

import datetime as dt
import json
from random import Random

from stepwell import ONBOARDING
from stepwell.operators.replies import REQUIRED_FIELDS
from stepwell.operators.uploads import DEFAULT_ALIASES
from tests.tables import hour, upload, week

# The last two values sort differently in code point order and UTF-16 order.
CHANNELS = [
    "Search Ads",
    "Search Ads",
    "Direct Visit",
    "a",
    "a ",
    "A",
    "",
    None,
    'x,"y"\nz\\',
    "ｚ",
    "😀",
]
ATTRIBUTES = {
    "device": ["Phone", "Phone", "Laptop", "", None],
    "business_type": ["Tea", "Tea", "Books, Maps", None],
    "seller_type": ["FIRST shop", "Brand", "Brand", None],
}
CELLS = {
    "channel": [
        "A",
        "A",
        "A",
        " A\t",
        '"B, ""C"""',
        "",
        "\N{NO-BREAK SPACE}",
        '"two\nlines"',
        '""',
    ],
    "business_type": ["Tea", ""],
    "seller_type": ["first", "Brand", ""],
    "device": ["Phone", '" Laptop "', ""],
    "week_text": [
        *[
            "2026-02-01",
            "2026-02-02",
            "02/09/2026",
            "Feb 9 2026",
            "W7",
            "W7",
            "",
            "2026",
            "2026-02-30",
            "feb 9 2026",
        ],
        *[
            "2026-02-01T23:30:00-00:30",
            "2026-02-02T00:30:00.1234567891+01:00",
            "2026-03-08T02:30:00Z",
            "2/9/2026",
        ],
        *["2026-02-01T24:00:00", "2026-02-01 10:00:00", "Feb 30 2026", "13/01/2026"],
    ],
    "steps_text": [
        "0",
        "1",
        "2",
        "3.9",
        "5.",
        "6",
        "6",
        "+.6e1",
        "9",
        "-0.5",
        "1e300",
        "1e999",
        "NaN",
        "3d",
        "",
        "",
    ],
    "dropped_text": [
        "",
        "none",
        "Signup",
        "VERIFY \N{EM SPACE}EMAIL",
        "store_launched",
        "verify-email",
    ],
    "activated_text": ["", "Y", "no", "Activated", "0", "maybe"],
    "days_text": ["", "0", "1", "2.5", "-3", "1e2", "Infinity", "0x10"],
}
NOTES = {
    "week_key": [str(week(number)) for number in range(4)],
    "label_text": ["x", " ", "", None],
}
REPLY_LINE_SAMPLES = [
    "WHY: a",
    "WHY: b WHY: c\r",
    "FIX:",
    "FIX: d\xa0",
    "METRIC: e FIX: f",
    " FIX: g",
    "why: h",
    "",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "onboarding_events": _deliveries(rng),
        "merchant_export": _generate_export(rng),
        "uploads": [
            dict(
                upload_id=key,
                workspace_id=rng.randrange(6),
                file_name="x.csv",
                uploaded_ts=hour(rng.randrange(4)),
            )
            for key in range(1, 24)
        ],
        "upload_lines": [
            line for number in range(20) for line in _generate_upload(rng, number)
        ],
        "explain_requests": _add_duplicates(
            rng, [_generate_request(rng, number) for number in range(120)]
        ),
        "model_replies": _add_duplicates(
            rng, [_generate_reply(rng, number) for number in range(400)]
        ),
        "week_annotations": [
            {"annotation_id": -number, **_sample_fields(rng, NOTES)}
            for number in range(12)
        ],
        "saved_filters": [_generate_saved_filter(rng, number) for number in range(30)],
        "assumption_sets": [_generate_scenario(rng, number) for number in range(10)],
        "events": [_generate_visit(rng, number) for number in range(150)],
        "customer": [
            dict(c_custkey=key, c_mktsegment=rng.choice(["X", "Y", "", None]))
            for key in range(8)
        ],
    }


def _sample_fields(rng: Random, choices: dict[str, list]) -> dict:
    return {name: rng.choice(values) for name, values in choices.items()}


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 10)


def _deliveries(rng: Random) -> list[dict]:
    rows = {}
    for user_id in ["", *map(str, range(250))]:
        start_hour = 168 * rng.randrange(-3, 7) + rng.choice([0, 7, 146.5])
        for _ in range(rng.choice([1, 2, 3, 5, 8, 25]) if user_id else 600):
            event_hour = start_hour + rng.choice(
                [0, 0, 0.25, 0.5, 1, 24, 168, 336, 337]
            )
            received_ts = hour(event_hour + rng.choice([0, 0, 0, 1, 24, 25, 168]))
            event_id = rng.randrange(6000)
            rows[event_id, received_ts] = {
                "event_id": event_id,
                "user_id": user_id,
                "event_name": rng.choice(
                    [*ONBOARDING.event_names, "Page Viewed", "Store Launched "]
                ),
                "event_ts": rng.choices(
                    [hour(event_hour), dt.datetime(1969, 12, 31, 23, 59), hour(9000)],
                    [200, 1, 1],
                )[0],
                "received_ts": received_ts,
                **_sample_fields(
                    rng,
                    {"channel": CHANNELS[: len(user_id) * 4] + [None], **ATTRIBUTES},
                ),
            }
    return _add_duplicates(rng, list(rows.values()))


def _generate_export(rng: Random) -> list[dict]:
    rows = []
    sizes = [1200, 400, 160, 80, 50, 49, 16, 16, 8, 4, 1]
    weeks = [None, week(0), week(1), week(1) + dt.timedelta(days=6), week(2), week(4)]
    days = [None, -2, 0, 1, 4, 2**31 - 1]
    for channel, size in [
        *zip(CHANNELS, sizes),
        *((f"small {number}", rng.randrange(1, 70)) for number in range(30)),
    ]:
        choices = {
            "cohort_week": rng.sample(weeks, rng.randint(1, 5)),
            "days_to_activate": days,
            **ATTRIBUTES,
        }
        for _ in range(size):
            steps = rng.choice([0, 1, 2, 3, 4, 5, 6, 6, 6, 6, rng.choice([-1, 7])])
            activated = rng.choices([int(steps == 6), 0, 1, 2], [20, 1, 1, 1])[0]
            outcome = dict(
                steps_completed=steps,
                activated=activated,
                dropped_at_step=rng.choice([None, "signup"]),
            )
            rows.append(
                {
                    "user_id": str(rng.randrange(5000)),
                    "channel": channel,
                    **outcome,
                    **_sample_fields(rng, choices),
                }
            )
    return rows


def _generate_upload(rng: Random, upload_id: int) -> list[dict]:
    fields = [
        field for field in CELLS for _ in range(rng.choices([0, 1, 2], [1, 6, 2])[0])
    ]
    rng.shuffle(fields)
    header_formats = ["{}", " {} ", '"{}"']
    column_names = [
        rng.choice(header_formats).format(
            rng.choice(DEFAULT_ALIASES[field][:2]).title()
        )
        for field in fields
    ]
    header = rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"]) + ",".join(
        [*column_names, "notes"]
    )
    lines = [""] * rng.randrange(2) + [header + rng.choices(["", '"'], [15, 1])[0]]
    for _ in range(rng.choice([0, 1, 10, 40, 200])):
        cells = [rng.choice(CELLS[field]) for field in fields]
        malformed_rows = [
            cells[:2],
            [*cells, "n", "surplus"],
            [*cells, '"open'],
            [*cells, 'a"b'],
            [*cells, '"a" '],
            [],
            column_names,
        ]
        lines.append(
            ",".join(cells if rng.random() < 0.85 else rng.choice(malformed_rows))
        )
    return upload(upload_id, *lines)


def _generate_request(rng: Random, request_id: int) -> dict:
    tier = rng.choice(
        [
            "observed",
            "observed",
            "hypothesis",
            "needs_validation",
            "Observed",
            None,
            ["observed"],
        ]
    )
    body = {
        key: tier if key == "tier" else rng.choice([None, 1, {"n": 1}])
        for key in REQUIRED_FIELDS
    }
    text = json.dumps(
        {key: value for key, value in body.items() if rng.random() < 0.95}, indent=1
    )
    edge_case_bodies = [
        text[:-1],
        text + "]",
        f"{text},{text}",
        f"[{text}]",
        text.replace('"', "'"),
        "null",
        "",
        None,
    ]
    edge_case_bodies += [
        text.replace("tier", "\\u0074ier"),
        text[:-1] + ', "tier": "hypothesis"}',
        text[:-1] + ', "tier": 1}',
    ]
    body_text = text if rng.random() < 0.7 else rng.choice(edge_case_bodies)
    return dict(
        request_id=request_id,
        requested_ts=hour(rng.randrange(10) / 120),
        body_text=body_text,
    )


def _generate_reply(rng: Random, reply_id: int) -> dict:
    text = rng.choices(
        ["\n".join(rng.sample(REPLY_LINE_SAMPLES, rng.randrange(9))), None], [6, 1]
    )[0]
    return dict(
        reply_id=reply_id,
        request_id=rng.choice([None, 0, *(rng.randrange(130) for _ in range(4))]),
        channel=rng.choice(CHANNELS),
        replied_ts=hour(rng.randrange(12) / 120)
        + dt.timedelta(microseconds=rng.choice([0, 0, 1])),
        reply_text=text,
        error_text=rng.choice([None, "timeout"]),
    )


def _generate_saved_filter(rng: Random, filter_id: int) -> dict:
    choices = {"channel": [*CHANNELS, "unknown"], **ATTRIBUTES}
    selections = {
        f"{name}s": rng.choices(values, k=rng.choice([0, 1, 1, 2, 2, 3, 5]))
        for name, values in choices.items()
    }
    return {
        "filter_id": filter_id,
        **{name: values for name, values in selections.items() if rng.random() < 0.6},
    }


def _generate_scenario(rng: Random, scenario_id: int) -> dict:
    percentages = dict.fromkeys(
        ["target_pct", "industry_pct", "spike_pct"], [None, -5, 0, 25, 50, 55, 100, 140]
    )
    return {
        "scenario_id": scenario_id,
        **_sample_fields(rng, {"order_value": [None, 0, 2**31 - 1], **percentages}),
    }


def _generate_visit(rng: Random, event_id: int) -> dict:
    choices = {
        "ts": [None, hour(-0.1), hour(0), hour(23.9), hour(50), hour(100)],
        "user_id": [None, *range(10)],
        "event_type": ["signup", "view", "click", "purchase", "Purchase", None],
    }
    return {"event_id": event_id, **_sample_fields(rng, choices)}
