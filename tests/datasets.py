"""Small datasets with a wide range of data quality issues, at far higher rates than real data.

All rows are synthetic, including the malformed lines.
"""

import json
from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_DAY = pa.date32()
_MOMENT = pa.timestamp("us")
_EVENT = {"user_id": _TEXT, "subscription_tier": _TEXT, "transaction_date": _DAY}
_COLUMNS = {
    "subscription_events": _EVENT | {"landed_at": _MOMENT},
    "user_profiles": _EVENT | {"is_active": pa.bool_(), "end_date": _DAY},
    "landing_lines": {
        "file_name": _TEXT,
        "line_no": pa.int64(),
        "landed_at": _MOMENT,
        "raw_line": _TEXT,
    },
    "tier_prices": {
        "price_book": _TEXT,
        "subscription_tier": _TEXT,
        "valid_from": _DAY,
        "tier_price": pa.decimal128(8, 2),
    },
    "job_runs": {"run_id": pa.int64(), "started_at": _MOMENT, "outcome": _TEXT},
}

_USERS = ["hot"] * 30 + [None, None, "", " ", "7 ", "007", "é", *map(str, range(60))]
_TIERS = ["Basic", "Premium", "Ultra"] * 5 + [
    *(None, None, "", " ", "null", "Trial", "Cancelled", "basic", "Basic>Ultra"),
    *(" ULTRA\t", "Premium ", "Prémium", "Ｕｌｔｒａ", "🌟 Ultra"),
]
_EDGE_CASE_DATES = [
    None,
    None,
    date(1970, 1, 1),
    date(2099, 12, 31),
    date(2024, 12, 31),
]
_MALFORMED_LINES = [
    *(
        "",
        " \t ",
        "null",
        "17",
        '"text"',
        "plain text",
        '[{"user_id": "1"}]',
        "{'user_id': '1'}",
    ),
    *(
        '{"user_id": "1"',
        '{"user_id": "1"} tail',
        '{"user_id": "1"}{"user_id": "2"}',
        "{},{}",
    ),
]


def write_dataset(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every table as Parquet, leaving unspecified tables empty."""
    for name, columns in _COLUMNS.items():
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_messy_dataset(output_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    # A small pool of timestamps makes ties common. Some fall on a cutoff or in a DST gap.
    timestamps = [datetime(2024, 1, 1), datetime(2023, 6, 30, 23, 59, 59, 999_999)]
    timestamps += [datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 3, 10)]
    for _ in range(20):
        start = datetime(2023, 1, 1) + timedelta(days=rng.randrange(731))
        timestamps += [
            start + timedelta(seconds=rng.uniform(0, 200_000)) for _ in range(4)
        ]
    start_times = rng.choices(timestamps, k=12) + [
        ts + timedelta(hours=rng.randrange(-30, 30))
        for ts in rng.sample(timestamps, 20)
    ]
    outcomes = ["succeeded"] * 5 + ["failed", "Succeeded", None]
    return write_dataset(
        output_dir,
        subscription_events=_generate_events(rng, timestamps),
        user_profiles=_versions(rng),
        landing_lines=_generate_landing_lines(rng),
        tier_prices=_generate_prices(rng),
        job_runs=[
            (run_id, start, rng.choice(outcomes))
            for run_id, start in enumerate(start_times)
        ],
    )


def write_subscriber_dataset(
    output_dir: Path, n_users: int = 3_000, seed: int = 2
) -> str:
    """Write subscriber data with learnable behaviour patterns and a few anomalous accounts.

    High-churn users change tier and cancel far more often than stable users. The 'shared' account
    produces a third of all events, and the 'script' account switches tier every day.
    """
    rng = Random(seed)
    rows = []
    for user in range(n_users):
        change_probability = rng.choice([0.01, 0.01, 0.3])
        day = date(2023, 1, 1) + timedelta(days=rng.randrange(600))
        tier = rng.choice(["Basic", "Basic", "Premium", "Ultra", "Trial"])
        while day.year < 2025:
            delay = timedelta(seconds=rng.expovariate(1 / 20_000))
            rows.append(
                (f"{user:010d}", tier, day, datetime.combine(day, time()) + delay)
            )
            day += timedelta(days=30)
            if rng.random() < change_probability:
                tier = rng.choice(
                    ["Basic", "Premium", "Ultra", "Cancelled", "Cancelled"]
                )
    rows += [("shared", rng.choice(_TIERS), *row[2:]) for row in rows[::2]]
    for day_offset in range(300):
        landed_at = datetime(2024, 1, 1) + timedelta(days=day_offset)
        rows.append(
            ("script", ("Basic", "Ultra")[day_offset % 2], landed_at.date(), landed_at)
        )
    rows += _generate_events(rng, [row[3] for row in rng.sample(rows, 80)], count=300)
    profiles = [
        (f"{user:010d}", "Basic", date(2022, 1, 1), True, None)
        for user in range(0, n_users, 2)
    ]
    return write_dataset(
        output_dir, subscription_events=rows, user_profiles=profiles + _versions(rng)
    )


def _generate_events(
    rng: Random, timestamps: list[datetime], count: int = 1_500
) -> list[tuple]:
    rows = []
    for _ in range(count):
        landed_at = rng.choice(timestamps)
        day = landed_at.date() - timedelta(
            days=rng.choice([0, 0, 0, 1, 2, 7, 8, 45, 46, 400, -3])
        )
        if rng.random() < 0.04:
            day = rng.choice(_EDGE_CASE_DATES)
        rows.append((rng.choice(_USERS), rng.choice(_TIERS), day, landed_at))
    rows += (
        rng.choices(rows, k=100)
        + [("hot", "Basic", date(2023, 5, 5), timestamps[5])] * 130
    )
    return rows + [
        ("undated", "Basic", None, timestamps[0]),
        ("untiered", None, None, timestamps[1]),
    ]


def _versions(rng: Random) -> list[tuple]:
    dates = [
        date(2020, 10, 1) + timedelta(days=rng.randrange(1_200)) for _ in range(25)
    ]
    dates += [
        date(2021, 1, 1),
        date(2022, 12, 31),
        date(2023, 6, 30),
        date(2023, 7, 1),
        None,
    ]
    user_ids = [*_USERS[:-10], "only stored"]
    rows = [
        (
            rng.choice(user_ids),
            rng.choice(_TIERS),
            rng.choice(dates),
            rng.choice([True, True, False, False, False, None]),
            rng.choice([*dates, None, None, None, None]),
        )
        for _ in range(400)
    ]
    return rows + rng.choices(rows, k=40)


def _generate_landing_lines(rng: Random) -> list[tuple]:
    files = {}
    for file_no in range(24):
        day_offset = rng.choice([3, 30.99, 31, 40, 59, 67.1, 80])
        landed_at = datetime(2025, 1, 1) + timedelta(days=day_offset)
        files[f"{file_no}.json"] = landed_at, [
            _generate_json_line(rng, landed_at.month) for _ in range(25)
        ]
    lines = files["0.json"][1]
    redelivered_at = datetime(2025, 3, 30)
    files |= {
        "whole": (redelivered_at, lines),
        "reordered": (redelivered_at, lines[::-1]),
        "cut short": (redelivered_at, lines[:-1]),
        "first twice": (redelivered_at, [lines[0], *lines]),
        "second twice": (redelivered_at, [lines[1], *lines]),
    }
    return [
        (name, line_no, landed_at, line)
        for name, (landed_at, lines) in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _generate_json_line(rng: Random, month: int) -> str:
    if rng.random() < 0.12:
        return rng.choice(_MALFORMED_LINES)
    dates = [f"2025-{rng.randint(1, month):02d}-1{digit}" for digit in range(9)] * 3
    choices = {
        "user_id": _USERS + [7, True] * (month > 1),
        "subscription_tier": _TIERS,
        "transaction_date": [
            *dates,
            None,
            "",
            "2025-02-30",
            "2025-1-5",
            "2025-01-05 ",
            20250105,
        ],
        "channel": ["web", 'say "hi"\n', None] + [5] * (month > 2),
        "always_null": [None],
        "USER_ID": ["not the id"],
        "a.b `c`": [1, 2] + [2.5] * (month > 1),
    }
    if month > 1:
        choices["billing"] = [
            {},
            {"cycle": "monthly", "amount": 10},
            {"cycle": "yearly"},
            None,
        ]
        choices["addons"] = [[], None]
    if month > 2:
        choices["billing"] += [
            {"cycle": 12, "amount": 9.99},
            {"amount": "9.99"},
            "none",
        ]
        choices["addons"] += [["vault", None], [1, {"a": 2}], "[1]"]
        choices["Channel"] = ["shouted"]
        choices["plan"] = ["Basic", "Ultra", "Gold", ["Basic"]]
    fields = [(name, rng.choice(values)) for name, values in choices.items()]
    payload = dict(rng.sample(fields, len(fields) - rng.choice([0, 0, 1, 3])))
    return rng.choice(["", " \t"]) + json.dumps(
        payload, ensure_ascii=rng.random() < 0.5
    )


def _generate_prices(rng: Random) -> list[tuple]:
    return [
        (price_book, tier, valid_from, rng.randrange(1, 40))
        for price_book in ("retail", "partner", "future")
        for tier in rng.sample(["Basic", "Premium", "Ultra", "Trial", "Nobody's"], 3)
        for valid_from in rng.sample(
            [date(2021, 1, 1), date(2022, 12, 31), date(2023, 6, 30)], 2
        )
    ] + [("too late", "Basic", date(2030, 1, 1), 5)]
