"""Generate small test datasets with many ties, boundary values and malformed records.

All data is synthetic, including the corrupted payloads and malformed pages.
"""

import html
import math
import random
from datetime import datetime, timedelta

from quotemill.plans.defaults import REPORT_TIME, RESTART_TIME
from quotemill.sources import datasets
from quotemill.timeframes import DAY, FIXED_TIMEFRAMES, HOUR, TIMEFRAMES, WEEK
from tests.support import append_parquet_file, floor_timestamp, payload

NOW = REPORT_TIME.replace(tzinfo=None)
RESTART = RESTART_TIME.replace(tzinfo=None)
NAMES = [
    "Zorvanite",
    "Élan",
    "A & B",
    'Say "Gold"',
    "币",
    "\U0001f4b0 coin",
    "ａ",
    "peg",
    "peg ",
    "NaN",
]
ANCHOR_TIMES = [
    NOW,
    RESTART,
    datetime(2024, 3, 28),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 4, 1),
]
OFFSET_SECONDS = [
    0,
    0,
    1,
    9,
    10,
    11,
    59,
    60,
    61,
    110,
    600,
    3000,
    HOUR,
    HOUR + 1,
    DAY,
    DAY + 1,
    WEEK,
]
BAD_PRICES = [None, 0.0, -3.0, math.nan, math.inf]
BAD_PAYLOADS = [
    None,
    b"",
    b"null",
    b"[]",
    b"{}",
    b"12",
    b"timed out",
    b'{"symbol": "peg", "pri',
    b"\xff\xfe{}",
]


def _random_timestamp_near(rng, anchors=ANCHOR_TIMES):
    seconds = sum(
        rng.choice([-1, 1]) * rng.choice(OFFSET_SECONDS)
        for _ in range(rng.randint(0, 2))
    )
    return rng.choice(anchors) + timedelta(
        seconds=seconds, microseconds=rng.choice([0, 0, 0, 0, 1, -1, 500_500])
    )


def _random_name(rng):
    name = rng.choice([NAMES[0], rng.choice([*NAMES, ""])])
    return rng.choice([name, name.lower(), name.upper()])


def _random_price(rng):
    return (
        rng.choice(BAD_PRICES)
        if rng.random() < 0.06
        else rng.choice([100.0] * 12 + [95.0, 105.0, 106.5, 1e4, 1.0])
    )


def _with_ids(rng, rows):
    """Prepend a unique ID to each row. IDs are sparse, may be negative and are unrelated to time order."""
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(-150_000, 400_000), len(rows)), rows)
    ]


def generate_ticks(rng):
    rows = []
    market_returns = [rng.gauss(0, 0.03) for _ in range(170)]
    for index, name in enumerate([*NAMES, "twin"]):
        price = 10.0 ** (index - 6)
        for day, market_return in enumerate(market_returns):
            if name != "peg" and (name != "peg " or day == 50):
                price *= math.exp(
                    market_return * (index % 3 != 1) + rng.gauss(0, 0.004 * (index + 1))
                )
            if rng.random() < 0.9:
                rows.append(
                    (
                        name,
                        datetime(2023, 9, 1)
                        + timedelta(days=day, hours=rng.randint(0, 23)),
                        price,
                    )
                )
    lookback_starts = [
        anchor - timedelta(days=days) for anchor in ANCHOR_TIMES for days in (60, 365)
    ]
    for _ in range(2500):
        ts = _random_timestamp_near(
            rng,
            [
                *ANCHOR_TIMES * 3,
                *lookback_starts,
                datetime(2023, 4, 8),
                datetime(1970, 1, 1),
            ],
        )
        rows.append(
            (
                rng.choice([_random_name(rng)] * 30 + [None]),
                rng.choice([ts] * 30 + [None]),
                _random_price(rng),
            )
        )
    return _with_ids(rng, rows + rng.sample(rows, 200))


def generate_messages(rng):
    rows = []
    for _ in range(1500):
        received_at = _random_timestamp_near(rng)
        event_ts = received_at - timedelta(
            seconds=rng.choice([0, 0, 0, 0, -5, *OFFSET_SECONDS])
        )
        extra_fields = {
            "logo": rng.choice(
                [None, "", "shared.png"] + [f"{rng.randint(0, 5000)}.png"] * 200
            ),
            "volume": rng.choice([5, 7.5, 0, None, "9", math.nan]),
            rng.choice(
                ["capitalisation_boursiere", "Capitalisation boursière"]
            ): rng.choice([1e6, 2e6, 3e9, 0, None]),
            **{
                f"variation_{horizon}": rng.choice([1.5, -2, None, math.nan, True])
                for horizon in ("1h", "24h", "7d")
            },
        }
        body = payload(
            rng.choice([_random_name(rng)] * 30 + [None]),
            event_ts,
            _random_price(rng),
            **extra_fields,
        )
        variants = [
            body + b" x",
            body[:-1] + b', "price": "7"}',
            body.replace(b"-0", b"-", 1),
            b"[" + body + b"]",
        ]
        rows.append(
            (
                received_at,
                rng.choice(BAD_PAYLOADS + variants) if rng.random() < 0.08 else body,
            )
        )
    rows.append(
        (
            NOW,
            payload(
                "loner",
                datetime(2023, 10, 29, 2, 30),
                1.0,
                tags=[1],
                source={"a": 1, "price": 2},
            ),
        )
    )
    rows.append((NOW, payload("broken clock", datetime(1970, 1, 1, 0, 0, 1), 1.0)))
    return _with_ids(rng, rows + rng.sample(rows, 100))


def render_listing_row(
    name,
    price="$1,234.50",
    changes=("1.5%", "-2%", "0.00%"),
    market_cap="$9,000",
    volume="$77",
    image=None,
):
    image = '<img src="logo.png">' if image is None else image
    cells = [
        "",
        "1",
        f'<div><a href="#"><div>{image}<div><p>{name}</p><p>CODE</p></div></div></a></div>',
        f"<div><span>{price}</span></div>",
        *[f"<span>{change}</span>" for change in changes],
        f"<p><span>$9K</span><span>{market_cap}</span></p>",
        f"<div><a><p>{volume}</p></a><p>in 24 h</p></div>",
    ]
    return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"


def render_listing_page(*rows):
    header = "<thead><tr><th>Asset</th></tr></thead>"
    return f"<html><body><table>{header}<tbody>{''.join(rows)}</tbody></table></body></html>"


_NUMBER_TEXTS = [
    "$12.5",
    " 1e3 ",
    "--",
    "",
    "&lt;0.01%",
    "1.234.567",
    "&minus;2%",
    "+.5%",
    "7.",
    "nan",
    "1d",
    "0x10",
    "1_000",
    "3&nbsp;%",
    "<span><span></span>4</span>2<!-- 9 -->%",
    "<b>&#x24;&#53;</b>,000",
    "1 < 2",
    "٣",
    "1e999",
]
_IMAGES = [
    "",
    "<img>",
    '<img src="">',
    "<IMG data-src='no.png' SRC = 'a&amp;b.png?x=1&copy=2'/>",
    "<img src=bare.png alt=x>",
    """<img alt=" src='no.png'" src="data:image/svg+xml,<svg><p>x</p></div>">""",
    '<div></div><img src="late.png">',
]
_NAME_TEXTS = [
    "&nbsp;Zorvanite\n",
    "<b>&Eacute;</b>lan",
    "A &amp B",
    "&#x1F4B0; coin",
    "&#150;&bogus;&#0;&#99999999;&amp;lt;",
]
_ROW_CORRUPTIONS = [
    lambda row: row.replace("<a", "<b").replace("</a>", "</b>"),
    lambda row: row.replace("<span>$9K</span>", ""),
    lambda row: row.replace("<span>$9K</span><span>", "<span>$9K<span>").replace(
        "</span></p>", "</span></span></p>"
    ),
    lambda row: row.replace("<td><div><a href", "<td><div></div><div><a href"),
    lambda row: row.replace("<div><a>", "<div>" + "<div>" * 40 + "</div>" * 40 + "<a>"),
    lambda row: row.replace("<td>", "<TD title='a>b'\n>")
    .replace("</td>", "</TD >")
    .replace("span>", "Span>"),
    lambda row: row.replace("<p>", "<picture></picture><abbr></abbr><p>"),
    lambda row: f"<!-- {row} -->".replace("<!-- 9 -->", ""),
    lambda row: "<tr><td colspan=9>Banner</td></tr>",
    lambda row: "<tr></tr>",
]
_PAGE_CORRUPTIONS = [
    lambda page: None,
    lambda page: "",
    lambda page: "<h1>Too many requests</h1>",
    lambda page: "<table><tr><td>No body</td></tr></table>" + page,
    lambda page: render_listing_page() + page,
    lambda page: page + render_listing_page(render_listing_row("Second Table")),
    lambda page: f"<!DOCTYPE html><script>var t = '{render_listing_page(render_listing_row('In Script'))}';</script>{page}",
    lambda page: f"<!-- <table></table> --><div title='<table>'></div>{page}",
]


def generate_pages(rng):
    def random_row():
        def random_number_text(default):
            return rng.choice(_NUMBER_TEXTS) if rng.random() < 0.2 else default

        name = (
            rng.choice(_NAME_TEXTS)
            if rng.random() < 0.2
            else html.escape(_random_name(rng))
        )
        image = rng.choice(_IMAGES) if rng.random() < 0.3 else None
        changes = [random_number_text("1.5%") for _ in range(3)]
        row_html = render_listing_row(
            name,
            random_number_text(rng.choice(["$100", "$95.00"])),
            changes,
            random_number_text("$5"),
            random_number_text("$6"),
            image,
        )
        return (
            rng.choice(_ROW_CORRUPTIONS)(row_html) if rng.random() < 0.3 else row_html
        )

    def random_page():
        page_html = render_listing_page(
            *[random_row() for _ in range(rng.randint(1, 8))]
        )
        return (
            rng.choice(_PAGE_CORRUPTIONS)(page_html)
            if rng.random() < 0.3
            else page_html
        )

    rows = [
        ("https://example.org/", random_page(), _random_timestamp_near(rng))
        for _ in range(150)
    ]
    return _with_ids(rng, rows + rows[:5])


def generate_bar_log(rng):
    rows = []
    for _ in range(2500):
        timeframe = rng.choice(FIXED_TIMEFRAMES)
        duration = timedelta(seconds=timeframe.seconds)
        start = (
            floor_timestamp(rng.choice(ANCHOR_TIMES[:2]), timeframe.seconds)
            + rng.randint(-13, 1) * duration
        )
        symbol = rng.choice([_random_name(rng).lower()] * 20 + [None])
        rows.append(
            (
                timeframe.name,
                symbol,
                (start, start + duration),
                _random_price(rng),
                rng.randint(0, 2),
            )
        )
    return _with_ids(rng, rows)


def generate_requests(rng):
    timeframes = [*TIMEFRAMES, "1m", "1y", None, "1D", "", " 1h", "2h"]
    rows = [
        (
            _random_timestamp_near(rng),
            rng.choice([_random_name(rng)] * 9 + ["unknown"]),
            rng.choice(timeframes),
        )
        for _ in range(500)
    ]
    rows += [
        (datetime(2024, 12, 31, 12), "Zorvanite", "1y"),
        (datetime(2020, 1, 1), "peg", "10s"),
    ]
    rows = _with_ids(rng, rows)
    return rows + rng.sample(rows, 50)


def write(data_dir, seed=7):
    rng = random.Random(seed)
    watchlist = [
        "Zorvanite",
        "ZORVANITE",
        "élan",
        "A & B",
        "\U0001f4b0 Coin",
        "nan",
        "Never Listed",
    ]
    dataset_rows = [
        (datasets.PRICE_TICKS, generate_ticks(rng)),
        (datasets.QUOTE_MESSAGES, generate_messages(rng)),
        (datasets.QUOTE_PAGES, generate_pages(rng)),
        (datasets.WATCHLIST, [(name,) for name in watchlist]),
        (datasets.BAR_LOG, generate_bar_log(rng)),
        (datasets.HISTORY_REQUESTS, generate_requests(rng)),
    ]
    for dataset, rows in dataset_rows:
        for part in range(3):
            append_parquet_file(dataset.path(str(data_dir)), dataset, rows[part::3])
    return str(data_dir)


def write_empty_datasets(data_dir):
    for dataset in datasets.DATASETS:
        append_parquet_file(dataset.path(str(data_dir)), dataset, [])
    return str(data_dir)
