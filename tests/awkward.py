"""A small market in which everything that may be odd is odd. All of it, damage included, is made up."""

from __future__ import annotations

import json
import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa

from candlemill.schemas import BAR_COLUMNS, BAR_FIELDS, DOUBLE
from tests.building import (
    DAY,
    MINUTE,
    TODAY,
    YESTERDAY,
    make_archive,
    at,
    make_bar,
    make_catalog,
    cells,
    to_csv_text,
    make_daily_row,
    make_event,
    make_listing,
    make_message,
    to_epoch_millis,
    page,
    make_checksum_file,
    make_store_file,
    write_dataset,
    make_zip,
)

BUSY = "ZORQAUSDT"
TWIN = "1000TWINUSDT"
PEGGED = "PEGUSDT"
EMPTY = "NULLUSDT"
SYMBOLS = [
    BUSY,
    "MIVROUSDT",
    PEGGED,
    "KITEUSDT",
    "lowerUSDT",
    "青USDT",
    *(f"S{number:02}USDT" for number in range(30)),
]
HEADER = ",".join([*BAR_COLUMNS, "ignore"]) + "\n"

# Each of these, after a sound JSON document, would complete some object or array around it.
TRAILING_TEXTS = [
    ',"x":1',
    ',"well_formed":true} garbage',
    ",0",
    ",0] garbage",
    '],"x":[1',
]


def _generate_bar(
    chance: random.Random,
    symbol: str,
    open_time,
    price: float = 100.0,
    holes: float = 0.0,
) -> dict:
    quote = chance.randrange(0, 4_000_000) / 4 + (
        2_000_000 if symbol in SYMBOLS[:12] else 0
    )
    row = make_bar(
        symbol,
        open_time,
        price,
        open=price * 1.001,
        high=price * (1.002 + chance.random() / 100),
        low=price * 0.998,
        volume=chance.randrange(0, 40) / 2,
        quote_volume=quote,
        num_trades=chance.randrange(50),
        taker_buy_quote_volume=chance.randrange(int(quote) + 9) * 1.0,
    )
    for name in BAR_COLUMNS[1:]:
        if chance.random() < holes:
            row[name] = (
                chance.choice([None, math.nan, 0.0, -1.0])
                if BAR_FIELDS[name] == DOUBLE
                else None
            )
    return row


def _generate_minute_bars(chance: random.Random) -> list[dict]:
    days = [TODAY - DAY * age for age in range(48, -2, -1) if age not in (4, 17)]
    sector_moves = [[chance.gauss(0, 0.03) for _ in days] for _ in range(4)]
    rows = []
    for number, symbol in enumerate(SYMBOLS):
        price = 50.0 + number
        for day, move in zip(days, sector_moves[number % 4]):
            price *= (
                1
                if symbol == PEGGED
                else math.exp(move + chance.gauss(0, 0.01 + number / 1500))
            )
            if chance.random() < 0.03 or (
                number % 9 == 8 and day < TODAY - DAY * number
            ):
                continue
            start = at(day, chance.choice(["00:00", "11:59", "23:57"]))
            for step in range(3):
                wiggle = 1 if symbol == PEGGED else 1 + chance.gauss(0, 0.001)
                rows.append(
                    _generate_bar(
                        chance,
                        symbol,
                        start + MINUTE * step,
                        price * wiggle,
                        holes=0.03,
                    )
                )
            if symbol == BUSY:
                times = [at(day, "05:00") + MINUTE * step / 2 for step in range(30)]
                rows += [
                    _generate_bar(
                        chance, symbol, time, price * chance.uniform(0.99, 1.01), 0.03
                    )
                    for time in times
                ]
    for row in chance.sample(rows, 150):
        row["file_date"] += DAY * chance.choice([-20, -1, 1])
    rows += [{**row, "symbol": TWIN} for row in rows if row["symbol"] == BUSY]
    rows += [
        make_bar(
            EMPTY, at(YESTERDAY), None, quote_volume=None, volume=None, num_trades=None
        ),
        make_bar("TIMELESSUSDT", None),
    ]
    rows += [
        make_bar(BUSY, None),
        make_bar(BUSY, at(date(1899, 12, 31), "23:59")),
        make_bar(BUSY, at(date(1969, 12, 31), "23:59:30")),
    ]
    rows += chance.sample(rows, 200) + [
        make_bar("MIVROUSDT", at(YESTERDAY, "07:00"))
    ] * (len(rows) // 2)
    chance.shuffle(rows)
    return rows


def _generate_live_bars(chance: random.Random) -> list[dict]:
    rows = []
    for symbol in [*SYMBOLS[:12], "NEWUSDT"]:
        times = [at(TODAY, "23:57") - MINUTE * chance.randrange(15) for _ in range(8)]
        times += [at(YESTERDAY, "23:59"), at(YESTERDAY), at(TODAY + DAY)][
            : chance.randrange(4)
        ]
        for tier, count in (
            ("intraday", chance.choice([0, 8, len(times)])),
            ("current", chance.randrange(2)),
        ):
            for time, row_no in zip(
                chance.sample(times, count),
                chance.sample(range(-(2**61), 2**61), count),
            ):
                row = _generate_bar(
                    chance, symbol, time, chance.uniform(50, 60), holes=0.1
                )
                rows.append(
                    {**row, "close_time": time + MINUTE, "tier": tier, "row_no": row_no}
                )
    return rows


def _generate_daily_closes(chance: random.Random) -> list[dict]:
    return [
        make_daily_row(
            symbol,
            TODAY - DAY * age,
            age < 3 or chance.choice([True, False, None]),
            chance.choice([None, math.nan, 7.5]),
        )
        for age in (0, 1, 2, 4, 13, 14, 15, 400)
        for symbol in chance.sample([*SYMBOLS, TWIN, EMPTY, "GONEUSDT"], 25)
    ]


def _generate_archives(chance: random.Random) -> tuple[list[dict], list[dict]]:
    contents = [
        lambda rows: make_zip(to_csv_text(rows)),
        lambda rows: make_zip(HEADER + to_csv_text(rows, 1000), "a second member"),
        lambda rows: make_zip(
            "﻿" + to_csv_text([*rows, rows[0]]).replace("\n", "\r\n \r\n")
        ),
        lambda rows: make_zip(
            "\n"
            + to_csv_text([{**rows[0], "open": "x", "low": "NaN", "num_trades": 3.0}])
            + "?,1f,,4\n"
        ),
        lambda rows: make_zip(to_csv_text(rows).encode() + b"\xff\xfe,1\n"),
        lambda rows: make_zip(HEADER),
        lambda rows: make_zip("\n\n"),
        lambda rows: make_zip(),
        lambda rows: make_zip("1,2,3\n" + to_csv_text(rows)),
        lambda rows: make_zip(to_csv_text(rows))[:-30],
        lambda rows: b"",
    ]
    bodies = ["{digest}  {name}\n"] * 4 + [
        "\n {upper}\t{name}",
        "",
        None,
        " \n",
        "0{digest}",
    ]
    archives, checksums = [], []
    for symbol in [*SYMBOLS, TWIN, EMPTY, "NEWUSDT", "UNLISTEDUSDT"]:
        for day in (
            TODAY,
            TODAY - DAY * 4,
            TODAY - DAY * 17,
            TODAY - DAY * chance.choice([1, 2, 14, 15, 2000]),
        ):
            times = [
                at(day, "08:00"),
                at(day, "08:01"),
                at(day - DAY * chance.randrange(2), "09:00"),
            ]
            rows = [
                _generate_bar(chance, symbol, time, chance.uniform(1, 9))
                for time in times
            ]
            content = chance.choice(contents[:5] + contents)(rows)
            archives.append(
                make_archive(
                    symbol,
                    day,
                    content,
                    at(day + DAY) + MINUTE * chance.choice([-1, 0, 300, 9000]),
                )
            )
            if (body := chance.choice(bodies)) is not None:
                checksums.append(make_checksum_file(archives[-1], body))
    return archives, [*checksums, {"file_name": archives[0]["file_name"], "body": "0"}]


def make_edge_case_payloads(row: dict) -> dict[str | None, bool]:
    """Variations on one tick, each with whether it is still valid."""
    plain = json.dumps(make_event(row))
    return {
        plain: True,
        json.dumps(
            {"stream": "x", "data": make_event(row)}, indent=2, sort_keys=True
        ): True,
        json.dumps(
            {"s": 5, "k": [1, {"t": 2}], "data": make_event(row, False, 1000)}
        ): True,
        json.dumps(
            {
                **make_event(row, o=1.5, h=2, l="1e-1", c=" 3 ", note={"x": 1}),
                "note": '"data"',
            }
        ): True,
        json.dumps({**make_event(row), "s": "1000", "about": {"data": 1}}): True,
        json.dumps({**make_event(row), "s": ""}): True,
        json.dumps({**make_event(row), "s": 1000}): False,
        json.dumps({**make_event(row), "s": ["A"]}): False,
        json.dumps({**make_event(row), "s": None}): False,
        json.dumps({**make_event(row), "data": None}): False,
        json.dumps({**make_event(row), "data": "text"}): False,
        json.dumps({**make_event(row), "data": {"s": row["symbol"]}}): False,
        json.dumps({"s": row["symbol"], "k": json.dumps(make_event(row)["k"])}): False,
        json.dumps({"S": row["symbol"], "K": make_event(row)["k"]}): False,
        json.dumps([make_event(row)]): False,
        **{
            json.dumps(make_event(row, c=bad)): False
            for bad in ("x", "", "NaN", "Infinity", "1e999", "2f", None, True, [1])
        },
        **{
            json.dumps(make_event(row, **bad)): False
            for bad in ({"n": "3"}, {"n": 3.5}, {"t": "1"}, {"x": "true"}, {"x": 1})
        },
        plain.replace('"T"', '"U"'): False,
        plain[:-1]: False,
        '{"data":' + plain: False,
        plain + "}": False,
        plain + plain: False,
        **{plain + ending: False for ending in TRAILING_TEXTS},
        json.dumps(make_event(row, c="0x1p3")): False,
        '{"data":' + plain + ',"k":{"t":nonsense}}': False,
        plain.replace('"', "'"): False,
        **dict.fromkeys(
            [None, "", "pong", "true", "{}", '{"result":null,"id":1}'], False
        ),
    }


def _generate_feed(chance: random.Random) -> tuple[list[dict], list[dict]]:
    arrivals, pages = [], []
    for symbol in [*SYMBOLS[:7], "NEWUSDT"]:
        for day in (TODAY - DAY * 2, YESTERDAY, TODAY):
            first = at(day, "23:00" if day < YESTERDAY else "23:35")
            rows = [
                _generate_bar(
                    chance, symbol, first + MINUTE * step, chance.uniform(1, 9)
                )
                for step in range(30)
            ]
            for row in rows:
                unit = chance.choice([1, 1000])
                arrivals.append(
                    (
                        row["open_time"] + MINUTE * chance.randrange(2) / 2,
                        make_event(row, False, unit, v="0.5"),
                    )
                )
                for delay in chance.choice(
                    [[], [], [1], [1], [1], [1], [1, 4], [9], [-30]]
                ):
                    arrivals.append(
                        (
                            row["open_time"] + MINUTE * delay,
                            make_event(row, True, unit, n=abs(delay)),
                        )
                    )
            for start in chance.sample(range(28), 5):
                retry = [
                    {**row, "num_trades": len(pages)} for row in rows[start : start + 6]
                ]
                pages.append(
                    page(
                        1000 - len(pages),
                        [*retry, {**retry[0], "open": 0.25}],
                        retry[-1]["close_time"],
                    )
                )
    arrivals += [
        (at(TODAY, "10:00"), payload)
        for payload in make_edge_case_payloads(make_bar(BUSY, at(TODAY, "09:59")))
    ]
    arrivals = sorted(
        (item for item in arrivals if item[0] <= at(TODAY, "23:58:30")),
        key=lambda item: item[0],
    )
    messages = [
        make_message(number**3 - 500, payload, time)
        for number, (time, payload) in enumerate(arrivals)
    ]
    chance.shuffle(messages)

    row = make_bar(BUSY, at(TODAY, "03:00"))
    sound = json.dumps(cells(row, 1000))
    odd_rows = [
        "[1,2]",
        "5",
        "null",
        sound.replace('"100.0"', '"x"', 1),
        sound.replace('"100.0"', '"1e999"', 1),
    ]
    bodies = [
        f"[{sound}]",
        f"[{sound}",
        f"[{sound}]]",
        *(f"[{sound}]{ending}" for ending in TRAILING_TEXTS),
        sound,
        "[]",
        '{"code":-1}',
        *(f"[{sound},{odd}]" for odd in odd_rows),
    ]
    pages += [
        page(number, [row], at(TODAY, "04:00"), body)
        for number, body in enumerate(bodies)
    ]
    return messages, [*pages, {**pages[0], "request_id": -1, "body": None}]


def _generate_late_pages(chance: random.Random) -> list[dict]:
    """Overlapping pages for the feed's evenings that land before, soon after and long after their gaps."""
    pages = []
    for symbol in [*SYMBOLS[:5], BUSY.lower()] * 9:
        first = at(
            TODAY - DAY * chance.randrange(3), "23:30"
        ) + MINUTE * chance.randrange(30)
        rows = [
            _generate_bar(chance, symbol, first + MINUTE * step) for step in range(12)
        ]
        landed = page(
            chance.randrange(10**9),
            rows,
            rows[-1]["close_time"],
            chance.choice([None] * 6 + ["[[1,"]),
        )
        pages.append(
            {**landed, "landed_at": at(TODAY) + DAY * chance.choice([-3, 1, 1, 10])}
        )
    return pages


def _generate_store_files() -> list[dict]:
    start = to_epoch_millis(at(date(2024, 12, 1)))
    times = [start, start, None, start + 60_000]
    micros = [start * 1000 + 999, (start + 60_000) * 1000, None]
    variants = [
        (times, None, {}),
        (micros, None, {}),
        ([start, start * 1000, -3_000_000_000_001], None, {"ignore": [0, 1, 2]}),
        (micros, pa.timestamp("us"), {"num_trades": [3.9, math.nan, -0.5]}),
        ([-1], pa.timestamp("us", "UTC"), {}),
        (times, pa.int64(), {"volume": ["1.5", "2", None, "3"], "open": [1, 2, 3, 4]}),
        ([start], None, {"close_time": pa.array([start * 1000], pa.timestamp("ms"))}),
        (micros, None, {"close_time": None}),
        (times, None, {"open_time": None}),
        ([None], None, {}),
        ([], None, {}),
        (
            [start * 1000, None, 7_999],
            pa.timestamp("us"),
            {"close_time": pa.array(micros, pa.timestamp("us"))},
        ),
    ]
    files = [
        make_store_file(
            f"historical/{SYMBOLS[number % 6]}/1m/2024-12-{number + 1:02}.parquet",
            values,
            kind,
            **columns,
        )
        for number, (values, kind, columns) in enumerate(variants)
    ]
    paths = [
        "live/AUSDT/intraday.parquet",
        "live/AUSDT/current_bar.parquet",
        "live/intraday.parquet",
        "live/AUSDT/Intraday.parquet",
        "historical/AUSDT/1m/2024-02-30.parquet",
        "historical/AUSDT/5m/2024-12-01.parquet",
        "historical/AUSDT/1m/2024-12-01.parquet.tmp",
        "historical/AUSDT/1m/2025-01-10.parquet",
        "old/historical/AUSDT/1m/2024-12-01.parquet",
    ]
    files += [make_store_file(path, [*times, start * 1000]) for path in paths]
    return [
        *files,
        {
            "file_path": "historical/CUTUSDT/1m/2024-12-01.parquet",
            "content": files[0]["content"][:-9],
        },
    ]


def write_edge_case_dataset(folder: Path, seed: int = 7) -> str:
    chance = random.Random(seed)
    archives, checksums = _generate_archives(chance)
    messages, pages = _generate_feed(chance)
    rejected = [
        make_listing("OLDUSDT", status="SETTLING"),
        make_listing("CASEUSDT", status="trading"),
        make_listing("DATEDUSDT", contractType="CURRENT_QUARTER"),
        make_listing("OTHERUSDC", quoteAsset="USDC"),
        make_listing("LINEUSDT\n"),
        make_listing(""),
        make_listing(1234),
        {"symbol": "BAREUSDT"},
        "not a listing",
        None,
    ]
    cut = make_catalog([make_listing("CUTUSDT")], 3)
    return write_dataset(
        folder,
        minute_bars=_generate_minute_bars(chance),
        live_bars=_generate_live_bars(chance),
        daily_closes=_generate_daily_closes(chance),
        day_archives=archives,
        archive_checksums=checksums,
        feed_messages=messages,
        rest_pages=pages,
        late_pages=_generate_late_pages(chance),
        catalog_pages=[
            make_catalog([*rejected, *map(make_listing, SYMBOLS[:25])], 1),
            make_catalog(
                list(
                    map(
                        make_listing,
                        [
                            BUSY,
                            TWIN,
                            "KTWINUSDT",
                            "KUSDT",
                            "1000USDT",
                            "NEWUSDT",
                            "SSUSDT",
                        ],
                    )
                ),
                2,
            ),
            {**cut, "body": cut["body"][:-1]},
            {**cut, "catalog_id": 4, "body": None},
            *(
                {**cut, "catalog_id": n, "body": cut["body"] + ending}
                for n, ending in enumerate(TRAILING_TEXTS, 6)
            ),
            make_catalog(
                [make_listing("VANISHEDUSDT")], 5, at(TODAY) - timedelta(hours=6)
            ),
        ],
        coin_lists=[
            {"list_id": number, "body": body}
            for number, body in enumerate(
                [" zorqa,,KTWIN 1000twin\r\nkite K", "ß\tZORQA,青,nosuch", " ", None]
            )
        ],
        store_files=_generate_store_files(),
    )
