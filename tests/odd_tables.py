"""Small input tables of edge-case rows. All of the data, including the corrupt files, is synthetic."""

import io
import json
import math
import random
import zipfile
from datetime import UTC, datetime, timedelta

from gridlens.plans.prices.series import CUTOFF
from tests.support import at

INVALID_VALUES = (None, math.nan, math.inf, -math.inf)
# Seconds from event time to arrival: early, on time, at the lateness limit, just past it, and a day late.
ARRIVAL_DELAYS_SECONDS = (-40_000, 0, 1, 1, 1, 1, 1, 30, 7200, 7200.000001, 86_400)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "landing_files": _make_landing_files(),
        "frequency_readings": _make_feed_with_duplicates(
            rng, _make_frequency_readings(rng)
        ),
        "spot_prices": _make_feed_with_duplicates(rng, _make_spot_prices(rng)),
        "price_forecasts": _make_feed_with_duplicates(rng, _make_forecasts(rng)),
        "market_hours": _make_feed_with_duplicates(rng, _make_reports(rng)),
        "vehicles": _make_vehicles(),
        "battery_events": _make_feed_with_duplicates(rng, _make_events(rng)),
        "battery_snapshots": _make_feed_with_duplicates(rng, _make_snapshots(rng))
        + _make_sparse_snapshots(),
        "stations": _make_stations(rng),
        "places": _make_places(),
        "search_requests": _make_feed_with_duplicates(rng, _make_requests(rng)),
    }


def make_raw_frequency_file(*lines: str, end: str = "\n") -> bytes:
    return end.join(
        ["Fréquence du réseau", "DATE;FREQUENCE;", *lines, "Fin du fichier"]
    ).encode("latin-1")


def make_zip_archive(*members: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, text in enumerate(members):
            archive.writestr(f"{index}.csv", text)
    return buffer.getvalue()


def _make_feed_with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Shuffle rows in place, assign IDs independent of event time, and duplicate a 10% sample."""
    rng.shuffle(rows)
    rows_with_ids = [(index - 5, *row) for index, row in enumerate(rows)]
    return rows_with_ids + rng.sample(rows_with_ids, len(rows_with_ids) // 10)


def _maybe_corrupt(
    rng: random.Random, value: float, probability: float = 0.06
) -> float | None:
    return rng.choice(INVALID_VALUES) if rng.random() < probability else value


def _sample_received_at(rng: random.Random, ts: datetime | None) -> datetime:
    return (ts or at()) + timedelta(seconds=rng.choice(ARRIVAL_DELAYS_SECONDS))


def _make_frequency_readings(rng: random.Random) -> list[tuple]:
    readings = []
    for area, nominal in ((1, 50.0), (2, 60.0)):
        ts, deviation = at(minutes=-70), 0.0
        for _ in range(500):
            ts += timedelta(
                seconds=rng.choice([10] * 20 + [0, 0.5, 13, 30, 60, 61, 400])
            )
            if rng.random() < 0.25:
                deviation = rng.choice(
                    [
                        0.0,
                        0.013,
                        -0.00002,
                        0.00025,
                        0.2,
                        -0.2,
                        0.25,
                        0.3,
                        -0.21,
                        -nominal,
                    ]
                )
            readings.append(
                (area, ts, _maybe_corrupt(rng, nominal + deviation), nominal)
            )
    readings += [
        (1, at(hours=4), 49.8, 50.0),
        (1, at(hours=5, seconds=-60), 50.1, 50.0),
        (1, at(hours=6, seconds=-61), 50.1, 50.0),
    ]
    readings += [(3, at(seconds=10 * i), 50.007, 50.0) for i in range(40)]
    readings += [(4, at(seconds=10 * i), None, 50.0) for i in range(5)]
    readings += [
        (5, datetime(*datetime_parts, tzinfo=UTC), 50.01, 50.0)
        for datetime_parts in [(2023, 2, 28, 23, 59, 59), (2023, 3, 1), (2024, 2, 29)]
    ]
    readings += [(6, at(), 49.0, 50.0)]
    return [(*row, _sample_received_at(rng, row[1])) for row in readings]


def _make_spot_prices(rng: random.Random) -> list[tuple]:
    def make_series(
        area: int, start: datetime, prices: list[float | None]
    ) -> list[tuple]:
        return [
            (area, start + timedelta(minutes=15 * i), price)
            for i, price in enumerate(prices)
        ]

    def make_cyclic_prices(n: int) -> list[float | None]:
        return [
            _maybe_corrupt(
                rng, round(20 + 30 * math.sin(i * math.pi / 6) + rng.gauss(0, 4)), 0.02
            )
            for i in range(n)
        ]

    return [
        *make_series(1, CUTOFF - timedelta(hours=40), make_cyclic_prices(320)),
        *make_series(1, CUTOFF, make_cyclic_prices(12)),
        *make_series(1, CUTOFF - timedelta(minutes=187), make_cyclic_prices(30)),
        *make_series(2, CUTOFF - timedelta(hours=6), [0.1] * 20 + [None] + [0.1] * 120),
        *make_series(3, CUTOFF + timedelta(hours=1), make_cyclic_prices(30)),
        *make_series(
            4, datetime(2020, 12, 31, 20, tzinfo=UTC), [1.0, 0.0, -1.0, 0.0] * 10
        ),
        *make_series(5, datetime(1969, 12, 31, 20, tzinfo=UTC), make_cyclic_prices(40)),
        *make_series(6, CUTOFF, [7.0]),
        *make_series(7, CUTOFF, [None, math.nan]),
    ]


def _make_forecasts(rng: random.Random) -> list[tuple]:
    rows = []
    for model in ("desk", "Desk", "flat"):
        for _ in range(200):
            predicted = 0.1 if model == "flat" else float(rng.randint(-5, 50))
            ts = CUTOFF + timedelta(minutes=15 * rng.randint(-3, 110))
            rows.append(
                (
                    model,
                    rng.choice([1, 1, 2, 3, 6, 9]),
                    ts,
                    _maybe_corrupt(rng, predicted),
                )
            )
    return rows


def _make_reports(rng: random.Random) -> list[tuple]:
    area_hours = [(1, hour) for hour in range(170) if rng.random() > 0.05] + [
        (1, rng.randrange(170)) for _ in range(20)
    ]
    area_hours += [(1, 30.5), *[(2, hour) for hour in range(40)], (3, 0), (4, 0.25)]
    return [
        (
            area,
            at(hours=hour),
            *[_maybe_corrupt(rng, rng.uniform(0, 99), 0.01) for _ in range(3)],
        )
        for area, hour in area_hours
    ]


def _make_vehicles() -> list[tuple]:
    return [
        (1, 1, 60.0, 400.0, 0.5, True, True, None),
        (2, 1, 40.0, 400.0, 0.5, None, True, 1.0),
        (3, 2, 0.5, 0.0, 1.0, False, None, 85.0),
        (4, None, 75.0, 800.0, math.inf, False, False, 0.0),
        (5, 9, 75.0, math.nan, 2.0, None, None, math.nan),
        (6, 2, math.nan, 400.0, 1.0, True, False, 0.9),
        (7, 2, -1.0, -400.0, 1.0, False, True, 0.9),
        (8, 3, None, 400.0, None, False, False, 0.9),
        (20, 3, 50.0, 400.0, 1.0, False, False, 0.9),
    ]


def _make_events(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(700):
        minutes = rng.choice([rng.randint(-90, 400), 30 * rng.randint(-3, 110), 0])
        ts = None if rng.random() < 0.02 else at(minutes=minutes)
        power = _maybe_corrupt(
            rng, rng.choice([10.0, 10.0, 7.4, -15.0, -3.0, 0.0, 11_000.0])
        )
        duration = _maybe_corrupt(rng, rng.choice([1.0, 0.25, 0.37, 0.0, -1.0]))
        rows.append(
            (
                rng.choice([1, 1, 1, 1, 2, 2, *range(3, 10)]),
                ts,
                power,
                duration,
                _sample_received_at(rng, ts),
            )
        )
    return rows


def _make_snapshots(rng: random.Random) -> list[tuple]:
    timestamps = [at(minutes=20 * rng.randint(-4, 30)) for _ in range(300)]
    return [
        (
            rng.randint(1, 9),
            rng.randint(1, 4),
            ts,
            _maybe_corrupt(rng, float(rng.randint(0, 3))),
            _sample_received_at(rng, ts),
        )
        for ts in timestamps
    ]


def _make_sparse_snapshots() -> list[tuple]:
    """Build snapshots hours apart for vehicles with very large IDs, covering every snapshot and delay pair."""
    timestamps = [
        at(hours=-12),
        at(hours=-9),
        at(hours=-9),
        at(hours=-6, microseconds=1),
        at(hours=-4),
        at(),
        at(hours=9),
    ]
    snapshots = [
        (
            2**62 + shift,
            2**62 + n,
            ts,
            (1.0, *INVALID_VALUES)[n % 5],
            ts + timedelta(seconds=ARRIVAL_DELAYS_SECONDS[n - shift]),
        )
        for shift in range(len(ARRIVAL_DELAYS_SECONDS))
        for n, ts in enumerate(timestamps)
    ]
    return [(1000 + index, *snapshot) for index, snapshot in enumerate(snapshots)]


def _make_stations(rng: random.Random) -> list[tuple]:
    positions = [(40.0, -100.0)] * 25 + [
        (0.0, 1.0),
        (0.0, -1.0),
        (0.0, 0.0),
        (10.0, 180.0),
        (10.1, -179.9),
        (10.0, 179.8),
    ]
    positions += [
        (90.0, 0.0),
        (89.9, 120.0),
        (-90.0, 45.0),
        (91.0, 0.0),
        (10.0, 181.0),
        (None, 1.0),
        (math.nan, 1.0),
    ]
    positions += [
        (40 + rng.gauss(0, 0.1), -100 + rng.gauss(0, 0.1)) for _ in range(150)
    ]
    positions += [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(100)]
    rng.shuffle(positions)
    texts = [None, "", " Dépôt ", "Two\nlines"]
    country_codes = ["US"] * 6 + [" us ", "CA", "US\t", None]
    rows = [
        (
            i,
            rng.choice(country_codes),
            (rng.choice(texts), rng.choice(texts), *position),
        )
        for i, position in enumerate(positions)
    ]
    return [*rows, (-1, "US", None)]


def _make_places() -> list[tuple]:
    places = [
        ("Midtown", None, 0.0),
        (" MIDTOWN", 40.0, -100.0),
        ("midtown", 40.1, -100.1),
        ("Zero", 0.0, 0.0),
    ]
    places += [
        ("Dateline", 10.0, -180.0),
        ("Pole", 89.95, -60.0),
        ("Éloigné", -50.0, 80.0),
        ("Nowhere", 95.0, 0.0),
    ]
    places += [("", 40.2, -100.0), (None, 39.9, -99.9), ("Suburb", 40.05, -100.3)]
    return [(i, *place) for i, place in enumerate(places)]


def _make_requests(rng: random.Random) -> list[tuple]:
    queries = [
        "Midtown",
        "midtown  ",
        "Midtown\t",
        "zero",
        "DATELINE",
        "pole",
        "éLOIGNÉ",
        "Éloigné",
        "Nowhere",
        "Suburb",
        "",
        "  ",
        None,
    ]
    return [(at(hours=rng.randint(0, 70)), query) for query in queries * 4]


def _make_landing_files() -> list[tuple]:
    periodic_lines = [
        f"01/02/2024 00:{i // 6:02d}:{i % 6}0;50,0{(2, 1, 0, 1)[i % 4]}"
        for i in range(60)
    ]
    dirty_lines = [
        "29/02/2024 23:59:50;49,987;",
        "",
        " 01/02/2024 00:00:10 ; 50,012 ;défaut;more",
        "01/02/2024 00:00:10;50,500;",
        "01/02/2024 00:00:20;INVA;",
        "01/02/2024 00:00:20;50,001;",
        "01/02/2024 00:00:33;50;",
        "01/02/2024 00:00:40",
        "01/02/2024 00:00:50;50.1;",
        "01/02/2024 00:01:00;5e1;",
        "01/02/2024 00:01:10;+50;",
        "01/02/2024 00:01:20;50,;",
        "01/03/2024 00:00:00;-0,5;",
        "10/03/2024 02:30:00;50,1;",
        "30/02/2024 00:00:00;50,0;",
        "01/02/2024 24:00:00;50,0;",
        "01/02/2024 00:00:60;50,0;",
        "1/2/2024 00:00:00;50,0;",
        "01/02/2024 00",
        " ",
    ]
    raw_files = [
        ("2024_02.txt", 1, 50.0, make_raw_frequency_file(*periodic_lines)),
        (
            "2024_02.txt",
            2,
            None,
            make_raw_frequency_file(*periodic_lines, end="\r\n") + b"\r\n",
        ),
        ("2024_03.txt", 2, 60.0, make_raw_frequency_file(*periodic_lines)),
        ("2023_02.txt", 2, 60.0, make_raw_frequency_file()),
        ("../notes.txt", 3, 50.0, make_raw_frequency_file(*periodic_lines[:1])),
        (
            "2024_13.txt",
            3,
            50.0,
            make_raw_frequency_file(
                *[line[:20] + "50,007" for line in periodic_lines[:7]],
                "01/02/2024 09:00:00;",
            ),
        ),
        ("2024_01.txt", 3, 50.0, make_raw_frequency_file("01/01/2024 00:00:00;INVA")),
        ("2024_01.txt", None, 50.0, make_raw_frequency_file(*periodic_lines)),
        ("2024_01.txt", 4, 50.0, b""),
        ("2024_02.txt", 1, 50.0, make_raw_frequency_file(*dirty_lines)),
        ("2024_03.txt", 2, 60.0, None),
    ]
    exports = [
        ",Time,Frequency\r\n"
        + "".join(f"{i},x,{50 + (1, 0, -1, 0)[i % 4]}\r\n" for i in range(40)),
        ",Time,Frequency\n0,,1\n\n,Time,Frequency\n1,,2\n2,,\n3,, 3 ,x\n4,,4.0",
        "0,header,50.5\n1,,50.1\n2,,50.1\n3,,50.1\n",
        ",Time,Frequency\n0,,49.9",
        "",
    ]
    price_files = [
        (
            1,
            "time;€\n2022-08-31T02:00:00+02:00;0,00\n2022-08-31T02:15:00+02:00;-1,25\n2022-08-31T00:15:00+00:00;n/a\n",
        ),
        (
            2,
            "time;€\r\n2022-08-31T02:00:00+02:00; 0,1 \r\n\r\n#####;1\r\n"
            "2022-08-30T23:00:00+00:00;\r\n2022-08-31T00:30:00Z;1",
        ),
        (
            8,
            "x\n2022-10-30T02:00:00+02:00;100,20\n2022-10-30T02:00:00+01:00;99,92\n2022-02-30T02:00:00+01:00;1\n",
        ),
        (8, "x\n2022-10-29T20:30:00-03:30;5\n"),
        (None, "x\n2022-10-30T02:00:00+02:00;1\n"),
    ]
    address = {
        "Title": 'Café "Volt"\n',
        "AddressLine1": " 1 Main ",
        "Latitude": 1.5,
        "Longitude": -2,
    }
    station_entries = [
        {"ID": 7, "CountryCode": "us", "AddressInfo": address, "Extra": [1, {"ID": 9}]},
        {
            "ID": 2**63 - 1,
            "CountryCode": 1,
            "AddressInfo": {
                "Title": 5,
                "AddressLine1": {},
                "Latitude": "1.5",
                "Longitude": 1e-7,
            },
        },
        {"AddressInfo": [{"Title": "x"}], "ID": 900, "CountryCode": "CA"},
        {"AddressInfo": "none", "ID": 901, "CountryCode": True},
        {"ID": 2**63, "AddressInfo": address | {"Latitude": 91}},
        {"ID": 8.0, "id": 8, "addressinfo": address},
        {"ID": "8", "AddressInfo": {"Latitude": 0, "Longitude": 0, "title": "x"}},
        json.dumps({"ID": 11}),
        *[None, 3, [{"ID": 12}], {}],
        {"ID": 7, "AddressInfo": None},
    ]
    malformed_responses = [
        b'[{"ID": 1}',
        b'[{"ID": 1}] x',
        b"[1][2]",
        b"[1],[2]",
        b"[1]]",
        b"[{'ID': 1}]",
        b'["\xff"]',
    ]
    responses = [
        json.dumps(station_entries).encode(),
        json.dumps(station_entries[2:4], indent=2).encode(),
        b" [\n] ",
        b'{"ID": 1}',
        b"null",
        b"",
        None,
    ]
    files = [
        ("frequency_raw", name, area, nominal, None, None, content)
        for name, area, nominal, content in raw_files
    ]
    files += [
        ("frequency_csv", "2024_01.csv", 5, 50.0, None, None, text.encode())
        for text in exports
    ]
    files += [("frequency_csv", "2024_02.csv", None, None, None, None, None)]
    files += [
        ("price_csv", "spot.csv", area, None, None, None, text.encode())
        for area, text in price_files
    ]
    files += [
        ("station_json", "dump.json", None, None, None, 200, content)
        for content in responses + malformed_responses
    ]
    files += [
        ("station_json", "dump.json", None, None, None, status, responses[0])
        for status in (503, None)
    ]
    return [(file_id, *file) for file_id, file in enumerate(files)]
