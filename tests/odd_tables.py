"""Edge-case test tables that are far dirtier and more skewed than real source data.

All names, addresses, phone numbers and malformed lines are synthetic.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from placeloom.settings import BRANDS, PROVINCE_RANGES
from placeloom.sources.tables import SCHEMAS
from tests.builders import arrow_table, at, place, update

_POSTAL_CODES = [
    *(
        "2000",
        "2000",
        "2000",
        "1299",
        "1300",
        "9999",
        " 4000 ",
        "+4000",
        "04000",
        "B-4000",
    ),
    *("4000.0", "1e3", "-2000", "999", "9" * 24, "٢٠٠٠", "", None),
]
_STREETS = [
    "Mill Lane",
    "MILL  LANE ",
    "Mil Lane",
    "Mill Lame",
    "Rue Été",
    "a.c(",
    " ",
    "",
    None,
]
_SERVICES = [
    "pickup",
    "Pickup",
    " pickup",
    "delivery",
    "e.bike",
    "DÉPÔT",
    "a`b",
    "",
    None,
]
_PARTNERS = ["Post", "post", "", None, *(f"Local {n}" for n in range(150))]
_DATE_STRINGS = [
    *(
        "2024-08-01",
        "2024-08-04",
        "2024-08-05",
        "2024-08-06",
        "2024-09-30",
        "2024-02-30",
    ),
    *("2024-8-5", "05/08/2024", "2024-08-05 ", None),
]
_TEXTS = [
    "Shop",
    "Shop (mill lane)",
    "At RUE ÉTÉ,\ncall +00 123",
    "abc( a.c(",
    "",
    None,
]


class _RandomDataGenerator(random.Random):
    def some(self, values: list, max_size: int = 3) -> list | None:
        return (
            None
            if self.random() < 0.1
            else self.choices(values, k=self.randint(0, max_size))
        )

    def some_keys(self, values_by_key: dict[str, list]) -> dict:
        keys = self.sample(list(values_by_key), self.randint(0, len(values_by_key)))
        return {key: self.choice(values_by_key[key]) for key in keys}

    def brand(self) -> str:
        return self.choice(["clp", *BRANDS])


def _generate_listing(rng: _RandomDataGenerator) -> dict:
    near = (51.2 + rng.uniform(0, 0.002), 4.4 + rng.uniform(0, 0.004))
    far = (rng.uniform(49, 52), rng.uniform(2, 7))
    edge_case = rng.choice(
        [(4.4, 51.2), (0.0, 0.0), (None, 4.4), (49.0, 7.0), (512.0, 44.0)]
    )
    lat, lon = rng.choice([(51.2, 4.4), (51.2, 4.4), near, near, far, edge_case])
    closures = [
        {"from_date": rng.choice(_DATE_STRINGS), "till_date": day}
        for day in _DATE_STRINGS
    ]
    address = {
        "city": rng.choice(["Aton", "ATON ", "Beton", "", None]),
        "postal": rng.choice(_POSTAL_CODES),
        "street_name": rng.choice(_STREETS),
        "house_number": rng.choice(["1", "1", " 1", "1A", "0", "", None]),
        "phone_number": rng.choice(["+00 123", "123", None]),
    }
    hot_address = {"postal": "2000", "street_name": "Mill Lane", "house_number": "1"}
    return {
        "brand": rng.brand(),
        "place_name": rng.choice(_TEXTS),
        "place_type": rng.choice(["shop", "station", None]),
        "floor_m2": rng.choice([80, 900, 0, -1, None]),
        "remarks": rng.choice(_TEXTS),
        "handover_services": rng.some(_SERVICES, 4),
        "selling_partners": rng.some(_PARTNERS + ["Post"] * 40),
        "temporary_closures": rng.some([None, *closures], 5),
        **rng.choice([address, address, address, hot_address, hot_address, {}]),
        **({"lat": lat, "lon": lon} if rng.random() < 0.95 else {}),
    }


def generate_edge_case_places(count: int = 300) -> list[dict]:
    rng = _RandomDataGenerator(1)
    return [
        place(place_id, **_generate_listing(rng)) for place_id in range(-5, count - 5)
    ]


def generate_edge_case_updates(count: int = 300) -> list[dict]:
    rng = _RandomDataGenerator(2)
    rows = [
        update(
            update_id,
            rng.choice([7, rng.randrange(30), rng.randrange(280, 320)]),
            at(rng.randint(1, 12), rng.randint(1, 5)),
            is_removed=rng.random() < 0.2,
            received_at=at(rng.randint(1, 12), hour=1)
            + timedelta(microseconds=update_id % 2),
            **_generate_listing(rng),
        )
        for update_id in range(count)
    ]
    rows += [update(count, None, at(1)), update(count + 1, 7, None)]
    return rows + rng.choices(rows, k=40) + rows[:1] * 40


def _generate_raw_record(rng: _RandomDataGenerator) -> dict:
    postals = [*_POSTAL_CODES, 2000, 2000.0]
    degrees = [50.5, 4, " 4.25 ", "5e1", "50,8", "NaN", None]
    street_keys = ("streetName", "road")
    house_keys = ("houseNumber", "unit.number", "nr")
    address = rng.some_keys(
        dict.fromkeys(("postal", "ZIP", "zip", "cp"), postals)
        | dict.fromkeys(street_keys, _STREETS)
        | dict.fromkeys(house_keys, ["1", 0, "", None])
    )
    coordinates = rng.some_keys(
        dict.fromkeys(("lat", "Lat", "platform", "lng", "x"), degrees)
    )
    closures = [{"from": "a", "till": "b"}, {"from": 1}, {}, "2024-01-01", 7, None]
    return rng.some_keys(
        {
            "placeId": [1, "1", 2, None],
            "name": _TEXTS,
            "address": [address, address, address, json.dumps(address), [], None],
            "geoCoordinates": [coordinates, coordinates, coordinates, "50,4", None],
            "handoverServices": [rng.some([*_SERVICES, 7, ["x"]], 4), "pickup"],
            "sellingPartners": [rng.some(["Post", "", 7, True, None])] * 30 + ["Post"],
            "temporaryClosures": [rng.some(closures), rng.choice(closures)],
            "isActive": [True, "Y", None],
            "operator": [{"code": 4}, {"code": "A", "a.b": None}, "nobody", {}],
        }
    )


def _generate_file_names() -> list[str]:
    invalid_names = ["CLP-1.json", "clp_1.json", "clp-1.json.tmp", "acme-clp-1.json"]
    return [
        *(f"{brand}-{n}.json" for brand in BRANDS for n in ("", "a", "É")),
        *invalid_names,
    ]


def generate_edge_case_lines(count: int = 400) -> list[tuple]:
    rng = _RandomDataGenerator(3)
    lines = []
    for _ in range(count):
        record = json.dumps(_generate_raw_record(rng), ensure_ascii=rng.random() < 0.5)
        malformed = rng.choice(
            ["", " \t", "null", "[{}]", "<html>", record[:-1], f"{record} x"]
        )
        name = rng.choice(_generate_file_names() + ["clp-a.json"] * 9)
        delivered_at = at(1 + sum(name.encode()) % 12, rng.randint(1, 3))
        lines.append((name, delivered_at, record if rng.random() < 0.85 else malformed))
    resent = [text for name, _, text in lines if name == "dats-a.json"]
    lines += [("dats-copy.json", at(12, 9), text) for text in reversed(resent)]
    lines += [("dats-longer.json", at(12, 9), text) for text in resent + resent[:1]]
    lines += [
        ("okay-null.json", at(3), '{"sellingPartners": null}'),
        ("okay-cut.json", at(3), "{"),
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_documents() -> list[tuple]:
    rng = _RandomDataGenerator(4)
    documents = []
    for name in _generate_file_names():
        pretty = json.dumps(
            [_generate_raw_record(rng), 7, _generate_raw_record(rng), [{}]], indent=2
        )
        texts = [
            pretty,
            pretty.replace("\n", "\r\n"),
            pretty[:-2],
            json.dumps(_generate_raw_record(rng)),
            "",
            "[]",
        ]
        documents.append((name, at(1), rng.choice(texts)))
    return documents


def _generate_brand_requests() -> list[tuple]:
    rng = _RandomDataGenerator(5)
    items = [
        "clp",
        " CLP",
        "'dats'",
        "\N{NO-BREAK SPACE}okay\t",
        "' spar'",
        "acme",
        "''",
        "",
    ]
    selections = (rng.some(items) for _ in range(80))
    return [
        (
            n,
            at(1),
            None if n % 2 or not brands else ",".join(brands),
            rng.some([*items, "a,b", None]),
        )
        for n, brands in enumerate(selections)
    ]


def write_edge_case_tables(output_dir: Path) -> str:
    rng = _RandomDataGenerator(6)
    erased_ids = (rng.choice([7, rng.randrange(320), None]) for _ in range(90))
    tables = {
        "places": generate_edge_case_places(),
        "place_updates": generate_edge_case_updates(),
        "place_lines": generate_edge_case_lines(),
        "place_files": _generate_documents(),
        "brand_requests": _generate_brand_requests(),
        "erasure_requests": [
            (n, place_id, at(12 - n % 4)) for n, place_id in enumerate(erased_ids)
        ],
        "province_ranges": PROVINCE_RANGES,
    }
    for name, rows in tables.items():
        pq.write_table(arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet")
    return str(output_dir)
