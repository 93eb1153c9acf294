"""A small, skewed synthetic dataset: one user, one business and one file each have a third of the rows.

The records are deliberately dirty: nulls, duplicates, wrong types and truncated lines. Most ratings
correlate with the user's and the business's typical stars, so a model has signal to learn from.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from starcast.sources import schemas
from tests.builders import business, make_raw_line, pair, tip, user, write_parquet

USER_IDS = [f"u{number}" for number in range(40)]
BUSINESS_IDS = [f"b{number}" for number in range(30)] + ["B0", "é", "😀"]

ATTRIBUTE_VALUES = [
    True,
    False,
    None,
    2,
    -1.5,
    "YES",
    " yes",
    "02",
    "2.5",
    "",
    "{'a': 1}",
    [1],
    {},
]
EDGE_CASE_STARS = ["2", " 4.0 ", "4.5", "0", "6.0", "four", "NaN", "4,0", None]
TEXTS = ["", "fine", "Not good.\nAt all", "é😀!", "é", 'a "quote", too', None]


def write_edge_case_dataset(output_dir: Path, seed: int = 7) -> None:
    generator = _DatasetGenerator(random.Random(seed))
    tables = {
        schemas.USERS: [generator.user() for _ in range(90)],
        schemas.BUSINESSES: [generator.business() for _ in range(75)],
        schemas.CHECKINS: [generator.checkin() for _ in range(45)],
        schemas.PHOTOS: [generator.photo() for _ in range(40)],
        schemas.TIPS: [generator.tip() for _ in range(100)] * 2,
        schemas.REVIEWS: generator.reviews(200),
        schemas.TRAIN_PAIRS: [generator.pair() for _ in range(900)],
        schemas.TEST_PAIRS: [generator.pair() for _ in range(200)],
        schemas.JSON_LINES: [generator.json_line() for _ in range(120)],
        schemas.CSV_LINES: generator.csv_lines(),
    }
    for table, rows in tables.items():
        numbered_rows = [
            {"line_no": 2**33 + 3 * index, **row} for index, row in enumerate(rows)
        ]
        generator.random.shuffle(numbered_rows)
        write_parquet(
            output_dir / f"{table.name}.parquet",
            map(_serialize_json_fields, numbered_rows),
            table,
        )


def _serialize_json_fields(record: dict) -> dict:
    json_fields = [
        name
        for name in ("elite", "friends", "attributes")
        if record.get(name) is not None
    ]
    return {**record, **{name: json.dumps(record[name]) for name in json_fields}}


def _get_typical_stars(entity_id: str | None) -> float:
    return random.Random(entity_id or "").choice([1.5, 2.675, 3.125, 4.5])


class _DatasetGenerator:
    def __init__(self, rng: random.Random):
        self.random = rng
        self.pick = rng.choice

    def user_id(self) -> str:
        return self.pick(["u0", self.pick(USER_IDS), self.pick(USER_IDS)])

    def business_id(self) -> str:
        return self.pick(["b0", self.pick(BUSINESS_IDS), self.pick(BUSINESS_IDS)])

    def mostly(self, value, *alternatives):
        return value if self.random.random() < 0.85 else self.pick(alternatives)

    def time(self) -> datetime | None:
        return self.mostly(
            datetime(2020, 1, 31) + timedelta(days=self.random.randrange(40)), None
        )

    def user(self) -> dict:
        friends = ["u0", *self.random.choices([*USER_IDS, "stranger", None, 7], k=4)]
        user_id = self.user_id()
        return user(
            user_id,
            average_stars=self.mostly(_get_typical_stars(user_id), None, float("nan")),
            review_count=self.pick([0, 3, 9, 10, 100]),
            fans=self.mostly(self.random.randrange(5), None),
            useful=self.random.randrange(9),
            elite=self.pick([[], [2020, None], "2020, 2021", None]),
            member_since=self.pick(
                ["2015-9-8", "2025-01-01", "2015-02-30", " 2015-01-01", None]
            ),
            friends=self.mostly(friends, "u1, u2", '["u1"]', None),
        )

    def business(self) -> dict:
        attribute_names = self.random.sample(
            ["WiFi", "wifi", "Open 24.7", "Étage", "Kids"], 3
        )
        attributes = {
            name: self.pick(ATTRIBUTE_VALUES)
            for name in [*attribute_names, self.pick(USER_IDS)]
        }
        longitude = self.pick([179.999, -179.999, 179.99, 179.995])
        categories = ",".join(self.random.choices("AB Cd", k=3))
        business_id = self.business_id()
        return business(
            business_id,
            review_count=self.mostly(self.pick([0, 5, 40]), None),
            stars=self.mostly(
                round(2 * _get_typical_stars(business_id)) / 2, 0.5, None, float("inf")
            ),
            is_open=self.pick([0, 1, 1]),
            attributes=self.mostly(
                self.pick([attributes, repr(attributes)]),
                None,
                "None",
                "{'a': 1 + 1}",
                [1],
            ),
            city=self.mostly(self.pick(["Oldtown", " oldtown ", "Newtown"]), None, ""),
            latitude=self.mostly(
                self.pick([10.0, 10.004, 10.01]), None, 91.0, float("nan")
            ),
            longitude=longitude,
            categories=self.mostly(categories, None, "A,B,C,d,e,f,g"),
        )

    def checkin(self) -> dict:
        slot_names = self.random.sample(
            ["Mon-9", "Sat-7", "Sat-07", "Sun-23", "Fri-24", "mon-9"], 3
        )
        time_slots = {name: self.random.randrange(3) for name in slot_names}
        return {
            "business_id": self.mostly(self.business_id(), "only-visited"),
            "time_slots": self.mostly(time_slots, None, {}, {"Mon-1": None}),
        }

    def photo(self) -> dict:
        return {
            "business_id": self.business_id(),
            "photo_id": self.pick(["p", "q", None]),
        }

    def tip(self) -> dict:
        return tip(
            self.mostly(self.business_id(), "only-tipped"),
            self.mostly(self.user_id(), None),
            likes=self.mostly(self.random.randrange(4), None),
            text=self.pick(TEXTS),
            posted_at=self.time(),
        )

    def pair(self) -> dict:
        user_id = self.mostly(self.user_id(), None, " u1", "U1", "stranger")
        business_id = self.mostly(
            self.business_id(), None, "only-visited", "only-tipped", " b0"
        )
        rating = min(
            max(
                round(
                    _get_typical_stars(user_id) + _get_typical_stars(business_id) - 3
                ),
                1,
            ),
            5,
        )
        return pair(user_id, business_id, self.mostly(float(rating), *EDGE_CASE_STARS))

    def reviews(self, count: int) -> list[dict]:
        unique_reviews = [
            {
                "review_id": f"r{index}",
                "user_id": self.user_id(),
                "business_id": self.business_id(),
                "stars": self.mostly(
                    float(self.random.randint(1, 5)), None, float("nan")
                ),
                "text": self.pick(TEXTS),
                "useful": self.pick([0, 2, None]),
                "posted_at": self.time(),
            }
            for index in range(count)
        ]
        return unique_reviews + unique_reviews[:20] + unique_reviews[:1] * (count // 2)

    def json_line(self) -> dict:
        record_type = self.pick(["user", "business", "checkin", "photo", "tip"])
        record = getattr(self, record_type)()
        record.pop("posted_at", None)
        line = json.dumps(record).replace("NaN", "null").replace("Infinity", "1e999")
        malformed_lines = [
            line[:-3],
            "",
            " \t",
            "[]",
            "{}",
            line.replace('"', "'"),
            f"{line} {line}",
        ]
        return make_raw_line(
            self.mostly(f"{record_type}.json", "Tip.json"),
            self.mostly(line, *malformed_lines),
        )

    def csv_lines(self) -> list[dict]:
        headers = {
            "hot.csv": "user_id,business_id,stars",
            "turned.csv": 'stars,"business_id",user_id,user_id',
            "plain.csv": "user_id,business_id",
            "padded.csv": "user_id, business_id",
            "headless.csv": "",
        }
        rows = ["u1,b1,4.0", '"u,1","b1"," 5 "', 'u1, b1,"4,0"']
        rows += ["u1", ",,", "", "  ", "3,b2,u2,x,y"]
        data_lines = [
            make_raw_line(self.pick(["hot.csv", *headers]), self.pick(rows))
            for _ in range(90)
        ]
        return [make_raw_line(*header) for header in headers.items()] + data_lines
