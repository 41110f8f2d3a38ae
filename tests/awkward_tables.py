"""Small input tables in which nearly every row is an edge case.

All data is synthetic, including the corrupted messages and lines. IDs and timestamps are drawn
from small pools so that duplicates, ties and conflicts are common, and one ID is a hot key.
"""

import json
import math
import random
from collections.abc import Callable
from functools import partial
from itertools import product

from shoplake.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from shoplake.ingest.exports import EXPORT_COLUMNS
from shoplake.schemas import CDC_FIELDS, CUSTOMER_FIELDS, FEATURES, ORDER_FIELDS
from tests.support import NEW_YEAR_MS, message, ms_to_datetime

HOT_ID = 7
IDS = [HOT_ID] * 12 + list(range(1, 22)) + [-3, 2**53, 2**53 + 1]
TEXTS = [
    *["North", "North", "north", "North ", ""],
    *["S\N{LATIN SMALL LETTER U WITH DIAERESIS}d", "Su\N{COMBINING DIAERESIS}d"],
    *["\N{FULLWIDTH LATIN CAPITAL LETTER A}", "\N{GRINNING FACE}", 'it\'s, "so"', None],
]
GENDERS = ["Male", "Female", "Male", "Female", "male", "Male ", "", None]
OPS = ["c", "c", "c", "u", "u", "u", "d", "r", "D", "", None]
CHURNS = [0, 0, 0, 1, 1, 2, None]
RAW_VALUE_STRINGS = [
    *[
        "0",
        "1",
        "1",
        "2",
        "35",
        "121",
        "-4",
        " 12 ",
        "\t5",
        "+12",
        "0012",
        "12.7",
        "12.",
        ".5",
    ],
    *[
        "-0.0",
        "1e2",
        "1E400",
        "1,250.00",
        "n/a",
        "NaN",
        "Infinity",
        "1d",
        "0x1f",
        "４２",
        "",
        " ",
    ],
    *["2147483648", "-2147483648", "9223372036854775808", None],
]
JSON_NUMBERS = ["0", "1", "3", "-2", "12.30", "12.3", "1e2", "12345678.90", "true"]
EXTRA_VALUES = [
    '{"age": 1.50, "list": [[], {}]}',
    '"a \\"}\\": 1.5,"',
    "[1.0]",
    "false",
]
DOUBLES = [
    0.0,
    -0.0,
    12.5,
    12.5,
    40.25,
    900.0,
    55000.0,
    -3.0,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
INTEGERS = [0, 1, 5, 5, 33, 64, 120, 121, -1, None]
OFFSETS_MS = [
    0,
    1,
    30 * MINUTE_MS,
    30 * MINUTE_MS + 1,
    HOUR_MS + 1,
    DAY_MS - 1,
    DAY_MS,
    DAY_MS + 1,
]
TIMES = [
    NEW_YEAR_MS + day * DAY_MS + offset for day in (0, 6, 20) for offset in OFFSETS_MS
]
LOG_POSITIONS = [n << 21 for n in range(90)]
UPLOAD_DATASETS = ["products", "returns", "Returns", "", "../a b=c", "set-aside"]
UPLOAD_HEADERS = [
    *[
        "id,name,price",
        '\N{BYTE ORDER MARK}" PRICE ", Id',
        'É,é,_line,a.b,"`x`,\ty"',
        "é_,id",
    ],
    *["id,ID ", "id,,name", 'id,"name', "", None],
]
UPLOAD_LINES = [
    *[
        "1",
        "1,a",
        '" 2 ","a ""b"", c"',
        '"",,x',
        "1,2,3,4,5",
        "1,2,",
        "\N{BYTE ORDER MARK}1",
    ],
    *['"open', '"a" ,b', '27" screen', "", " \t", "\f", "id,name,price"],
]
BRONZE_FOLDERS = [
    *["customers/2026/01/01/00", "customers/2026/01/01/01", "customers/2026/01/08/23"]
    * 2,
    *["customers/2026/02/30/00", "customers/2026/01/01/25", "other/2026/01/01/00"],
    *["a", "a-b", "a/b"],
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate the rows of each input table, keyed by table name."""
    generator = _TableGenerator(random.Random(seed))
    tables = {
        "csv_lines": generator.csv_lines(),
        "source_customers": generator.source_customers(),
        "customer_topic": generator.topic(generator.customer_json, 300),
        "bronze_lines": generator.bronze_lines(),
        "customer_profiles": generator.profiles(),
        "scoring_requests": generator.requests(),
    }
    for name, fields in CDC_FIELDS.items():
        tables[name] = generator.topic(partial(generator.change_json, fields), 500)
    return tables | {"csv_uploads": generator.csv_uploads()}


class _TableGenerator:
    def __init__(self, rng: random.Random):
        self.rng = rng
        self.pick = rng.choice

    def sometimes(self, probability: float = 0.05) -> bool:
        return self.rng.random() < probability

    def text(self, field: str) -> str | None:
        if field.endswith("id"):
            return (
                self.pick(RAW_VALUE_STRINGS)
                if self.sometimes(0.1)
                else str(self.pick(IDS))
            )
        if field == "email":
            email = f"user{self.rng.randrange(4000)}@shop.test"
            return self.pick(
                [email, email, email.upper(), f" {email} ", f"É{email}", "none", None]
            )
        return self.pick(
            {"country": TEXTS, "name": TEXTS, "gender": GENDERS}.get(
                field, RAW_VALUE_STRINGS
            )
        )

    def json_value(self, field: str) -> str:
        if self.sometimes(0.15):
            return self.pick(JSON_NUMBERS)
        return json.dumps(self.text(field), ensure_ascii=self.sometimes(0.5))

    def json_object(self, members: dict[str, str]) -> str:
        serialized_members = [
            f'"{name}":{self.pick(["", " "])}{value}'
            for name, value in members.items()
            if not self.sometimes(0.02)
        ]
        return "{" + ", ".join(serialized_members) + "}"

    def row_json(self, fields: tuple[str, ...]) -> str:
        if self.sometimes():
            return self.pick(["null", '"text"', "[1, {}]", "5", "{}"])
        members = {field: self.json_value(field) for field in fields}
        if self.sometimes(0.2):
            members["Extra"] = self.pick(EXTRA_VALUES)
        return self.json_object(members)

    def customer_json(self) -> str:
        return self.row_json(CUSTOMER_FIELDS)

    def json_integer(self, pool: list[int]) -> str:
        if self.sometimes(0.1):
            return self.pick(["null", '"5"', "5.0", "-1", "99999999999999999999", "{}"])
        return str(self.pick(pool))

    def change_json(self, fields: tuple[str, ...]) -> str:
        after = self.row_json(fields)
        source = {
            "lsn": self.json_integer(LOG_POSITIONS),
            "ts_ms": self.json_integer(TIMES),
        }
        payload = {
            "before": after if self.sometimes(0.3) else self.row_json(fields),
            "after": after,
            "source": self.json_object(source),
            "op": json.dumps(self.pick(OPS)),
        }
        if self.sometimes(0.02):
            return self.json_object(payload)
        return self.json_object({"payload": self.json_object(payload)})

    def damaged(self, text: str) -> str:
        if not self.sometimes(0.12):
            return text
        split_index = self.rng.randrange(len(text))
        truncated = [text[:split_index], text[:-1], text[split_index:]]
        with_extra_text = [
            f"{text} x",
            text * 2,
            f"{text},{text}",
            f"[{text}]",
            f" {text}\t",
        ]
        invalid_syntax = [
            text.replace('"', "'"),
            text.replace("null", "NaN"),
            f"{text[:-1]},}}",
        ]
        return self.pick(
            [*truncated, *with_extra_text, *invalid_syntax, "", " \t", "null", "ping"]
        )

    def topic(self, make_value: Callable[[], str], count: int) -> list[dict]:
        messages, offset, value = [], 65_000, b"{}"
        for _ in range(count):
            offset += self.pick([1, 1, 1, 2, 9_000])
            if not self.sometimes(0.15):
                text = self.damaged(make_value())
                value = text.replace(', "', self.pick([', "', ',\r\n"'])).encode()
            payload = self.pick(
                [value] * 30 + [None, b"\x00\xff", value.replace(b"e", b"\xe9")]
            )
            sent_ms = self.pick(TIMES) + self.pick([0, 0.25, 0.75])
            key = self.pick([None, str(self.pick(IDS))])
            messages.append(
                message(offset, payload, sent_ms, self.pick([0, 0, 0, 1, 5]), key)
            )
        self.rng.shuffle(messages)
        return messages

    def bronze_record(self) -> dict[str, str]:
        record = {"topic": '"customers"', "data": self.customer_json()}
        if not self.sometimes(0.2):
            record |= {
                "ts_ms": self.json_integer(TIMES),
                "op": json.dumps(self.pick(OPS)),
            }
        if self.sometimes(0.4):
            record["kafka_ts"] = self.json_integer(TIMES)
        return record

    def bronze_lines(self) -> list[tuple]:
        paths = [f"{folder}/part-{n}.jsonl" for n, folder in enumerate(BRONZE_FOLDERS)]
        text = ""
        lines = [("customers/2026/01/01/05/blank.jsonl", 1, text)]
        for path in [*paths, "loose.jsonl"]:
            for line_no in range(1, 36):
                record = self.bronze_record()
                if not self.sometimes():
                    text = self.damaged(self.json_object(record))
                lines.append((path, line_no, text))
        return lines

    def csv_line(self, fields: tuple[str, ...]) -> str:
        cells = []
        for text in (self.text(field) or "" for field in fields):
            should_quote = self.sometimes(0.1) or "," in text or '"' in text
            cells.append('"' + text.replace('"', '""') + '"' if should_quote else text)
        line = ",".join(cells)
        wrong_column_count = ["", "  ", f"{line},", f"{line},x", ",".join(cells[:2])]
        malformed_lines = [*wrong_column_count, f'"{line}', f'"a"b,{cells[0]}', "#1"]
        return self.pick(malformed_lines) if self.sometimes(0.2) else line

    def csv_lines(self) -> list[tuple]:
        files = {
            (name, part): [
                ",".join(fields),
                *(self.csv_line(fields) for _ in range(50)),
            ]
            for name, fields in sorted(EXPORT_COLUMNS.items())
            for part in "ab"
        }
        files["numbers", "a"] = ["whole,decimal,void", "1,2,", " -5,.5"]
        files["numbers", "b"] = ["other,names", "7,1e2"]
        files["header_only", "a"] = ['a,"b,c"']
        files["orders", "c"] = [",".join(ORDER_FIELDS), "500,1,2,3", "500,4", "501"]
        lines = [
            (name, f"{name}/{part}.csv", line_no, text)
            for (name, part), texts in files.items()
            for line_no, text in enumerate(texts, start=1)
        ]
        return [*lines, ("headless", "headless.csv", 2, "1")]

    def csv_uploads(self) -> list:
        lines = []
        for dataset, (file_no, header) in product(
            UPLOAD_DATASETS, enumerate(UPLOAD_HEADERS)
        ):
            if self.sometimes(0.6):
                numbered_lines = enumerate(
                    [header, *self.rng.choices(UPLOAD_LINES, k=8)], start=1
                )
                file_key = (dataset, f"{file_no}.csv")
                lines += [
                    (*file_key, line_no, text)
                    for line_no, text in numbered_lines
                    if text is not None
                ]
        return [*lines, ("headless", "0.csv", 2, "1,2")]

    def source_customers(self) -> list[dict]:
        rows = [
            {field: self.text(field) for field in CUSTOMER_FIELDS} for _ in range(300)
        ]
        silver_overlap_rows = [
            {"customer_id": customer_id, "age": "30", "annual_income_usd": "NaN"}
            for customer_id in ("100", "+100", "101")
        ]
        sparse_rows = [{"customer_id": "101"}, {"country": "long " * 9_000}]
        return [*rows, *rows[:20], *silver_overlap_rows, *sparse_rows]

    def features(self) -> dict:
        pools = (INTEGERS, TEXTS, GENDERS, DOUBLES, INTEGERS, DOUBLES)
        return {
            name: self.pick(pool) for name, pool in zip(FEATURES, pools, strict=True)
        }

    def profiles(self) -> list[dict]:
        ids = [*IDS, *range(30, 70)]
        timestamps = [*TIMES, None, -1]
        keys = dict.fromkeys(
            (self.pick(ids), self.pick(timestamps)) for _ in range(350)
        )
        rows = [
            {
                "customer_id": customer_id,
                "ts_ms": ts_ms,
                "op": self.pick(OPS),
                "churn": self.pick(CHURNS),
            }
            | self.features()
            for customer_id, ts_ms in keys
        ]
        return rows + [
            {"customer_id": 100, "age": 30, "annual_income_usd": math.inf},
            {"customer_id": 101, "age": 30, "annual_income_usd": math.inf},
            {"customer_id": 102, "ts_ms": TIMES[0], "annual_income_usd": 1e30},
            {"customer_id": 102, "ts_ms": TIMES[8], "op": "d"},
        ]

    def record(self) -> dict | None:
        unseen_category = {"country": "Elsewhere"} if self.sometimes(0.2) else {}
        return None if self.sometimes(0.1) else self.features() | unseen_category

    def records(self) -> list | None:
        return (
            None
            if self.sometimes()
            else [self.record() for _ in range(self.pick([0, 1, 1, 4]))]
        )

    def requests(self) -> list[tuple]:
        rows = [
            (request_id, ms_to_datetime(self.pick(TIMES) + 0.75), self.records())
            for request_id in range(60)
        ]
        return rows + rows[:10] + rows[3:4] * 30
