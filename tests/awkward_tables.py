"""Small synthetic test tables in which nearly every value is an edge case."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starforge.plans import model
from starforge.plans.inputs import NEXT, SCHEMAS, STAGED

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    model.AMOUNT: pa.decimal128(38, 6),
}

NAN, INFINITY = float("nan"), float("inf")
NOT_FINITE = (NAN, INFINITY, -INFINITY)
BLANKS = [None, "", "unknown", "Unknown", " "]
EDGE_CASE_IDS = [*BLANKS, "007", "7", *["hot"] * 25]
FREE_TEXT = [
    *BLANKS,
    'LOT 2, "BLK" A',
    "two\nlines",
    "windows\r\nlines",
    "lone\rreturn",
    "ends in a break\n",
    "back\\slash\\",
    '\\"',
    '""',
    " padded ",
    "#hash",
    "Straße 🏠",
    "NaN",
    "N/A",
    "007",
    "12.75",
    "1e3",
    "12/34",
]
CITIES = [
    *BLANKS,
    "Aßling",
    "ASSLING",
    "São  Tomé",
    " são tomé",
    "Zed",
    "zed",
    "Zed\t",
    "007",
]
STATES = [None, "", "QX", "qx", "QX ", "07", "a/b=c", "null"]
ZIP_CODES = [
    None,
    "",
    "02134",
    "2134",
    "2134.0",
    "00000",
    "02134-0001",
    " 02134",
    "0" * 25 + "1",
]
COUNTIES = [*BLANKS, "UNKNOWN", "North", "north", "Ünter", "Zed"]
NUMBERS = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    0.0,
    -1.5,
    1.0,
    2.5,
    3.0,
    1850.0,
    12500000.75,
    3e9,
    1e40,
]
DAYS = [
    *BLANKS,
    "2022-05-03T00:00:00.000Z",
    "2022-05-03T23:59:59-08:00",
    "2021-07-09",
    "2024-02-29T",
    "2023-02-29T00:00:00.000Z",
    "2022-05-03 10:00",
    "2022-05-03\n",
    "2022-5-3",
    "0000-01-01",
    "1500-03-01",
    "2022",
    "pending",
]
NUMBER_CELLS = [
    *BLANKS,
    *["3", "3.0", "-2.5", "-0.5", "+4", " 5 ", ".5", "6.", "007"],
    *["1.25E7", "1.5e-3", "1e3", "1.5d"],
    *[
        "2147483647.9",
        "2147483648",
        "9" * 32,
        "9" * 33,
        "1,850",
        "True",
        "NaN",
        "٣",
        "4\n",
        "\t4",
    ],
]
KEY_CELLS = [
    *BLANKS,
    *map(str, range(1, 9)),
    "7.0",
    "07",
    " 3",
    "+2",
    "-1",
    "2.9",
    "x",
    "9" * 19,
]
ID_CELLS = [*BLANKS, "p-1", "007", "7.0", "7"]
EXTRA_CELLS = ["", "7", "TRUE", "1e3", "n/a", "9" * 19, " 5 ", "-1", "x"]
ROOFS = ['5" Tile', "Château 🏠", " a\\", "1E5", ""]
MALFORMED_DOCUMENTS = [
    *[
        None,
        "",
        " ",
        "NaN",
        " NaN ",
        "null",
        "{}",
        "[]",
        "[1, 2]",
        "12",
        "2.50",
        "true",
        "hello",
    ],
    *['"hello"', '"12"', '"NaN"', '""', '"null"'],
    *["2 car garage", "1,2", "{} x", "[1]]", "{'a': 1}"],
    *['{"a": 1,}', '{"a": NaN}', '{"a": "cut', '"{\\"a\\": 1', '"a" "b"'],
]
VALUES = [
    *[None, True, "yes", "12", 0, -5, 2, 2.0, 2.5, 900, 5000, 12500000.5],
    *[[1], {"deep": {"x": 1}}],
]
NAMES = [
    *["Ann  Lee", " ann lee", "Straße LLC", "STRASSE LLC"],
    *["", " ", 7, None, ["Bo"], "Zoë 🏠", "ｚ"],
]


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all tables to a data folder. Omitted tables are empty and omitted values are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = pa.schema(
        (column, ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[name].items()
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path, row_group_size=100)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, in random order."""
    factory = _RowFactory(seed)
    responses = [factory.response(3 * index) for index in range(60)]
    tables = {
        "property_records": [factory.record(5 * index - 40) for index in range(600)],
        "api_responses": responses + responses[:5] + [responses[9]] * 20,
        "fact_csv_files": [factory.csv_file(index) for index in range(60)],
        "events": [factory.event() for _ in range(200)],
        "staged_location": [factory.staged_location(index) for index in range(40)],
        "staged_sale": [factory.staged_sale(index) for index in range(60)],
        "staged_features": [factory.staged_features(index) for index in range(120)],
        "staged_fact": [
            {"line_no": index, **factory.fact_cells()} for index in range(400)
        ],
        "stored_location": [factory.stored_location(key) for key in range(1, 40)],
        "stored_sale": [
            {"sales_id": key, **factory.stored_sale()} for key in range(1, 60, 2)
        ],
        "stored_features": [
            {"features_id": n, "features": factory.features()} for n in range(30)
        ],
        "stored_fact": [
            factory.stored_fact(f"P-{index}") for index in range(0, 900, 3)
        ],
    }
    for rows in tables.values():
        factory.shuffle(rows)
    return tables | {NEXT[table]: tables[staged] for table, staged in STAGED.items()}


class _RowFactory(random.Random):
    def mostly(self, default, edge_cases: list, default_prob: float = 0.7):
        return default if self.random() < default_prob else self.choice(edge_cases)

    def some(self, entries: dict) -> dict:
        sample_size = self.randint(len(entries) // 2, len(entries))
        return dict(self.sample(list(entries.items()), sample_size))

    def document(self, value) -> str | None:
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        for _ in range(self.mostly(0, [1, 1, 2, 3, 7])):
            text = json.dumps(text)
        return self.mostly(self.mostly(text, [f" {text}\n"]), MALFORMED_DOCUMENTS, 0.75)

    def features(self) -> str | None:
        attributes = {
            "roofType": self.mostly(self.choice(ROOFS), VALUES),
            "pool": self.mostly(self.random() < 0.5, VALUES),
            "floorCount": self.choice(VALUES),
            "Pool": True,
        }
        return self.document(self.some(attributes))

    def by_year(self, *fields: str) -> str | None:
        years = ["2019", "2021", "2022", "2023", "0999", "22", "20222", "year"]
        entries = (
            self.some({field: self.choice(VALUES) for field in fields}) for _ in years
        )
        entries_by_year = {year: self.mostly(next(entries), VALUES) for year in years}
        return self.document(self.some(entries_by_year))

    def history(self) -> str | None:
        days = [
            "2001-01-05",
            "2001-11-30",
            "2010-06-01",
            "2020-02-29",
            "2021-02-29",
            "2015-01-01T",
        ]
        events = {
            day: {
                "event": self.mostly("Sale", ["Listing", "sale", 1, None]),
                "price": self.mostly(self.randint(900, 90000), VALUES),
            }
            for day in days
        }
        entries_by_day = {day: self.mostly(events[day], VALUES, 0.9) for day in days}
        return self.document(self.some(entries_by_day))

    def owner(self) -> str | None:
        count = self.randrange(4)
        names = [
            self.mostly(f"Owner {self.randrange(200)}", NAMES) for _ in range(count)
        ]
        return self.document(
            {"names": self.mostly(names, ["Ann Lee", {"a": "Bo"}, None], 0.9)}
        )

    def location(self) -> dict:
        edge_cases = {
            "city": CITIES,
            "state": STATES,
            "zip_code": ZIP_CODES,
            "county": COUNTIES,
        }
        defaults = {
            "city": "Zed",
            "state": "QX",
            "zip_code": "02134",
            "county": "North",
        }
        return {
            name: self.mostly(defaults[name], cases, 0.6)
            for name, cases in edge_cases.items()
        }

    def moment(self) -> datetime:
        return datetime(2024, 5, 30, tzinfo=timezone.utc) + timedelta(
            hours=6 * self.randrange(14)
        )

    def record(self, record_seq: int) -> dict:
        numeric_columns = [
            "bedrooms",
            "bathrooms",
            "square_footage",
            "lot_size",
            "year_built",
        ]
        text_columns = ["address_line2", "legal_description", "subdivision", "zoning"]
        return {
            "record_seq": record_seq,
            "batch_id": self.randrange(5),
            "fetched_at": self.moment(),
            "id": self.mostly(f"P-{self.randrange(300)}", EDGE_CASE_IDS, 0.55),
            **self.location(),
            "property_type": self.mostly(self.choice(["Condo", "Land"]), BLANKS),
            **{name: self.mostly(3.0, NUMBERS, 0.85) for name in numeric_columns},
            **{name: self.choice(FREE_TEXT) for name in text_columns},
            "assessor_id": self.mostly(
                f"a-{self.randrange(120)}", [*BLANKS, " A-1", "007"]
            ),
            "last_sale_date": self.mostly("2022-05-03T00:00:00.000Z", DAYS),
            "last_sale_price": self.mostly(100.75, NUMBERS),
            "owner_occupied": self.mostly(True, [False, None]),
            "features": self.features(),
            "tax_assessments": self.by_year("value", "land", "improvements"),
            "property_taxes": self.by_year("total"),
            "history": self.history(),
            "owner": self.owner(),
            "hoa": self.document({"fee": self.choice(VALUES)}),
        }

    def response(self, request_id: int) -> dict:
        def generate_element():
            record = self.record(0)
            fields = {key: record[name] for name, key in model.SOURCE_KEYS.items()}
            fields = {
                key: value for key, value in fields.items() if value not in NOT_FINITE
            }
            attributes = self.some({"b": 2.0, "a": '🏠" '})
            fields["features"] = self.mostly(attributes, [fields["features"]])
            fields[self.choice([*fields, "ID", "extra"])] = self.choice(VALUES)
            invalid_records = [None, 0, "end", '{"id": "x"}', [{"id": "y"}], {}]
            return self.mostly(self.some(fields), invalid_records, 0.9)

        elements = [generate_element() for _ in range(self.randrange(9))]
        body = json.dumps(
            elements, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )
        wrapped_bodies = [f'{{"data": {body}}}', json.dumps(body)]
        malformed_bodies = [None, "", body[:-1], f"{body} x", *wrapped_bodies, "<html>"]
        return {
            "request_id": request_id,
            "url": f"https://records.example/{request_id}",
            "fetched_at": self.moment(),
            "status_code": self.mostly(200, [None, 206, 429, 500], 0.85),
            "body": self.mostly(f" {body}\n", malformed_bodies, 0.8),
        }

    def fact_cells(self, valid_prob: float = 0.9) -> dict:
        values_by_type = {"string": FREE_TEXT, "bigint": KEY_CELLS}
        cells = {
            name: (
                self.choice(values_by_type[dtype])
                if dtype in values_by_type
                else self.mostly("2.5", NUMBER_CELLS, valid_prob)
            )
            for name, dtype in model.FACT_PROPERTY.columns.items()
        }
        return cells | {
            "id": self.mostly(f"P-{self.randrange(250)}", ID_CELLS, valid_prob),
            "last_sale_date": self.mostly("2021-07-09T00:00:00.000Z", DAYS, valid_prob),
            "hoa": self.choice(MALFORMED_DOCUMENTS),
        }

    def csv_file(self, file_id: int) -> dict:
        columns = [*model.FACT_PROPERTY.columns, "hoa"]
        layouts = [self.sample(columns, 12), ["id"], [*columns, "bedrooms"]]
        columns = self.mostly(columns, layouts, 0.5)
        convert_case = self.choice([str, str.upper, str.lower])
        buffer = io.StringIO()
        newline = self.choice(["\n", "\r\n"])
        quoting = self.mostly(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=newline, quoting=quoting)
        header = [convert_case(model.SOURCE_KEYS.get(name, name)) for name in columns]
        writer.writerow([*header, f"x{file_id % 9}"])
        for _ in range(self.randrange(6) if file_id % 9 else 0):
            cells = [self.fact_cells(0.98)[name] for name in columns]
            cells += [EXTRA_CELLS[file_id % 9], "surplus"]
            writer.writerow(cells[: self.mostly(len(cells), [1, 5, len(cells) - 1])])
            buffer.write(self.mostly("", [newline], 0.9))
        csv_text = buffer.getvalue()
        csv_text = self.mostly(
            csv_text, [csv_text.removesuffix(newline), "", newline], 0.8
        )
        return {"file_id": file_id, "file_name": f"{file_id}.csv", "csv_text": csv_text}

    def event(self) -> dict:
        return {
            "event_id": self.mostly(self.randrange(50), [0]),
            "user_id": self.choice([None, *range(8)]),
            "event_type": self.choice([*BLANKS, "ｚ", "🏠", "view"]),
            "value": self.choice(NUMBERS),
            "props": self.choice(FREE_TEXT),
        }

    def staged_location(self, line_no: int) -> dict:
        return {
            "line_no": line_no,
            "location_id": self.choice(KEY_CELLS),
            **self.location(),
        }

    def staged_sale(self, line_no: int) -> dict:
        return {
            "line_no": line_no,
            "sales_id": self.choice(KEY_CELLS),
            "last_sale_date": self.mostly("2021-07-09T00:00:00.000Z", DAYS, 0.5),
            "last_sale_price": self.mostly("100.0000005", NUMBER_CELLS, 0.2),
        }

    def staged_features(self, line_no: int) -> dict:
        key = self.choice(KEY_CELLS)
        return {"line_no": line_no, "features_id": key, "features": self.features()}

    def stored_location(self, key: int) -> dict:
        return {
            "location_id": key,
            **self.location(),
            "zip_code": self.mostly("2134", ZIP_CODES),
        }

    def stored_sale(self) -> dict:
        sale_date = date(2021, 12, 31) + timedelta(
            days=self.choice([0, 1, 31, 364, 365, 366, 730])
        )
        prices = [
            None,
            *map(Decimal, ["0", "-2", "-2.5", "1", "100", "100.75", "250", "9000"]),
        ]
        return {
            "last_sale_date": self.mostly(sale_date, [None], 0.85),
            "last_sale_price": self.choice(prices),
        }

    def stored_fact(self, property_id: str) -> dict:
        areas = [None, *map(Decimal, ["0", "-1", "10", "25", "1850"])]
        return {
            "id": self.mostly(
                property_id, [f"{property_id} ", f"🏠{property_id}"], 0.9
            ),
            **{
                name: self.mostly(self.randrange(70), [None, 1, 1, 1], 0.5)
                for name in model.FACT_PROPERTY.foreign_keys
            },
            "bedrooms": self.choice([None, -1, 0, 1, 2, 3, 4, 5, 99]),
            "bathrooms": self.choice([None, 0, 2]),
            "square_footage": self.choice(areas),
            "lot_size": self.choice(areas),
            "year_built": self.choice([None, -5, 0, 7, 1999, 2000]),
            **{
                name: self.choice(FREE_TEXT)
                for name in ["assessor_id", "subdivision", "zoning"]
            },
            "legal_description": self.mostly(
                self.choice(FREE_TEXT), ["é" * 40_000], 0.98
            ),
            **self.stored_sale(),
            "owner_occupied": self.choice([None, Decimal(0), Decimal(1)]),
        }
