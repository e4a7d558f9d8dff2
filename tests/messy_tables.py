"""A small, skewed and deliberately corrupted set of all input tables. All values are synthetic."""

import csv
import io
import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from feescope.schema import SHEET_HEADERS
from feescope.sources.bundles import MODEL_TABLES
from tests.support import arrow_table, read_stored_rows

_PERIODS = [
    f"{year}_{quarter}Q" for year in (2021, 2022, 2024) for quarter in (1, 2, 3, 4)
] + ["2025_1Q"]
_COUNTRIES = {
    "AAA": "Aland",
    "BBB": "Bland, Rep.",
    "CCC": "Ćland",
    "DDD": "dland",
    "EEE": "\U0001d53cland",
}
_FIRMS = [
    "Acme Pay",
    "ACME PAY",
    "Acme Pay ",
    'Bolt "Direct", Ltd.',
    "Café Société",
    "ｚip",
    "\U0001f4b8",
    "",
]
_EDGE_CASE_TEXTS = [
    None,
    None,
    None,
    "",
    " ",
    "..",
    "UNK",
    "nan",
    "a\\b",
    "two\nlines",
    "one\r\nmore",
    "it's",
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    "..",
    " 6 ",
    "4.4\t",
    ".85",
    "1.2e1",
    "+3.",
    "6%",
    "7d",
    "nan",
    "inf",
    "1e999",
]
_EDGE_CASE_NUMBERS += [
    "0",
    "-0",
    "50",
    "50.01",
    "-0.01",
    "-1",
    "-0.5",
    "1,000",
    "٧",
    "0x1A",
    "3",
    "8",
]


def write_messy_tables(output_dir: Path, model_dir: Path, seed: int = 7) -> None:
    """Write the input tables to ``output_dir`` and copy the model tables there from ``model_dir``."""
    for name in MODEL_TABLES:
        shutil.copyfile(model_dir / f"{name}.parquet", output_dir / f"{name}.parquet")
    levels = {
        row["input_column"]: row["levels"]
        for row in read_stored_rows(output_dir, "model_levels")
    }
    generator = _MessyDataGenerator(random.Random(seed), levels)
    quotes = generator.quotes(900)
    tables = {
        "quotes": quotes,
        "quote_updates": generator.updates(quotes, 200),
        "offers": generator.offers(quotes, 250),
        "requests": generator.requests(200),
        "export_lines": generator.export_lines(),
    }
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(name, rows), output_dir / f"{name}.parquet", row_group_size=250
        )


class _MessyDataGenerator:
    def __init__(self, rng: random.Random, levels: dict[str, list[str]]):
        self.rng = rng
        self.levels = levels

    def sometimes(self, default, alternatives: list, probability: float = 0.04):
        return (
            self.rng.choice(alternatives)
            if self.rng.random() < probability
            else default
        )

    def moment(self) -> datetime:
        return datetime(2024, 10, 1) + timedelta(hours=self.rng.randrange(270 * 24))

    def redelivered(self, rows: list[dict]) -> list[dict]:
        """Duplicate a few rows, add a hot key that makes up a third of the output, and shuffle."""
        rows = rows + self.rng.sample(rows, 10) + [rows[0]] * (len(rows) // 2)
        return self.rng.sample(rows, len(rows))

    def price(self) -> dict:
        rng = self.rng
        pairs = [("AAA", "BBB"), ("AAA", "CCC"), ("DDD", "BBB"), ("EEE", "CCC")]
        random_pair = rng.sample(list(_COUNTRIES), 2)
        [(source, destination)] = rng.choices(
            [*pairs, random_pair], weights=[8, 4, 3, 3, 2]
        )
        row = {name: rng.choice(values[1:4]) for name, values in self.levels.items()}
        row |= {
            "source_code": source,
            "source_name": _COUNTRIES[source],
            "destination_code": destination,
            "destination_name": _COUNTRIES[destination],
            "corridor": source + destination,
            "firm": rng.choice(_FIRMS),
            "speed_actual": rng.choice(self.levels["speed_actual"]),
        }
        row = {
            name: self.sometimes(value, _EDGE_CASE_TEXTS) for name, value in row.items()
        }
        amount = rng.choice([50, 200, 200, 500, 41200])
        cost = f"{rng.uniform(1, 5) + 400 / amount:.{rng.choice([1, 2, 3])}f}"
        return row | {
            "send_amount_raw": self.sometimes(str(amount), _EDGE_CASE_NUMBERS, 0.1),
            "total_cost_raw": self.sometimes(cost, _EDGE_CASE_NUMBERS, 0.1),
        }

    def quotes(self, n: int) -> list[dict]:
        rows = [
            self.price() | {"period": self.sometimes(self.rng.choice(_PERIODS), [None])}
            for _ in range(n)
        ]
        rows += self.rng.sample(rows, 30)
        ids = [
            -(2**63),
            2**63 - 1,
            *self.rng.sample(range(-1000, 10**6), len(rows) - 2),
        ]
        return [
            row | {"quote_id": quote_id}
            for row, quote_id in zip(rows, ids, strict=True)
        ]

    def updates(self, quotes: list[dict], n: int) -> list[dict]:
        target_ids = [quote["quote_id"] for quote in quotes[:60]] + list(
            range(10**7, 10**7 + 60)
        )
        periods = [*_PERIODS, None, *["2025_2Q"] * 6]
        return self.redelivered(
            [
                self.price()
                | {
                    "update_id": i,
                    "quote_id": self.rng.choice(target_ids),
                    "period": self.rng.choice(periods),
                }
                for i in range(n)
            ]
        )

    def offers(self, quotes: list[dict], n: int) -> list[dict]:
        return self.redelivered(
            [
                self.sometimes(self.price(), quotes, 0.5)
                | {
                    "offer_id": i,
                    "seen_at": self.moment(),
                    "origin": self.rng.choice(["user", "provider"]),
                }
                for i in range(n)
            ]
        )

    def requests(self, n: int) -> list[dict]:
        edge_amounts = [
            None,
            float("nan"),
            float("inf"),
            9.99,
            10.0,
            10_000.0,
            10_000.01,
            -5.0,
        ]
        return self.redelivered(
            [
                self.price()
                | {
                    "request_id": i,
                    "requested_at": self.moment(),
                    "amount_usd": self.sometimes(
                        round(self.rng.uniform(10, 900), 2), edge_amounts, 0.2
                    ),
                    "speed": self.rng.choice(
                        ["any", "any", "same_day", "one_hour", None, "ANY"]
                    ),
                    "top_n": self.rng.choice([None, 5, 5, 12, 30, 30, 4, 31]),
                }
                for i in range(n)
            ]
        )

    def export_lines(self) -> list[dict]:
        headers = list(SHEET_HEADERS.values())
        layouts = {
            "plain.csv": headers,
            "shuffled.csv": self.rng.sample(
                [*headers, "note", "note"], len(headers) + 2
            ),
            "misspelled.csv": [header.lower() for header in headers],
            "doubled.csv": [*headers, "firm"],
            "headless.csv": headers,
            "broken_header.csv": headers,
        }
        files = {"no_records.csv": [_csv_line(headers)]}
        for file_name, layout in layouts.items():
            files[file_name] = [_csv_line(layout)]
            for _ in range(150 if file_name == "plain.csv" else 25):
                row = {
                    SHEET_HEADERS[name]: value for name, value in self.price().items()
                }
                line = _csv_line(
                    [
                        self.sometimes(row.get(name), ["N/A", "null", " NA"])
                        for name in layout
                    ]
                )
                malformed = [
                    "",
                    line[: len(line) // 2],
                    line + ",x",
                    line + '"',
                    '"a"b' + line,
                    "\n" + line,
                ]
                files[file_name].append(self.sometimes(line, malformed, 0.2))
        files["broken_header.csv"][0] += ',"open'
        lines = [
            {"file_name": file_name, "line_no": line_no, "line_text": text}
            for file_name, file_lines in files.items()
            for line_no, text in enumerate(file_lines, 1)
            if (file_name, line_no) != ("headless.csv", 1)
        ]
        return self.rng.sample(lines, len(lines))


def _csv_line(fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")
