"""Small edge-case input tables with many ties, nulls, duplicates, hot keys and boundary values.

All data here, including the malformed JSON and CSV text, is synthetic test data.
"""

import datetime as dt
import json
import random
from decimal import Decimal

from ledgerflow.schemas import RATES

CURRENCY_KEYS = [2, 3, 5, 7, 11, 13]
EDGE_CASE_RATES = [
    None,
    "0",
    "-1.5",
    "1e-12",
    "1e-8",
    "1.0001e-8",
    "1",
    "1.01",
    "0.99",
    "9999999.5",
]
EDGE_CASE_DATES = [
    None,
    "",
    "31/02/2019",
    "2019-10-01",
    "1/10/2019 24:00",
    "00/00/0000",
    "1/10/19",
]
TAGS = [
    None,
    "",
    "feed",
    "EXTERNAL_APP",
    "external_app ",
    'a,"b"\n☂',
    "x" * 255 + " ",
    "😀" * 256,
]
NAMES = [
    None,
    "",
    "  ",
    " A.test ",
    "É.test",
    "é.test",
    *[f"{c}.test" for c in "abcdefghijklmnop"],
]


def generate_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    gen = _TableGenerator(seed)
    rates = list(
        {row[:3]: row for row in (gen.rate_row() for _ in range(450))}.values()
    )
    return {
        "currency_d": [
            (
                key,
                gen.pick("AAA", "aaa", "LONG"),
                gen.pick(None, "Name"),
                gen.pick("¤", "¤¤¤¤¤"),
            )
            for key in [*CURRENCY_KEYS, 17]
        ],
        "currency_conversion_f": rates,
        "external_quotes": gen.log(120, lambda: (*gen.asked_key(), gen.rate())),
        "rate_submissions": gen.log(200, lambda: (gen.body(),)),
        "rate_changes": gen.repeated(gen.log(260, gen.change)),
        "conversion_requests": gen.repeated(
            gen.log(300, lambda: (gen.amount(), *gen.asked_key()))
        ),
        "lookup_requests": gen.log(300, gen.asked_key),
        "stg_domain": gen.repeated([gen.domain() for _ in range(50)]),
        "stg_hosting": gen.repeated([gen.hosting() for _ in range(50)]),
        "stg_invoice": gen.repeated([gen.line() for _ in range(500)]),
        "csv_records": [
            record for file_id in range(1, 90) for record in gen.file(file_id)
        ],
    }


class _TableGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def repeated(self, rows):
        """Add duplicates, skew the table so one row makes up about a third of it, and shuffle."""
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        return self.sample(rows, len(rows))

    def log(self, num_rows, make_row):
        """Generate rows with increasing ids and out-of-order timestamps that often tie."""
        start = dt.datetime(2020, 2, 1)
        timestamps = (
            start + dt.timedelta(hours=7 * self.randrange(15)) for _ in range(num_rows)
        )
        return [
            (3 * i + 1, timestamp, *make_row())
            for i, timestamp in enumerate(timestamps)
        ]

    def key(self):
        offset = self.mostly(
            self.randrange(-12, 12), self.randrange(-300, 300), 33, 64, 65
        )
        pair = [self.mostly(self.choice(CURRENCY_KEYS), 0, 99) for _ in range(2)]
        day = dt.date(2020, 1, 1) + dt.timedelta(offset)
        return self.pick(
            (day, 2, 3), (day, *pair), (day, *pair), (dt.date(2020, 1, 20), 2, 3)
        )

    def asked_key(self):
        return tuple(self.mostly(value, value, None) for value in self.key())

    def rate(self):
        text = self.mostly(
            f"{self.uniform(0.7, 1.4):.{self.pick(1, 2, 12)}f}", *EDGE_CASE_RATES
        )
        return text and Decimal(text)

    def rate_row(self):
        averages = [self.pick(None, None, Decimal(1)) for _ in range(4)]
        tag = self.mostly("feed", *TAGS)
        return (*self.key(), self.rate(), self.pick(None, self.rate()), *averages, tag)

    def change(self):
        op = self.mostly(self.pick("insert", "update", "delete"), "touch", "DELETE")
        return (op, *self.key(), self.rate(), self.rate(), self.choice(TAGS))

    def amount(self):
        text = self.mostly(
            self.pick("5", "9.99"), None, "0", "-3.10", "987654321098765.43"
        )
        return text and Decimal(text)

    def body(self):
        day, source, destination, *rates, tag = self.rate_row()
        rates = [None if rate is None else float(rate) for rate in rates]
        payload = dict(zip(RATES.columns, [str(day), source, destination, *rates, tag]))
        payload = {name: value for name, value in payload.items() if value is not None}
        if self.random() < 0.4:
            edge_case = self.pick(
                None, True, [1], {"a": 1}, "3", 3.0, 2.5, "x", "", 1e9, "2020-02-30"
            )
            payload[self.choice([*RATES.columns, "other"])] = edge_case
        text = json.dumps(
            payload, indent=self.pick(None, 1), ensure_ascii=self.pick(True, False)
        )
        return self.mostly(
            text, None, "", "null", "{}", f"[{text}]", text[:-9], text + "}"
        )

    def day_first(self):
        day = self.pick(
            "1/10/2019", "01/10/2019", "5/8/2018", "31/12/2019", "9/1/2022", "2/1/2020"
        )
        return self.mostly(
            day + self.pick("", " ", " 0:0", " 23:59:59"), "3/3/2021", *EDGE_CASE_DATES
        )

    def user(self):
        return self.mostly(
            self.pick(1, self.randrange(1, 5), self.randrange(1, 30)), None, 0
        )

    def product_id(self):
        return self.mostly(
            self.pick(self.randrange(1, 6), self.randrange(1, 90)), None, 0
        )

    def status(self):
        return self.mostly("Active", None, "active", "Active ", "Expired", "s" * 51)

    def domain(self):
        domain_type = self.mostly(
            self.pick("Register", f"Type {self.randrange(14)}"), None, "É", "t" * 26
        )
        dates = self.day_first(), self.day_first()
        name = self.choice(NAMES)
        return (
            self.product_id(),
            self.user(),
            domain_type,
            dates[0],
            name,
            self.status(),
            dates[1],
        )

    def hosting(self):
        row = self.domain()
        return (*row[:2], self.pick(None, 1, 2, 3), *row[3:])

    def line(self):
        description = self.mostly(
            "Plan a.test", None, "", 'a,"b"\r\nc\\', "😀", "￮", "d" * 501
        )
        return (
            self.mostly(self.randrange(1, 9), None),
            self.user(),
            self.mostly(self.pick("Hosting", "Domain"), None, "", "hosting ", "t" * 51),
            self.pick(0, self.product_id(), self.product_id()),
            description,
            self.amount(),
            self.day_first(),
            self.mostly("Paid", None, "Unpaid"),
        )

    def file(self, file_id):
        row_factories = {
            "rates": self.rate_row,
            "domain": self.domain,
            "hosting": self.hosting,
            "invoice": self.line,
        }
        kind = self.choice(list(row_factories))
        records = ['any,"header']
        for _ in range(self.randrange(4)):
            text = ",".join(map(self.csv_field, row_factories[kind]()))
            malformed = self.pick(
                text + ",", '"' + text, text + 'x"y', "1.5" + text, ""
            )
            records.append(self.mostly(text, text, malformed))
        kind = "other" if file_id % 30 == 0 else kind
        return [
            (file_id, kind, record_no, text)
            for record_no, text in enumerate(records, start=1)
        ]

    def csv_field(self, value):
        if value is None:
            return ""
        if isinstance(value, str):
            skip_quoting = value.isalnum() and self.random() < 0.5
            return value if skip_quoting else '"' + value.replace('"', '""') + '"'
        return self.pick(f"{value}", f" {value} ", f'"{value}"')
