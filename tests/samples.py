"""Small test datasets. All names, amounts and malformed documents are synthetic."""

import json
import random
import uuid
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from closebook.sources.schemas import BUNDLES, INTERCOMPANY_TAGS, RAW_TABLES, Table

Tables = dict[str, list[dict]]

TABLES = {table.name: table for table in (*RAW_TABLES, BUNDLES, INTERCOMPANY_TAGS)}
ERP = "business_central_global_customers"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def append_parquet_file(source: Path | str, name: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table in a source directory."""
    table_dir = Path(source) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        (field.name, _ARROW_TYPES[field.type]) for field in TABLES[name].fields
    )
    part_number = len(list(table_dir.iterdir()))
    # Write, then rename atomically, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_landing")
    (table_dir / "_landing").rename(table_dir / f"part-{part_number:03d}.parquet")


def write_source(source: Path, tables: Tables) -> str:
    """Write all tables to a source directory. Omitted tables are written empty."""
    for name in TABLES:
        append_parquet_file(source, name, tables.get(name, []))
    return str(source)


def rows(name: str, *values: tuple) -> list[dict]:
    """Build table rows from tuples in column order. Omitted trailing columns are null."""
    columns = TABLES[name].columns
    return [dict.fromkeys(columns) | dict(zip(columns, row)) for row in values]


def line(id: str, amount: float | None = 10.0, **overrides) -> dict:
    """Build a ledger row whose defaults are valid against :func:`clean_tables`."""
    return {
        "id": id,
        "journal_id": "JP",
        "account_number": 10001,
        "account_code": "4000",
        "date": date(2026, 2, 3),
        "currency": "EUR",
        "amount": amount,
        "ix_code": 1.74,
        "entity_code": "E1",
        "territory": "CZ",
        "business_unit": "U1",
        "consolidation_group": "G1",
        "is_adjustment_entry": False,
        "is_manual": False,
    } | overrides


def clean_tables() -> Tables:
    """Return tables that pass every check, with nine ledger rows that can be verified by hand."""
    return {
        "ledger": [
            line("a", 100.0, currency="USD"),
            line("b", 50.0, account_code="4001", date=date(2026, 2, 28)),
            line("c", 30.0, account_code="5000"),
            line("d", 999.0, account_code="1000"),
            line("e", 500.0, journal_id="JU"),
            line("f", 600.0, journal_id="JE"),
            line("g", 200.0, account_code="5000", account_number=10002, currency="USD")
            | {"date": date(2026, 3, 1)},
            line("h", 40.0, account_number=12500, date=date(2026, 3, 5)),
            line(
                "i", 10.0, account_number=12501, date=date(2026, 3, 6), currency="USD"
            ),
        ],
        "journal_entries": rows(
            "journal_entries",
            ("JP", "ERP", "clerk", "posted", datetime(2026, 3, 7, 9)),
            ("JU", "ERP", "clerk", "unposted"),
            ("JE", "ERP", "clerk", "error"),
        ),
        "fx_rates": rows(
            "fx_rates",
            ("2026-02", "EUR", 1.0),
            ("2026-03", "EUR", 1.0),
            ("2026-02", "USD", 1.08),
            ("2026-03", "USD", 1.10),
        ),
        "accounts": rows(
            "accounts",
            ("4000", "Fees", "Revenue", "Sales", True),
            ("4001", "Extras", "Revenue", "Sales", True),
            ("5000", "Wages", "Expense", "Costs", True),
            ("1000", "Bank", "Asset", "Balance", False),
        ),
        "salesforce_customers": rows(
            "salesforce_customers",
            ("S1", False, 10001, "First Inn", "CZ", 10, 5, 1),
            ("S2", True, 10002, "Closed Lodge", "DE", 20, 2, 0),
        ),
        ERP: rows(
            ERP,
            *(
                (str(uuid.UUID(int=index)), account_number, "EUR", "CZ")
                for index, account_number in enumerate(
                    [10001, 10002, 12500, 12500, 12501]
                )
            ),
        ),
        "entity_codes": rows("entity_codes", ("E1", "Head office", date(2020, 1, 1))),
        "territories": rows("territories", ("CZ", "Czechia", "EMEA", "EU")),
        "business_units": rows("business_units", ("U1", "Direct", "Sales", "lead")),
        "consolidation_groups": rows(
            "consolidation_groups", ("G1", "Core", "Internal", "E1")
        ),
        "ix_codes": rows(
            "ix_codes", (1.74, "Recharge", "Service", True, date(2020, 1, 1))
        ),
    }


def document(**sections: object) -> dict:
    """Build a bundle's JSON object from sections keyed by table name. Omitted ones are empty."""
    body: dict = {}
    for table in RAW_TABLES:
        *parents, name = table.section.split(".")
        container = body.setdefault(parents[0], {}) if parents else body
        container[name] = sections.get(table.name, [])
    return body


def make_bundle(bundle_id: int, body: dict | str, hour: int | None = None) -> dict:
    """Build a bundle row. ``received_at`` follows ID order unless ``hour`` is given."""
    return {
        "bundle_id": bundle_id,
        "received_at": datetime(2026, 3, 1)
        + timedelta(hours=bundle_id if hour is None else hour),
        "body": body if isinstance(body, str) else json.dumps(body, default=str),
    }


def dirty_tables(seed: int = 7, size: int = 1500) -> Tables:
    """Generate tables with frequent data quality issues and skew (a third of rows share a key)."""
    generator = _RowGenerator(seed)
    tables = {
        "accounts": rows(
            "accounts",
            ("4000", "Fees", "Revenue", "Sales", True),
            ("4001", "Extras", "Revenue", None, True),
            ("5000", "Wages", "Expense", "Costs", True),
            ("05000", "Rent", "Expense", "Costs", True),
            ("1000", "Bank", "Asset", "Balance", False),
            ("1001", "Clearing", "Asset", "Balance", True),
            ("4002", "Pilot", "revenue", "Sales", True),
            ("5001", "Rounding", "Expense", "Costs", None),
            ("9000", None, None, None, True),
            ("9001", None, "", None, None),
        ),
        "entity_codes": rows(
            "entity_codes",
            ("E1", "Old", date(2020, 1, 1)),
            ("E2", "New", date(2024, 6, 15)),
            ("E9",),
        ),
        "territories": rows(
            "territories",
            ("CZ", "", "EMEA", "EU"),
            ("US", None, "AMER"),
            ("NA", "Namibia", None, "x"),
        ),
        "business_units": rows(
            "business_units",
            ("U1", "", "Sales"),
            ("U2", "", "Service"),
            ("U3", "", "Admin"),
            ("U4",),
        ),
        "consolidation_groups": rows(
            "consolidation_groups",
            ("G1", "", "Internal", "E1"),
            ("G2", "", "External", "E0"),
        ),
        "ix_codes": rows(
            "ix_codes",
            (1.0, "", "Service", True, date(2024, 3, 1)),
            (1.74, "", None, False),
            (5.0,),
        ),
        "fx_rates": [generator.row(TABLES["fx_rates"]) for _ in range(150)],
    }
    for name, count in {
        "ledger": size,
        "journal_entries": 60,
        "salesforce_customers": 25,
        ERP: 25,
    }.items():
        tables[name] = [generator.row(TABLES[name], index) for index in range(count)]
    tables["journal_entries"][0]["status"] = "posted"
    tables["json_bundles"] = _dirty_bundles(generator, tables)
    pools = [
        [None, *(f"L{index}" for index in range(size + 9))],
        ["E1", "E2"] * 4 + ["e1", "", None],
        [None, *range(40)],
    ]
    tags = [(index, *map(generator.random.choice, pools)) for index in range(2 * size)]
    tables["intercompany_tags"] = rows("intercompany_tags", *tags)
    return tables


class _RowGenerator:
    """Generates rows from small value pools, so that collisions, ties and nulls are frequent."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        months = [
            (2023, 12),
            (2024, 1),
            (2024, 2),
            (2024, 7),
            (2024, 12),
            (2025, 1),
            (2025, 11),
        ]
        days = [date(year, month, day) for year, month in months for day in (1, 6, 29)]
        amounts = [round(self.random.lognormvariate(4, 0.5), 2) for _ in range(30)]
        self.pools = {
            "journal_id": ["J0"] * 30
            + [f"J{index}" for index in range(64)]
            + ["j0", ""],
            "account_number": [7] * 8 + list(range(18)) + [-3, 2**40],
            "account_code": ["4000", "5000"] * 8
            + [
                "4001",
                "05000",
                "1000",
                "1000",
                "1001",
                "4002",
                "5001",
                "9000",
                "9001",
                "4000 ",
            ],
            "date": days,
            "currency": ["EUR", "USD"] * 4 + ["CZK", "usd", ""],
            "amount": [*amounts, 0.0, -25.5, -0.01, 0.125, 98765.43],
            "ix_code": [1.0, 1.74, 1.0, 1.74, 1.7400001],
            "entity_code": ["E1", "E2"] * 3 + ["e1", "É"],
            "territory": ["CZ", "US", "NA"] * 2 + ["cz", "DE"],
            "business_unit": ["U1", "U2", "U3", "U4"] * 2 + [" U1"],
            "consolidation_group": ["G1", "G2"] * 3 + [""],
            "status": ["posted"] * 14
            + ["unposted", "error"] * 2
            + ["Posted", "posted ", ""],
            "source_system": ["ERP", "erp", "DESK"],
            "posted_by": ["clerk-1", "clerk-2", "robot"],
            "posted_at": [
                datetime(year, month, 6) + timedelta(seconds=offset)
                for year, month in [(2024, 2), (2024, 3), (2025, 1), (2025, 12)]
                for offset in (-6 * 86400, -5 * 86400, -1, 0, 40_000)
            ],
            "month": [f"{year}-{month:02d}" for year, month in months] * 2
            + [
                "2024-2",
                "2023-7",
                "2024-13",
                "2024-00",
                "24-01",
                "2024/01",
                "2024-1\n",
                "",
            ]
            * 2,
            "rate_to_eur": [
                1.0,
                1.0,
                0.9213,
                0.9187,
                1.1,
                0.0413,
                0.00625123,
                24.5,
                0.0,
                -1.2,
            ],
            "name": [
                "Inn",
                "Inn",
                "",
                " padded ",
                'say "hi"\r\n\\',
                "Žluťoučký 🏨",
                "x" * 3000,
            ],
            "billing_country": ["CZ", "CZ", "CZ", "cz"],
            "country_code": ["CZ", "CZ", "CZ", "DE"],
            "boolean": [False, False, True],
            "int": [0, 1, 5, 12, 40, 300, -1],
        }

    def row(self, table: Table, index: int = 0) -> dict:
        row = {}
        for field in table.fields:
            if field.name == table.key:
                key = f"{table.name[0].upper()}{index}"
                row[field.name] = (
                    str(uuid.UUID(int=0xABC000 + index)) if field.is_uuid else key
                )
            else:
                pool = self.pools.get(field.name) or self.pools[field.type]
                row[field.name] = (
                    None if self.random.random() < 0.05 else self.random.choice(pool)
                )
        return row


def _dirty_bundles(generator: _RowGenerator, tables: Tables) -> list[dict]:
    rng = generator.random

    def make_record(name: str) -> dict:
        stored = tables[name]
        existing_index = rng.randrange(len(stored))
        new_index = len(stored) + rng.randrange(9)
        index = rng.choice([0, 1, existing_index, new_index])
        is_duplicate = index < len(stored) and rng.random() < 0.4
        fields = list(
            (
                stored[index] if is_duplicate else generator.row(TABLES[name], index)
            ).items()
        )
        rng.shuffle(fields)
        record = {
            key: value
            for key, value in fields
            if value is not None or rng.random() < 0.5
        }
        if name == ERP and rng.random() < 0.5:
            record["id"] = record["id"].upper()
        return record | rng.choice(
            [{}, {}, {"memo": None}, {"ID": "x", "trace": {"id": 1}}]
        )

    def make_body(**extra: list) -> dict:
        names = ["ledger", "journal_entries", "salesforce_customers", ERP, "fx_rates"]
        sections = {
            name: [make_record(name) for _ in range(rng.randrange(5))] for name in names
        }
        first_record = rng.choice(
            [{}, {"id": None, "memo": "x"}, make_record("ledger")]
        )
        sections["ledger"].insert(0, first_record)
        sections["ix_codes"] = [{"ix_code": rng.choice([1, 1.0, 8, 8.0, 1.7400001])}]
        sections["accounts"] = [{"account_code": "4000 ", "account_type": "Revenue"}]
        return document(
            **sections | {name: sections.get(name, []) + extra[name] for name in extra}
        )

    def make_json() -> str:
        return json.dumps(make_body(), default=str)

    bodies: list = [make_body() for _ in range(30)]
    indented = json.dumps(make_body(), default=str, indent=2, ensure_ascii=False)
    bodies += [bodies[0], f"\n {indented}\n"]
    bodies += [
        "",
        " ",
        "null",
        '"{}"',
        "[]",
        f"[{make_json()}]",
        make_json()[:-1],
        make_json()[:200],
    ]
    bodies += [
        make_json() + "\n" + make_json(),
        make_json() + "]",
        make_json() + ", 1",
        make_json() + ",",
        "{'a': 1}",
        "{}",
    ]
    bodies += [
        make_body() | override
        for override in (
            {"ledger": "n/a"},
            {"ledger": {"Lines": []}},
            {"ix_codes": None},
        )
    ]
    bodies += [
        make_body() | {"territories": {}},
        make_body() | {"accounts": {"dimension": "[]"}},
    ]
    bodies += [
        make_body(**{name: [invalid_record]})
        for name, invalid_record in [
            ("ledger", {"amount": 1}),
            ("ledger", {"amount": "n/a"}),
            (
                "ledger",
                {
                    "id": "L1",
                    "amount": "NaN",
                    "date": "2026-02-30",
                    "is_manual": "maybe",
                },
            ),
            ("ledger", {"id": "x" * 65, "currency": "EURO", "account_number": 2**63}),
            ("ledger", {"id": "L2", "account_number": 1.5, "date": "2026-02"}),
            (
                "journal_entries",
                {"journal_id": "J1", "posted_at": "2026-01-01 24:00:00"},
            ),
            ("journal_entries", {"status": "posted"}),
            (
                "salesforce_customers",
                {"id": "S1", "capacity_l": 2**31, "account_number": "many"},
            ),
            ("salesforce_customers", {"name": "No id", "account_number": 999}),
            (ERP, {"id": "not-a-uuid", "account_number": 77}),
            (ERP, {"id": str(uuid.UUID(int=1)) + "\n"}),
            ("fx_rates", {"month": "2026-001", "rate_to_eur": True}),
            ("fx_rates", {"rate_to_eur": "n/a"}),
            ("ix_codes", {"ix_code": "one"}),
        ]
    ]
    bodies += [make_body(ledger=[{"id": "🏨" * 64, "currency": "€€€"}])]
    rng.shuffle(bodies)
    return [
        make_bundle(index, body, hour=rng.randrange(12))
        for index, body in enumerate(bodies)
    ]
