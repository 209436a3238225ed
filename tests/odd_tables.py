"""Synthetic edge-case tables that are far dirtier than the sample data.

Values come from low-cardinality domains, so duplicate and conflicting keys are common. One hot key
holds a third of the rows, correction chains contain forks and cycles, and messages arrive less
than a second apart.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from rowferry.queries.tables import SCHEMAS
from tests.helpers import arrow_table

# Falls in the hour skipped by the daylight saving transition in the test time zone.
_DST_GAP_TIMESTAMP = datetime(2023, 3, 26, 2, 30)
_HIGH_DATE = datetime(9999, 12, 31)
_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "Ann",
    "ANN",
    "Ann  ",
    "An",
    " Ann",
    "Åsa",
    "😀~",
    "\uffee",
]
_TEXTS += ["a,b", 'q"\\', '""', "x\r\ny", "x\r", "\ry", "#", "\\N"]
_AMOUNTS = [None, "0", "0.5", "-12", "-0.01", "1234567.5", "99.99", "100"]
_DATES = [
    None,
    date(1900, 1, 31),
    date(2009, 12, 31),
    date(2010, 1, 1),
    date(2020, 2, 29),
]
_PERIODS = [
    date(2021, 12, 31),
    date(2021, 12, 31),
    date(2021, 6, 30),
    date(2020, 2, 29),
]
_TAX_IDS = [
    *(
        None,
        "",
        "NOTIN",
        "NO TIN",
        "notin",
        "😀12B",
        "800000001",
        "800000001",
        "8000.00-002",
    ),
    *(
        "NL 8000.00.001 B01",
        "800000002B01",
        "800000003V1",
        "800000004L01",
        "00800000005",
    ),
    *(
        "RSIN 800000003",
        "800000001.0",
        "1234567.0",
        "800000001(X)",
        "NB800000001B01",
        "001234567",
    ),
    *(
        "01234567",
        "1234567",
        "800000001FU:12",
        "123456789",
        "123456789NL",
        "1234B678B01234B",
    ),
    *("800000004", "800000005", "800000003", "800000001\n", "RS IN1234567"),
]
_SCRIPT_FRAGMENTS = [
    *("'", "'", '"', "''", "--", "/*", "*/", "-", "/", "*", "\\", "$1", "é", "😀", " "),
    *(
        " ",
        " ",
        " ",
        " ",
        "  ",
        "\t",
        "\n",
        "\r\n",
        "\r",
        "\v",
        "(",
        ")",
        ")",
        ")",
        ",",
        ";",
        ".",
        "_",
    ),
    *(
        "sel",
        "SEL ",
        "x",
        "1",
        "qualify",
        "DATE '2020-01-01'",
        "date",
        "INTERVAL '7' day",
        "or ",
    ),
    *(
        "interval'2'\nMONTH",
        "INTERVAL '5' SECOND",
        "collect  stats",
        "BYTEINT",
        "timestamp(6)",
    ),
    *(
        "zeroifnull(",
        "NULLIFZERO (",
        "nvl(a,",
        "INDEX(b, ",
        "primary ",
        "SQLCODE = -803",
        "sysdate",
    ),
    *(
        "sqlcode=100",
        "SQLCODE =",
        "Create Procedure ",
        "replace\nprocedure ",
        "current_date",
    ),
    *(
        "from s.t",
        " JOIN S.Order ",
        "into",
        " call a.b",
        " call c ",
        " procedure a.b ",
        " procedure c ",
    ),
]
_PROCEDURE_FRAGMENTS = [
    *(
        "'",
        '"',
        "-- x",
        "/*",
        "*/",
        "/* end; */",
        "';'",
        "(",
        ")",
        ";",
        ";",
        "x",
        "é",
        "\n",
        "\r\n",
    ),
    *(
        "BEGIN",
        "begin",
        "END",
        "end;",
        "END IF;",
        "end\tcase",
        "CASE",
        "BEGIN TRANSACTION;",
        "END TRANSACTION;",
    ),
    *(
        "EXCEPTION WHEN OTHERS THEN",
        "handler for error",
        "HANDLER FOR DUPLICATE_KEY",
        "raise exception 'a'",
    ),
    *(
        "select sqlstate into v ;",
        "SQLSTATE='42000'",
        "sqlstate = 'U0000'",
        "SQLSTATE='u0000'",
        "SQLSTATE='42000''x'",
    ),
    *(
        "DECLARE c CURSOR FOR x;",
        "declare D cursor",
        "DECLARE done",
        "FETCH c INTO x;",
        "fetch d",
        "FETCH FIRST",
    ),
    *("IF SQLCODE=100 THEN", "IF NOT FOUND THEN"),
    *("FETCH C; if(sqlcode <> 0)then", "fetch c;IF SQLSTATE = '02000' THEN"),
    *(
        "HANDLER FOR NOT FOUND",
        "HANDLER FOR NOT FOUND BEGIN",
        "SQLCODE",
        "SQLCODE = -803",
        "bt",
        "DEL",
        "format",
    ),
    *(
        "top 5",
        "SAMPLE",
        "7",
        "DATEDIFF(",
        "day",
        "csum",
        "FOR a AS b CURSOR",
        "on error",
        "primary",
        "index",
    ),
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write one Parquet file per table."""
    rng = random.Random(seed)
    tables = {
        **_generate_employee_tables(rng),
        **_generate_filing_tables(rng),
        **_generate_register_tables(rng),
    }
    tables.update(
        catalog_columns=_generate_catalog(rng), sql_scripts=_generate_scripts(rng)
    )
    tables.update(procedure_scripts=_generate_procedures(random.Random(seed)))
    output_dir.mkdir()
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet")


def _sample_row(rng: random.Random, **domains: list) -> dict:
    return {name: rng.choice(values) for name, values in domains.items()}


def _add_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _generate_employee_tables(rng: random.Random) -> dict:
    amounts = [amount and Decimal(amount) for amount in _AMOUNTS]
    domains = {
        **dict.fromkeys(("firstnme", "midinit", "lastname", "job", "sex"), _TEXTS),
        **dict.fromkeys(("hiredate", "birthdate"), _DATES),
        **dict.fromkeys(("salary", "bonus", "comm"), amounts),
        "empno": [
            None,
            "",
            "0",
            " 07 ",
            "07",
            "😀1",
            *["0000000042"] * 40,
            *map("{:09d}".format, range(70)),
        ],
        "workdept": [None, "", "A00", "a00", "B01"],
        "phoneno": [None, *map(str, range(2000))],
        "edlevel": [None, 0, 12, -1],
    }
    source = _add_duplicates(rng, [_sample_row(rng, **domains) for _ in range(120)])
    target = [_sample_row(rng, **domains) for _ in range(10)]
    for row in rng.sample(source, 125):
        overrides = _sample_row(
            rng, **dict(rng.sample(sorted(domains.items()), rng.choice([0, 0, 1, 3])))
        )
        comm_delta = Decimal(rng.choice(["0"] * 8 + ["0.001", "-0.009", "0.01"]))
        target.append(
            {**row, "comm": row["comm"] and row["comm"] + comm_delta, **overrides}
        )
    return {"employee_source": source, "employee_target": _add_duplicates(rng, target)}


def _generate_filing_tables(rng: random.Random) -> dict:
    def sample_staged_at(batch_id: int) -> datetime:
        return datetime(2020 + batch_id, 3, 1) + timedelta(
            days=rng.choice([0, 0, 0, 400])
        )

    def vary_missing_sender(message: dict) -> dict:
        return {**message, "sender_id": message["sender_id"] or rng.choice([None, ""])}

    messages = [
        _sample_row(
            rng,
            message_ref=[f"M{i}" for i in range(25)],
            sender_id=["", "", "", " ", "800000001"],
            country=["DE", "DE", "DE", "AT", "NL", "NL"],
            batch_id=range(5),
        )
        for _ in range(90)
    ]
    received_times = [
        _DST_GAP_TIMESTAMP + timedelta(milliseconds=500 * step) for step in range(14)
    ]
    received_times += [
        datetime(2021, 1, 1),
        datetime(2023, 1, 1),
        datetime(2023, 2, 21),
        datetime(2024, 1, 1),
    ]
    sent_texts = [
        None,
        "",
        "2023-03-26 02:30:00",
        " 2020-02-29 ",
        "2021-02-29",
        "0000-01-01",
        "0001-01-01",
    ]
    sent_texts += [
        "2020-01-01 24:00:00",
        "2020-01-01T10:00:00",
        "2020-1-1",
        "2020-01-01\n",
        "1582-10-10",
    ]
    headers = [
        {
            **vary_missing_sender(message),
            **_sample_row(
                rng,
                report_period=_PERIODS,
                received_at=received_times,
                sent_text=sent_texts,
            ),
            **_sample_row(rng, message_type=[None, "NEW", "CORRECTION", "correction"]),
            "message_id": 1000 - i,
            "staged_at": sample_staged_at(message["batch_id"]),
        }
        for i, message in enumerate(_add_duplicates(rng, messages[5:]))
    ]
    tins = [None, "NOTIN", "800000001", "800000001", "800000001", "T2"]
    bodies = [
        {**rng.choice(messages), **_sample_row(rng, body_id=range(60), entity_tin=tins)}
        for _ in range(150)
    ]
    approvals = [
        {
            **vary_missing_sender(body),
            **_sample_row(rng, process_flag=["Y", "Y", "Y", "Y", "N", "y", None]),
        }
        for body in rng.choices(bodies, k=350)
    ]
    doc_refs = [f"D{i}" for i in range(20)] + ["D0"] * 8

    def generate_documents(count: int, **domains: list) -> list:
        return [
            {
                **vary_missing_sender(body),
                **_sample_row(
                    rng,
                    op_type="IIIIAADX",
                    doc_type=[f"OECD{n}" for n in (0, 1, 1, 1, 2, 2, 3)],
                ),
                **_sample_row(
                    rng,
                    doc_ref=doc_refs,
                    corr_doc_ref=[None, None, "", "gone", *doc_refs],
                ),
                **_sample_row(rng, **domains),
                "seq_id": i,
                "staged_at": sample_staged_at(body["batch_id"]),
            }
            for i, body in enumerate(rng.choices(bodies, k=count))
        ]

    countries = [None, None, "", "NL", "NL", "UK", "GB", "BE"]
    amount_domains = dict.fromkeys(
        ("revenue", "profit", "tax_paid"),
        [amount and Decimal(amount) for amount in _AMOUNTS],
    )
    entities = generate_documents(300, issued_by=countries)
    summaries = generate_documents(
        250,
        report_id=[1, 2],
        res_country=countries,
        currency=[None, "", "EUR"],
        employees=[None, 0, 3],
        **amount_domains,
    )
    summaries += [
        {**row, "seq_id": 1000 + i, **_sample_row(rng, res_country=countries)}
        for i, row in enumerate(summaries[:60])
    ]
    names = [
        {
            **row,
            "seq_id": i,
            **_sample_row(rng, name_no=[None, 1, 1, 5], name=[None, "", "A", "A", "B"]),
        }
        for i, row in enumerate(rng.choices(entities, k=300) + entities[:1] * 100)
    ]
    members = [
        {
            **vary_missing_sender(row),
            **_sample_row(
                rng,
                member_id=range(30),
                tin=_TAX_IDS,
                issued_by=countries,
                res_country=countries,
            ),
            **_sample_row(rng, member_name=[*_TEXTS, "\tA long name B.V. "]),
            "seq_id": i**2,
        }
        for i, row in enumerate(rng.choices(summaries, k=900) + summaries[:1] * 400)
    ]
    feeds = {
        "entity_feed": entities,
        "entity_names": names,
        "summary_feed": summaries,
        "member_feed": members,
    }
    feeds_with_duplicates = {
        name: _add_duplicates(rng, rows) for name, rows in feeds.items()
    }
    return {
        "message_headers": headers,
        "message_approvals": approvals,
        **feeds_with_duplicates,
    }


def _generate_register_tables(rng: random.Random) -> dict:
    dates = [date(2019, 1, 1), *_PERIODS, date(2022, 1, 1)]
    records = [
        {
            **_sample_row(
                rng,
                kind=["PARTY", "LINK", "DOSSIER", "ADDRESS"],
                name=[None, "", "P", "Q", "R"],
            ),
            **_sample_row(
                rng,
                tax_no=[None, 800000001, *range(800000001, 800000006)],
                code=[None, "a", "b"],
            ),
            **_sample_row(
                rng, dossier_no=[None, 1, 1, 2, 3], address_id=[None, *range(25)]
            ),
            **_sample_row(
                rng, valid_from=dates, valid_to=[None, *dates, *[_HIGH_DATE.date()] * 4]
            ),
            **_sample_row(
                rng,
                retired_at=[_HIGH_DATE] * 6 + [_DST_GAP_TIMESTAMP],
                recorded_at=[_DST_GAP_TIMESTAMP],
            ),
            "record_id": i,
        }
        for i in range(120)
    ]
    addresses = [
        {
            **_sample_row(
                rng, street=_TEXTS, house_no=[None, 1], house_suffix=[None, "", "a b"]
            ),
            **_sample_row(
                rng, postcode=[None, "", "  ", "1234 ab"], city=[None, "", "C"]
            ),
            **_sample_row(
                rng,
                location_code=[None, 0, -1, 4999, 5000, 6030],
                recorded_at=[_DST_GAP_TIMESTAMP],
            ),
            "address_id": i,
        }
        for i in range(22)
    ]
    return {"tax_registers": records, "addresses": addresses}


def _generate_catalog(rng: random.Random) -> list:
    columns = {}
    for _ in range(170):
        column_key = _sample_row(
            rng,
            side=["source", "target"],
            schema_name=["S", "S.t", "SYSX", "sysx", "R", "Q"],
            table_name=[
                "order",
                "Order",
                "ORDER",
                "oRDER",
                "user_temp",
                "userXtemp",
                'a,"b"',
                "t",
                "t.t",
            ],
            column_name=[
                "id",
                "ID",
                "midinit",
                "name",
                "a, b",
                " ",
                "zip code",
                "x\ny",
                "no",
            ],
        )
        columns[tuple(column_key.values())] = column_key | _sample_row(
            rng,
            column_no=[0, 1, 2],
            type_name=[
                None,
                "char",
                "CHARACTER ",
                "NUMERIC",
                "DECIMAL",
                "DECIMAL",
                "VARCHAR2",
                "DATE",
            ],
            type_length=[None, 0, 9, 12],
            type_scale=[None, 0, 2],
        )
    return list(columns.values())


def _generate_scripts(rng: random.Random) -> list:
    texts = [None, "", " \n", "sel 1;", "sel 'a;", "x; -- y"]
    texts += [
        "".join(rng.choices(_SCRIPT_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(1500)
    ]
    path_templates = [
        "tera/a{}.sql",
        "Tera{}.txt",
        "a/db2_{}.sql",
        "b c/{}.bteq",
        "{}.SQL",
        "{}.md",
    ]
    return [
        {
            "script_path": rng.choice(path_templates).format(i),
            "script_text": text,
            "modified_at": _DST_GAP_TIMESTAMP,
        }
        for i, text in enumerate(texts)
    ]


def _generate_procedures(rng: random.Random) -> list:
    bodies = (
        " ".join(rng.choices(_PROCEDURE_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(1500)
    )
    return [
        {
            "script_id": i,
            "script_path": f"{i}.spl",
            "script_text": text,
            "modified_at": _DST_GAP_TIMESTAMP,
        }
        for i, text in enumerate(
            [None, "", *(f"CREATE PROCEDURE p {body}" for body in bodies)]
        )
    ]
