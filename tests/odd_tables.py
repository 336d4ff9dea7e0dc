"""Small versions of the standard tables with edge-case values. All data, including corrupted text, is synthetic."""

import random
from datetime import timedelta

from tests.support import INF, NAN, add_file, at, line
from tillscope.sources.tables import HEALTH_FEATURES

PRODUCTS = [
    "cable",
    "Cable",
    "cable ",
    "",
    "NA",
    "pantalla 13\N{RIGHT DOUBLE QUOTATION MARK}",
    'a,"b"',
    "x\r\ny\\",
]
PRODUCTS += [
    "t\N{LATIN SMALL LETTER O WITH ACUTE}ner",
    "to\N{COMBINING ACUTE ACCENT}ner",
]
PRODUCTS += ["\N{FULLWIDTH TILDE}", "\N{ELECTRIC PLUG}"]
DOUBLES = [None, NAN, INF, -INF, 0.0, -0.0, -0.1, -1.0]
NUMBER_TEXTS = [
    "",
    " NA ",
    "null",
    "None",
    "nan",
    "inf",
    "dos",
    "1,5",
    "$3",
    "1.",
    ".5",
    ".",
    "+2",
    "-0",
    "2e1",
]
NUMBER_TEXTS += ["1e999", " 7 ", "7\t", "0077", "77.7", "-77.7", "1d", "0x10"]
ID_TEXTS = [*NUMBER_TEXTS, "9007199254740993.9", "9223372036854775808"]
DATE_TEXTS = [
    "",
    "N/A",
    "31/01/2025",
    "2025-02-30",
    "2024-02-29",
    " 2025-03-01 ",
    "2025-3-1",
    "2025-03-01T10:00:00",
]
DATE_TEXTS += [
    "2025-03-01 24:00:00",
    "2025-03-01 10:00:60",
    "0000-01-01",
    "0001-01-01",
    "2024-09-08 00:30:00",
]
# The second value falls in a daylight saving time gap in the test time zone.
TIMES = [
    None,
    at("2024-09-08 00:30"),
    at("2025-07-01"),
    at("2025-06-30 23:59:59.999999"),
    at("2025-01-01"),
]
TIMES += [at("0205-03-01")]
EXPORT_HEADERS = [
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country",
    'CustomerID,"InvoiceDate",UnitPrice,InvoiceNo,Quantity,Nota,Quantity',
    "InvoiceNo,InvoiceDate,CustomerID,Quantity",
    "InvoiceNo,InvoiceDate,CustomerID",
    "invoiceno, InvoiceDate,CustomerID",
    'Invoice"No,InvoiceDate,CustomerID',
]
SHEET_HEADERS = [
    "Delivery,TIEMPO_ENTREGA,ads,AD,Ventas,age",
    " edad,edades,SALES,sales",
    "fila,,Edad",
    'edad,"ads',
]


def write_edge_case_tables(data_dir):
    """Write each standard table as three files."""
    rng = _EdgeCaseRandom(7)
    tables = {
        "invoice_lines": _invoice_lines(rng),
        "invoice_uploads": [
            {"upload_id": number, **_raw_sale(rng)} for number in range(400)
        ],
        "invoice_files": _csv_files(
            rng, EXPORT_HEADERS, lambda column: _export_cell(rng, column)
        ),
        "metric_files": _csv_files(rng, SHEET_HEADERS, lambda _: _sheet_cell(rng)),
        "people": [_person(rng, number) for number in range(120)],
        "health_survey": [_response(rng, number) for number in range(300)],
        "store_metrics": _with_duplicates(
            rng, [_record(rng, number) for number in range(400)]
        ),
        "embeddings": _embeddings(rng),
        "lineitem": [_order_line(rng) for _ in range(200)],
        "orders": [
            {"o_orderkey": n, "o_custkey": rng.odd(n % 9), "o_orderdate": rng.time()}
            for n in range(40)
        ],
        "part": [
            {"p_partkey": key, "p_retailprice": rng.odd(key + 0.5, DOUBLES, 0.3)}
            for key in range(20)
        ],
    }
    for name, records in tables.items():
        rng.shuffle(records)
        for part in range(3):
            add_file(data_dir, name, records[part::3])
    return str(data_dir)


class _EdgeCaseRandom(random.Random):
    def odd(self, default, edge_cases=(None,), chance=0.1):
        return self.choice(edge_cases) if self.random() < chance else default

    def time(self):
        return self.odd(
            at("2024-08-01") + timedelta(minutes=self.randrange(400 * 24 * 60)), TIMES
        )


def _with_duplicates(rng, records):
    """Duplicate a sample of rows and add skew by repeating the first row to fill about a third of the table."""
    return records + rng.sample(records, 30) + records[:1] * (len(records) // 2)


def _invoice_lines(rng):
    lines = [line(0, "cable", 2**62 + 1, "2025-03-01 10:00:00.000001", unit_price=2.5)]
    for invoice_no in range(1, 1900):
        sold_at = rng.time()
        customer_id = rng.odd(rng.randrange(300), [-5], 0.33)
        products = rng.odd(
            rng.sample(PRODUCTS, rng.choice([1, 1, 2])),
            [PRODUCTS[:4], PRODUCTS[8:]],
            0.05,
        )
        if invoice_no % 600 == 0:
            products = [
                *PRODUCTS[:3],
                *(f"spare {rng.randrange(150)}" for _ in range(170)),
            ]
        for product in products:
            lines.append(
                line(
                    rng.odd(invoice_no, chance=0.02),
                    rng.odd(product, chance=0.02),
                    rng.odd(customer_id, [None, 1], 0.05),
                    quantity=rng.odd(rng.randrange(1, 9), [None, 0, -2], 0.05),
                    unit_price=rng.odd(rng.randrange(1, 2000) / 4, DOUBLES, 0.05),
                    country=rng.odd(
                        ["Norte", "Sur"][invoice_no % 2], [None, "NORTE", ""]
                    ),
                    invoice_date=rng.odd(sold_at, [rng.time()]),
                    loaded_at=(sold_at or at("2025-01-01"))
                    + timedelta(days=rng.odd(0, [7, 8, 45])),
                )
            )
    return _with_duplicates(rng, lines)


def _order_line(rng):
    order_key = rng.randrange(45)
    part_key = rng.odd(rng.randrange(22))
    return {
        "l_orderkey": order_key,
        "l_partkey": part_key,
        "l_quantity": rng.odd(2.0, DOUBLES),
        "l_extendedprice": order_key * 1.5 + (part_key or 0),
        "l_discount": order_key % 7 / 100,
        "l_tax": 0.0,
        "l_returnflag": ["A", "a", "", None][order_key % 4],
    }


def _raw_sale(rng):
    return {
        "invoice_no": rng.odd(str(rng.randrange(60)), [None, "NA", " 7 ", "C7"]),
        "stock_code": rng.odd("S1", [None, " N/A", " s "]),
        "description": rng.choice(PRODUCTS),
        "quantity": rng.odd("2", [None, *NUMBER_TEXTS], 0.3),
        "invoice_date": rng.odd(
            f"2025-01-{rng.randrange(10, 29)} 23:00:00", [None, *DATE_TEXTS], 0.3
        ),
        "unit_price": rng.odd("9.75", [None, *NUMBER_TEXTS], 0.3),
        "customer_id": rng.odd(str(rng.randrange(20)), [None, *ID_TEXTS], 0.3),
        "country": rng.odd("Norte", [None, "NULL", "na"]),
    }


def _export_cell(rng, column):
    values_by_column = {
        key.replace("_", ""): value for key, value in _raw_sale(rng).items()
    }
    return values_by_column.get(column.strip('" ').lower()) or ""


def _sheet_cell(rng):
    return rng.odd(str(rng.randrange(200) / 4), NUMBER_TEXTS)


def _csv_files(rng, headers, make_cell):
    def maybe_quote(text):
        return (
            '"' + text.replace('"', '""') + '"'
            if rng.random() < (0.8 if "," in text else 0.1)
            else text
        )

    contents = [
        None,
        "",
        "\n\r\n",
        "\N{BYTE ORDER MARK}",
        headers[0],
        f"{headers[0]}\n1,2",
    ]
    for number in range(24):
        header, line_sep = headers[number % len(headers)], rng.choice(["\n", "\r\n"])
        row_count = rng.randrange(30) if number else 2100
        lines = [
            ",".join(maybe_quote(make_cell(column)) for column in header.split(","))
            for _ in range(row_count)
        ]
        lines = [
            rng.odd(text, ["", " ", f"{text},", f'{text}"', f"{text}\r"])
            for text in lines
        ]
        prefix = rng.choice(["", "\N{BYTE ORDER MARK}"])
        suffix = rng.choice(["", line_sep])
        contents.append(prefix + line_sep.join([header, *lines]) + suffix)
    files = [
        (f"file-{number % 20}.csv", content) for number, content in enumerate(contents)
    ]
    files += [*files[:2], *files[7:10], ("renamed.csv", contents[8])]
    return [
        {
            "file_id": number,
            "file_name": name,
            "arrived_at": at("2025-02-01"),
            "content": content,
        }
        for number, (name, content) in enumerate(files)
    ]


def _person(rng, number):
    return {
        "person_id": 3 * number - 50,
        "customer_id": rng.odd(rng.randrange(60), [None, 9999]),
        "nombre": rng.odd("Ana", [None, "NA", ""]),
        "edad": rng.odd(float(rng.randrange(18, 80)), DOUBLES, 0.2),
        "genero": rng.odd(
            rng.choice(["Mujer", "Hombre"]),
            [None, "MUJER", "Mujer ", "", "NA", "a.`b", "Él"],
            0.3,
        ),
        "ingresos": rng.odd(
            rng.randrange(300000) / 100,
            [*DOUBLES, 800.0, 1000.0, 1500.0, 1800.0, 3000.0, 9e4],
            0.4,
        ),
        "registered_at": rng.time(),
    }


def _response(rng, number):
    label = rng.choice([0, 0, 1, 7])
    latent_factor = rng.randrange(20)
    answers = {
        name: rng.odd(
            rng.randrange(10 + 5 * i) + latent_factor * (i % 3) + label * (i % 2),
            [None, -1],
            0.02,
        )
        for i, name in enumerate(HEALTH_FEATURES)
    }
    constants = {"horas_estudio": 3, "consumo_alcohol": 0}
    return {
        "response_id": number,
        **answers,
        **constants,
        "diagnostico": rng.odd(label),
        "submitted_at": rng.time(),
    }


def _record(rng, number):
    store_id = (
        rng.odd(rng.choice([1, 1, 2, 3, 4]), [None, 100 + number]) if number else 1
    )
    return {
        "record_id": number,
        "store_id": store_id,
        "recorded_at": rng.time(),
        "delivery": 1.0,
        "tiempo_entrega": rng.odd(30 + rng.randrange(100) / 10, [*DOUBLES, 400.0], 0.2),
        "ads": rng.odd(
            0.1 if store_id == 2 else rng.randrange(90) / 10,
            DOUBLES[:4] if store_id == 2 else DOUBLES,
        ),
        "ventas": (
            None
            if store_id == 4
            else rng.odd(
                0.7 if store_id == 3 else rng.randrange(-50, 400) / 10, DOUBLES[:4]
            )
        ),
        "age": 1.0,
        "edad": rng.odd(rng.randrange(180, 460) / 10, [*DOUBLES, 130.0]),
    }


def _embeddings(rng):
    vectors = [
        [1.0] + [rng.gauss(number % 3, 1 + axis / 8) for axis in range(63)]
        for number in range(90)
    ]
    labelled = [(vector, number % 3) for number, vector in enumerate(vectors)]
    labelled += [labelled[0]] * 40 + [
        (vectors[0], 1),
        (vectors[1], 9),
        (vectors[2], None),
    ]
    labelled += [
        (invalid, 0)
        for invalid in (None, [], vectors[0][1:], [NAN] * 64, [None, *vectors[0][1:]])
    ]
    return [
        {"vec_id": number, "embedding": vector, "label": label}
        for number, (vector, label) in enumerate(labelled)
    ]
