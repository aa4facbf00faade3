"""Generate small synthetic datasets of edge-case rows for the tests.

Rows are sampled with a fixed seed from pools of nulls, near-identical strings, boundary values and
deliberately malformed text. The pools are small, which produces duplicate keys, ties and key skew.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from loadbay.definitions import RAW_LOANS_SCHEMA
from loadbay.sources.datasets import DATASETS, get_dataset_path
from tests.building import PURCHASE_HEADER, make_purchase_csv, record, write_parquet

# U+FFFD sorts before the emoji by code point, but after it in UTF-16.
TEXTS = [
    *(
        None,
        "",
        " ",
        "NA",
        "na",
        "mug",
        "Mug",
        " mug ",
        "é",
        "😀",
        "\ufffd",
        "\uffff",
        "\0",
        "#1",
    ),
    *(
        'say "hi"',
        '"',
        "a,b",
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "tab\t",
        "\\",
        '\\"',
        "\\N",
    ),
]
TIMES = [
    datetime(2021, 3, 14, 2, 30),
    *(
        datetime(2021, 11, 20, 23, 59) + timedelta(days=19 * step, minutes=step)
        for step in range(20)
    ),
]
ARRIVAL_TIMES = [
    datetime(2022, 12, 30, 23, 59, 30) + timedelta(hours=31 * step) for step in range(6)
]

_INVOICES = [None, "", "C9", *map(str, range(500, 530))]
_CODES = [None, "", "a", "😀", "\ufffd", *"AAAABBBCCD"]
_CUSTOMERS = [None, "", "7", "007", "8", "9", "10", "11", *["10007"] * 4]
_COUNTRIES = [None, "", "UK", "UK", "uk", "France "]

_VALID_PURCHASE_FIELDS = (
    _INVOICES,
    [*_CODES, "A" + " " * 40],
    [*TEXTS, "x" * 1000 + "  "],
    ["1", " +06 ", "-3", "0", "2147483647"],
    [
        "3/12/2023 2:30",
        "01/02/2023  8:5",
        "12/31/2022 23:59",
        "2/29/2024 0:00",
        "1/1/2099 0:00",
    ],
    ["2.5555", "-2.5545", ".5", "3.", " 0 ", "99999.999"],
    _CUSTOMERS,
    _COUNTRIES,
)
_INVALID_PURCHASE_FIELDS = (
    ["x" * 11, "x" * 21],
    ["x" * 21, "😀" * 30, "x" * 31],
    ["x" * 1001],
    [None, "", "NA", "6.0", "１２", "2147483648", "1\t"],
    [
        None,
        "",
        "2/30/2023 9:15",
        "1/2/23 8:05",
        "6/1/2023 24:00",
        "1/1/0000 0:00",
        "1/2/2023 8:05\n",
    ],
    [None, "", "1e2", ".", "99999.9995", "NaN"],
    ["7.0", "NA", " ", "guest"],
    ["x" * 21, "x" * 31],
)

_WORDS = [
    *"good Good goodbye not the The it. film awful ÉTÉ 😀".split(),
    *" \t\n\x0b\f\r\xa0",
]

_VALID_CHART_FIELDS = (
    [r"\N", "2021-12", "2022-01", "2022-02", "Mar 2019", "2023-05"],
    [r"\N", "1", " 2 "],
    [r"\N", "", "Ann", r"a\\tb", r"a\tb\n\r", r"\\N", '"q"'],
    ["One", "Two", "x" * 100 + " "],
    [r"\N", "1200", "0.5", "0.0000000000000000005"],
    *[[r"\N", "1", "2"]] * 6,
)
_INVALID_CHART_FIELDS = ["", "1.5", "\\", r"a\x", r"\N ", "x" * 101, "a\tb"]

_RAW_FILES = {
    "user_purchase": [
        "",
        PURCHASE_HEADER,
        make_purchase_csv(
            record(),
            record(),
            record(detail='a "b",\r\nc', customer_id=None, country=""),
        ),
        "\ufeff" + make_purchase_csv(record(quantity=None)).replace("\n", "\r\n\r\n"),
        make_purchase_csv(record(), record(quantity=""), record()[:7]),
        make_purchase_csv(record(), (*record(), "surplus"), record(unit_price="x")),
        make_purchase_csv(record()) + '502,B,6" plate,1,1/2/2023 8:05,1,7,UK\n',
        make_purchase_csv(record())
        + '502,B,"never closed,1,1/2/2023 8:05,1,7,UK\n503,B,cup,1,,1,7,UK',
        make_purchase_csv(record()) + "lone\rcr",
        'country,quantity\nUK,\n"",3',
        "quantity,quantity\n1,2\n",
        "Quantity\n1\n",
    ],
    "movie_review": [
        'cid,review_str,id_review\n007,"good, ""really""\r\nso",9999999999\n8\n9,,"",surplus\n',
        "review_id,cid,cid,\n1,2,3,4\n",
        'cid,review_str,id_review\n1,"a"b,2\n',
        "id_review,review_id\n1e-3, 5 \n",
    ],
    "loan_application": [
        'county_code,applicant_income_000s,county_name\n007,NA,"n/a"\nna,"NA "\n,"",None\n',
        "county_code\n1,2\n",
        '""\n""\n',
    ],
}


def write_edge_case_datasets(data_dir: Path) -> str:
    """Write every dataset with edge-case rows to ``data_dir`` and return the directory path."""
    rng = random.Random(5)

    def sample_rows(n: int, *pools: list) -> list[tuple]:
        rows = [tuple(map(rng.choice, pools)) for _ in range(n)]
        return rows + rows[: n // 10]

    def make_decimal_pool(*values: str) -> list[Decimal | None]:
        return [None, *map(Decimal, values)]

    quantities = [None, 0, -1, -3, 1, 1, 2, 2, 12, 2**31 - 1]
    prices = make_decimal_pool("0", "-1.5", "0.5", "0.5", "2.555", "99999.999")
    reviews = [
        None,
        "",
        " \n",
        *(" ".join(rng.choices(_WORDS, k=rng.randrange(1, 12))) for _ in range(40)),
    ]
    months = [
        None,
        "",
        "2021-11",
        "2021-12",
        "2022-01",
        "2022-03",
        "2020-13",
        "Mar 2019",
    ]
    revenues = make_decimal_pool("0", "1200", "0.5", "-0.000000000000000001")
    incomes = [
        None,
        "",
        "NA",
        "72.5",
        " 52 ",
        "0052",
        "-4",
        "0",
        "90",
        "2147483647",
        "2147483648",
    ]
    responses = sample_rows(
        40,
        [None, "", "a", "a/b", "../a", "é b.csv"],
        ARRIVAL_TIMES[:2],
        [None, 404, 200, 200],
        TEXTS,
    )
    files = [(dataset, text) for dataset, texts in _RAW_FILES.items() for text in texts]
    datasets = {
        "user_purchase": sample_rows(
            600,
            _INVOICES,
            _CODES,
            TEXTS,
            quantities,
            [None, *TIMES],
            prices,
            _CUSTOMERS,
            _COUNTRIES,
        ),
        "user_purchase_raw": _generate_raw_purchases(rng),
        "movie_review": sample_rows(
            120,
            [*_CUSTOMERS, "guest"],
            reviews,
            [None, "", "007", *map(str, range(30))],
            ARRIVAL_TIMES[:3],
        ),
        "review_label": [
            (str(review_id), review_id % 3 == 0) for review_id in range(5, 40)
        ],
        "stop_word": [("the",), ("not",), ("it",), ("don't",)],
        "chart": sample_rows(
            200,
            months,
            [None, 1, 2],
            TEXTS,
            ["One", "", None],
            revenues,
            *[[None, 1, 2]] * 6,
        ),
        "chart_line": _generate_chart_lines(rng),
        "loan_application": sample_rows(
            150,
            *[[None, "007", "7"]] * (len(RAW_LOANS_SCHEMA.names) - 2),
            TEXTS,
            incomes,
        ),
        "raw_file": [
            (i, name, "same.csv", ARRIVAL_TIMES[0], text)
            for i, (name, text) in enumerate(files)
        ],
        "download": [
            (i, "https://host.invalid/file", *response)
            for i, response in enumerate(responses)
        ],
    }
    return _write_datasets(data_dir, datasets)


def write_empty_datasets(data_dir: Path) -> str:
    """Write every dataset with no rows to ``data_dir`` and return the directory path."""
    return _write_datasets(data_dir, dict.fromkeys(DATASETS, ()))


def _generate_raw_purchases(rng: random.Random) -> list[tuple]:
    """Generate rows for six valid files, one file per invalid value, a redelivered file and a near-duplicate file."""

    def make_valid_record() -> list:
        return [rng.choice(pool) for pool in _VALID_PURCHASE_FIELDS]

    files = [[make_valid_record() for _ in range(30)] for _ in range(6)]
    for column, invalid_values in zip(
        PURCHASE_HEADER.split(","), _INVALID_PURCHASE_FIELDS
    ):
        files += [
            [make_valid_record(), record(**{column: value})] for value in invalid_values
        ]
    files += [files[0][::-1], files[1] + files[1][:1]]
    return [
        (*fields, file_id, ARRIVAL_TIMES[file_id * 5 % len(ARRIVAL_TIMES)])
        for file_id, records in enumerate(files)
        for fields in records
    ]


def _generate_chart_lines(rng: random.Random) -> list[tuple]:
    """Generate lines for three valid files and one file with each invalid value in each column type."""

    def make_line(invalid_index: int | None = None, invalid_value: str = "") -> str:
        return "\t".join(
            invalid_value if i == invalid_index else rng.choice(pool)
            for i, pool in enumerate(_VALID_CHART_FIELDS)
        )

    files = [[make_line() for _ in range(20)] for _ in range(3)]
    files.append(
        [
            "",
            make_line(),
            *(make_line(i, value) for i in range(5) for value in _INVALID_CHART_FIELDS),
        ]
    )
    return [
        (file_id, i + 1, text)
        for file_id, lines in enumerate(files)
        for i, text in enumerate(lines)
    ]


def _write_datasets(data_dir: Path, datasets: dict) -> str:
    for name, rows in datasets.items():
        write_parquet(
            Path(get_dataset_path(data_dir, name)), DATASETS[name].schema, rows
        )
    return str(data_dir)
