"""Tests that splitting CSV files preserves their records regardless of the split boundaries."""

import csv
import io
import random

import pytest

from loadbay.plans.purchases import import_purchases
from loadbay.plans.reviews import classify_reviews
from loadbay.plans.splitting import split_csv_files
from tests.building import make_purchase_csv, record, write_files
from tests.comparing import assert_same_rows
from tests.odd_rows import TEXTS


def parse_csv_records(text):
    return [fields for fields in csv.reader(io.StringIO(text, newline="")) if fields]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_each_part_has_header_and_complete_records(spark, tmp_path, line_end):
    rng = random.Random(8)
    texts = [*(text or "" for text in TEXTS), '"\n"\n"', "longer than a block\n" * 20]
    records = [[str(i), rng.choice(texts), rng.choice(texts)] for i in range(120)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [["id", "a,b", "c"], *records]
    )
    source = write_files(
        tmp_path / "in", {"a.csv": line_end + buffer.getvalue().removesuffix(line_end)}
    )

    n_parts = split_csv_files(spark, source, tmp_path / "out", part_bytes=100)
    part_contents = [path.read_bytes() for path in (tmp_path / "out").rglob("*.txt")]
    parts = [parse_csv_records(text.decode()) for text in part_contents]
    assert len(parts) == n_parts > 10
    max_record_length = max(len(",".join(fields)) for fields in records) + 20
    assert max(map(len, part_contents)) < 100 + 2 * max_record_length
    assert all(part[0] == ["id", "a,b", "c"] for part in parts)
    assert_same_rows([fields for part in parts for fields in part[1:]], records)


def test_split_file_is_loaded_atomically(spark, tmp_path, table):
    valid_records = [record(detail="two\nlines")] * 20
    files = {
        "good.csv": make_purchase_csv(*valid_records),
        "bad.csv": make_purchase_csv(*valid_records, record(quantity="x")),
    }
    assert (
        split_csv_files(
            spark, write_files(tmp_path / "in", files), tmp_path / "out", 300
        )
        > 4
    )
    result = import_purchases(spark, tmp_path / "out", table)
    assert (result.rows_read, result.rows_loaded) == (41, 20)


def test_split_files_can_be_read_by_header_name(spark, tmp_path):
    source = write_files(
        tmp_path / "in",
        {"a.csv": "id_review,review_str,cid\n" + '1,"so\ngood",7\n' * 30},
    )
    assert split_csv_files(spark, source, tmp_path / "parts", 100) > 1
    assert classify_reviews(spark, tmp_path / "parts", tmp_path / "flags") == 30


@pytest.mark.parametrize("text", ['a\n1\n"never closed\n2\n', '"two\nlines"\n1\n'])
def test_unclosed_quote_raises_error(spark, tmp_path, text):
    with pytest.raises(ValueError, match="a.csv leaves a quote open"):
        split_csv_files(
            spark, write_files(tmp_path / "in", {"a.csv": text}), tmp_path / "out"
        )
    assert not (tmp_path / "out").exists()
