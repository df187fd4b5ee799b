"""Typed reading of payment exports whose files differ in their headers."""

import datetime
from decimal import Decimal

from buildrisk.sources.payment_csv import read_typed_csv

COLUMNS = (("tenant", "string"), ("pe_id", "bigint"), ("quantity", "decimal(18,4)"),
           ("posting_date", "timestamp_ntz"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_files_with_columns_in_another_order(spark, tmp_path):
    # Made-up exports: other order, other spelling, a missing and an unknown column.
    (tmp_path / "a b+1.csv").write_text('tenant,pe_id,quantity,posting_date\nx,1,"1,000.5",2024-01-02\n')
    (tmp_path / "two.csv").write_text("﻿Quantity,PE_ID,Note,TENANT\n7,2,n,y\n NULL ,junk,n,z\n")
    (tmp_path / "three.csv").write_text('tenant,pe_id,quantity,posting_date\n"w\nw",3,,no date\n')
    (tmp_path / "empty.csv").write_text("")
    got = rows(read_typed_csv(spark, str(tmp_path), COLUMNS))
    assert got == sorted([
        ("x", 1, Decimal("1000.5"), datetime.datetime(2024, 1, 2)),
        ("y", 2, Decimal(7), None), ("z", None, None, None), ("w\nw", 3, None, None)], key=repr)


def test_only_empty_files(spark, tmp_path):
    (tmp_path / "one.csv").write_text("")
    out = read_typed_csv(spark, str(tmp_path), COLUMNS)
    assert out.columns == [name for name, _ in COLUMNS]
    assert out.count() == 0
