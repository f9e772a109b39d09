"""Loading raw logs from files by extension."""

import datetime as dt

import pytest
from tillroll.sources.files import load_transactions
from tillroll.sources.raw_lines import MissingColumnsError

# Made-up invoice lines with a leading-zero customer, an NA token and a US-style date.
CSV_TEXT = (
    "Country,InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Extra\n"
    'United Kingdom,536365,85123A,"HEART, WHITE",6,2010-12-01 08:26:00,2.55,017850,x\n'
    "France,C536379,D,NA,-1,12/1/2010 9:41,27.5,NA,y\n"
)


def test_csv_binds_by_header(spark, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_text(CSV_TEXT, encoding="utf-8")
    rows = load_transactions(spark, str(path)).orderBy("InvoiceNo").collect()
    assert rows[0].CustomerID == "017850" and rows[0].Description == "HEART, WHITE"
    assert rows[0].InvoiceDate == dt.datetime(2010, 12, 1, 8, 26)
    assert rows[1].InvoiceDate == dt.datetime(2010, 12, 1, 9, 41)
    assert rows[1].CustomerID is None and rows[1].Description is None and rows[1].Quantity == -1


def test_missing_and_unsupported(spark, tmp_path):
    bad = tmp_path / "bad.csv"
    bad.write_text("InvoiceNo,Price\n1,2\n", encoding="utf-8")
    with pytest.raises(MissingColumnsError) as err:
        load_transactions(spark, str(bad))
    assert err.value.missing[:2] == ["StockCode", "Description"]
    with pytest.raises(ValueError):
        load_transactions(spark, str(tmp_path / "lines.json"))
