from datetime import date
from pathlib import Path

import pytest

from riskmart import catalog
from riskmart.queries.stores import monthly_schema_merge
from riskmart.sources.extracts import read_csv, read_extracts
from tests.support import make_source_df, write_source_file

MAY, JUNE, JULY = (date(2024, month, 1) for month in (5, 6, 7))


def get_data_file_mtimes(mart):
    return {
        path: path.stat().st_mtime_ns for path in Path(mart.root).rglob("*.parquet")
    }


def collect_statuses(report):
    return [row.status for row in report.orderBy("snapshot_date").collect()]


@pytest.fixture
def ledger_only(spark):
    rows = [
        {"loan_id": "x", "customer_id": "a", "snapshot_date": str(month)}
        for month in (MAY, JUNE, JUNE)
    ]
    return {catalog.LEDGER: make_source_df(spark, catalog.LEDGER, rows)}


def test_reads_csv_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "customer_attributes.csv").write_bytes(
        b"Customer_ID,Name,Age,SSN,Occupation,snapshot_date\r\na,,30,,Writer,2024-06-01\r\n"
    )
    assert read_csv(spark, str(tmp_path), catalog.ATTRIBUTES).first() == (
        "a",
        None,
        "30",
        None,
        "Writer",
        "2024-06-01",
    )


@pytest.mark.parametrize("file_format", ["csv", "single-line-csv"])
def test_csv_without_multiline_values_is_split_into_multiple_partitions(
    spark, tmp_path, file_format
):
    lines = [f"c{i},,30,,Writer,2024-06-01\n" for i in range(1000)]
    header = "customer_id,name,age,ssn,occupation,snapshot_date\n"
    (tmp_path / "customer_attributes.csv").write_text(header + "".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    (df,) = read_extracts(
        session, str(tmp_path), file_format, [catalog.ATTRIBUTES]
    ).values()
    assert df.rdd.getNumPartitions() > 1 and df.distinct().count() == len(lines)


def test_schema_merge_handles_thousands_of_loan_type_columns(spark, tmp_path):
    # Synthetic list of invalid loan types.
    invalid_loan_types = ",".join(f"x{i}" for i in range(5001))
    monthly_loan_types = [
        (MAY, invalid_loan_types),
        (MAY, "x1"),
        (JUNE, "x1, Auto Loan"),
        (JUNE, None),
    ]
    rows = [
        {"customer_id": "a", "snapshot_date": str(month), "type_of_loan": loan_types}
        for month, loan_types in monthly_loan_types
    ]
    write_source_file(
        tmp_path / "customer_financials.parquet", catalog.FINANCIALS, rows
    )
    column_stats = {
        row[:2]: row[2:] for row in monthly_schema_merge(spark, str(tmp_path)).collect()
    }
    assert len(column_stats) == 2 * 5002
    assert [
        column_stats[MAY, f"loan_{name}"] for name in ("x1", "x5000", "auto_loan")
    ] == [(2, 0, 0), (1, 1, 0), (0, 0, 2)]
    assert [column_stats[JUNE, f"loan_{name}"] for name in ("x1", "x5000")] == [
        (1, 1, 0),
        (0, 0, 2),
    ]


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    (tmp_path / "customer_attributes.csv").write_text(
        "name,customer_id,age,ssn,occupation,snapshot_date\nx,a,,,,\n"
    )
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), catalog.ATTRIBUTES).collect()
