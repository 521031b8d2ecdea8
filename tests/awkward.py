"""Small source datasets covering the edge cases that the schemas allow.

All values, including names and identity numbers, are synthetic, and many strings are
intentionally malformed.
"""

from __future__ import annotations

import math
import random
from datetime import date
from pathlib import Path

from riskmart import catalog
from riskmart.functions.cleaning import FINANCIAL_RULES
from riskmart.periods import add_months, month_range
from riskmart.sources.extracts import SOURCE_SCHEMAS
from tests.support import write_source_file

CUSTOMERS = ["hot"] * 6 + ["a", "A", " a", "", "b", "c", "d", "é", "e", "f"]
APPLICATION_MONTHS = ["2023-09-01", "2023-12-01", "2024-06-01"]
BAD_DATES = [
    None,
    "",
    "2024-02-30",
    "2024/06/01",
    "2024-06-15",
    " 2024-06-01",
    "2024-06-01\n",
    "2024-6-1",
]
NUMBERS = [
    None,
    "",
    "_",
    "__10000__",
    "n/a",
    "NaN",
    "1,250.00",
    "1e99",
    "0",
    "-0",
    "3",
    " 4.0 ",
    "+7",
    "-3",
    "12_",
    "1_2",
    "15",
    "16",
    "-16",
    "40.9",
    "51",
    ".5",
    "2e1",
    "1000.5",
    "3\t",
    "2147483648",
    "-2147483648",
    "٣",
]
HISTORIES = [
    None,
    "NA",
    "3 Years",
    "11 Months",
    "2 Years and 11\tMonths",
    "1 years and 12 Months",
    "99999999999 Years",
]
LOAN_TYPE_LISTS = [
    None,
    "",
    "Auto Loan",
    "AUTO LOAN, and auto loan",
    "Not Specified, Credit-Builder Loan,and Standard Loan",
    " Payday Loan\xa0,,and,",
    "home_equity-loan",
    "Prêt 💶",
    ", ".join(["Student Loan"] * 300),
]


def _maybe_corrupt_date(rng: random.Random, month: str) -> str | None:
    return rng.choice(BAD_DATES) if rng.random() < 0.1 else month


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 8)
    rng.shuffle(rows)
    return rows


def ledger(seed: int = 1) -> list[dict]:
    rng = random.Random(seed)
    rows = []
    for i in range(30):
        start = date.fromisoformat(APPLICATION_MONTHS[i % 3])
        for installment in (0, 1, 6, 6, 10):
            rows.append(
                {
                    "loan_id": f"loan-{i}",
                    "customer_id": CUSTOMERS[i % len(CUSTOMERS)],
                    "loan_start_date": _maybe_corrupt_date(rng, start.isoformat()),
                    "tenure": rng.choice(NUMBERS),
                    "installment_num": rng.choice(
                        [str(installment)] * 6 + [f"{installment}.7", None, "x", "-1"]
                    ),
                    "loan_amt": rng.choice(NUMBERS),
                    "due_amt": rng.choice(["50", "50", "50", "0.1", "0", "-50", None]),
                    "paid_amt": rng.choice(NUMBERS),
                    "overdue_amt": rng.choice(
                        ["0", "0", "50", "51", "0.3", "200", "-50", "n/a"]
                    ),
                    "balance": rng.choice(NUMBERS),
                    "snapshot_date": _maybe_corrupt_date(
                        rng, add_months(start, installment).isoformat()
                    ),
                }
            )
    return _add_duplicates(rng, rows)


def attributes() -> list[dict]:
    rng = random.Random(2)
    names = [
        None,
        "",
        "123",
        ' "Al" O\'Neil-Smith, Jr. ',
        "Zoë\tB",
        "back\\slash",
        "two\nlines",
        "x" * 5000,
    ]
    occupations = [
        None,
        "",
        "___",
        "Media_Manager",
        " LAWYER ",
        "_Doctor_",
        "Entrepreneur",
        "Enterpreneur",
        "Pilot",
    ]
    rows = [
        {
            "customer_id": rng.choice(CUSTOMERS),
            "name": rng.choice(names),
            "age": rng.choice([*NUMBERS, "120", "121", "-28_"]),
            "ssn": rng.choice(
                [None, "000-12-3456", "000-12-3456\n", "#F%$", "٠٠٠-12-3456"]
            ),
            "occupation": rng.choice(occupations),
            "snapshot_date": _maybe_corrupt_date(rng, rng.choice(APPLICATION_MONTHS)),
        }
        for _ in range(48)
    ]
    return _add_duplicates(rng, rows)


def financials() -> list[dict]:
    rng = random.Random(3)
    rows = [
        {
            "customer_id": rng.choice(CUSTOMERS),
            **{name: rng.choice(NUMBERS) for name in FINANCIAL_RULES},
            "type_of_loan": rng.choice(LOAN_TYPE_LISTS),
            "credit_history_age": rng.choice(HISTORIES),
            "credit_mix": rng.choice([None, "_", "Good", "good", "Standard", "Bad"]),
            "payment_of_min_amount": rng.choice([None, "", "Yes", "No", "NM"]),
            "payment_behaviour": rng.choice(
                [None, "None", "!@9", *catalog.PAYMENT_BEHAVIOURS]
            ),
            "snapshot_date": _maybe_corrupt_date(rng, rng.choice(APPLICATION_MONTHS)),
        }
        for _ in range(64)
    ]
    return _add_duplicates(rng, rows)


def clickstream() -> list[dict]:
    rng = random.Random(4)
    snapshot_dates = [
        None,
        date(2023, 8, 17),
        date(2023, 8, 1),
        *map(date.fromisoformat, APPLICATION_MONTHS),
    ]
    rows = [
        {
            "customer_id": rng.choice([*CUSTOMERS[:-1], None, "visitor"]),
            "snapshot_date": rng.choice(snapshot_dates),
            **{
                metric: rng.choice([None, -5, 0, 7, 100, 2**31 - 1])
                for metric in catalog.CLICK_METRICS[:-1]
            },
        }
        for _ in range(160)
    ]
    return _add_duplicates(rng, rows)


def make_archive_rows(n_rows: int = 400, seed: int = 5) -> list[dict]:
    """Generate labelled rows where the interest rate drives defaults, with all-null, constant and duplicate columns."""
    rng = random.Random(seed)
    months = [
        *month_range("2023-12-01", "2024-06-01"),
        date(2023, 4, 1),
        date(2023, 8, 1),
        date(2023, 3, 1),
    ]
    rows = []
    for i in range(n_rows):
        month = rng.choice(months)
        row = {name: int(rng.random() < 0.3) for name in catalog.FLAGS}
        for name, dtype in catalog.NUMERIC_TYPES.items():
            value = (
                rng.randrange(12) if dtype == "int" else rng.lognormvariate(3, 1) - 10
            )
            row[name] = None if rng.random() < 0.1 else value
        rate = rng.randrange(30)
        row.update(
            customer_id=f"customer-{i % (n_rows * 3 // 4)}",
            snapshot_date=month,
            interest_rate=rate,
            label=int(rng.random() < 1 / (1 + math.exp((18 - rate) / 3))),
            avg_fe_1=None,
            avg_fe_2=0.1,
            avg_fe_3=None if month == date(2024, 6, 1) else row["avg_fe_3"],
            avg_fe_4=row["avg_fe_4"] if month == date(2024, 6, 1) else None,
            avg_fe_5=row["age"] and float(row["age"]),
            avg_fe_6=rng.choice([0.0, -0.0]),
            avg_fe_7=rng.random() if rng.random() < 0.3 else None,
            num_active_loans=row["loan_auto_loan"] + row["loan_payday_loan"],
            payment_behaviour_none=0,
            occupation_unknown=int(month == date(2024, 6, 1) and i % 2),
        )
        rows.append(row)
    return _add_duplicates(rng, rows)


def scores() -> list[dict]:
    rng = random.Random(6)
    rows = []
    for row in make_archive_rows():
        month = row["snapshot_date"]
        data_type = "training" if month <= date(2024, 1, 1) else "current"
        model_scores = {
            "legacy_boost": rng.random(),
            "coarse": rng.choice([0.0, 0.5, 1.0]),
            "flat": 0.25,
        }
        if data_type == "current":
            model_scores["newcomer"] = row["interest_rate"] / 30
        customer_id = rng.choice([row["customer_id"]] * 9 + ["unlabelled"])
        base_row = {
            "customer_id": customer_id,
            "snapshot_date": month,
            "data_type": data_type,
        }
        rows += [
            {**base_row, "model_name": name, "model_predictions": score}
            for name, score in model_scores.items()
        ]
    return rows


def scorecards() -> list[dict]:
    terms = [
        {"feature": "intercept", "cap_high": 0.5, "weight": -1.0},
        {"feature": "interest_rate", "center": 15.0, "spread": 8.0, "weight": 1.2},
        {"feature": "age", "cap_low": 5.0, "cap_high": 3.0, "weight": 0.1},
        {"feature": "dti", "fill_value": 2.0, "log_shift": 0.0, "weight": 0.3},
        {"feature": "monthly_balance", "spread": 0.0, "weight": 9.0},
        {"feature": "annual_income", "weight": 9.0},
        {"feature": "no such feature", "fill_value": 1.0, "weight": 9.0},
        {"feature": "credit_mix_good", "weight": -0.4},
    ]
    return [
        {"model_name": name, **term}
        for name in ("scorecard_2024_03_01", "scorecard_2024_06_01")
        for term in terms
    ]


def write_empty_tables(folder: Path) -> None:
    """Write every source table with no rows, except ``model_bank``, which contains the scorecards."""
    for name in SOURCE_SCHEMAS:
        write_source_file(
            folder / f"{name}.parquet",
            name,
            scorecards() if name == "model_bank" else [],
        )


def write_edge_case_tables(folder: Path) -> None:
    tables = {
        catalog.LEDGER: ledger(),
        "ledger_resend": [
            row
            for row in ledger(seed=7)
            if row["snapshot_date"] in ("2024-06-01", "2024-01-01", None)
        ],
        catalog.ATTRIBUTES: attributes(),
        catalog.FINANCIALS: financials(),
        catalog.CLICKSTREAM: clickstream(),
        "feature_archive": make_archive_rows(),
        "model_scores": scores(),
        "model_bank": scorecards(),
    }
    for name, rows in tables.items():
        write_source_file(folder / f"{name}.parquet", name, rows)
