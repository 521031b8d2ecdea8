"""Boundary cases for every cleaning rule. All names and identity numbers are synthetic."""

from datetime import date

import pytest

from riskmart import catalog
from riskmart.operators.labels import row_labels
from riskmart.operators.silver import clean_financials, clean_ledger
from tests.support import make_source_df

ATTRIBUTE_CASES = [
    ({"age": "28_"}, {"age": 28}),
    ({"age": "-5"}, {"age": 5}),
    ({"age": "120"}, {"age": 120}),
    ({"age": "121"}, {"age": None}),
    ({"age": "-2147483648"}, {"age": None}),
    ({"name": 'O\'Neil "Jr" 3'}, {"name": "ONeil Jr"}),
    ({"name": "42"}, {"name": ""}),
    ({"ssn": "000-45-6789"}, {"ssn": "000-45-6789"}),
    ({"ssn": "000-45-6789\n"}, {"ssn": None}),
    ({"occupation": "_______"}, {"occupation_unknown": 1}),
    (
        {"occupation": " Media_Manager"},
        {"occupation_media_manager": 1, "occupation_manager": 0},
    ),
    ({"occupation": "Pilot"}, dict.fromkeys(catalog.OCCUPATION_FLAGS, 0)),
]
FINANCIAL_CASES = [
    ({"annual_income": "12_34"}, {"annual_income": 1234.0}),
    ({"annual_income": "1e39"}, {"annual_income": None}),
    ({"monthly_balance": "12_"}, {"monthly_balance": None}),
    ({"monthly_balance": "1d"}, {"monthly_balance": None}),
    ({"num_bank_accounts": "-15"}, {"num_bank_accounts": 15}),
    ({"num_bank_accounts": "-16"}, {"num_bank_accounts": None}),
    ({"num_credit_card": "-16"}, {"num_credit_card": -16}),
    ({"interest_rate": "40.9"}, {"interest_rate": 40}),
    ({"interest_rate": "41"}, {"interest_rate": None}),
    ({"num_of_loan": "-4_"}, {"num_of_loan": 4}),
    ({"num_of_delayed_payment": "50_"}, {"num_of_delayed_payment": 50}),
    ({"num_of_delayed_payment": "-2"}, {"num_of_delayed_payment": None}),
    ({"changed_credit_limit": "-3.5"}, {"changed_credit_limit": 3.5}),
    ({"amount_invested_monthly": "__10000__"}, {"amount_invested_monthly": None}),
    (
        {"total_emi_per_month": "1000.5", "monthly_inhand_salary": "500"},
        {"disposable_income": -500.0, "dti": 2.0},
    ),
    (
        {"total_emi_per_month": "10", "monthly_inhand_salary": "0"},
        {"disposable_income": -10.0, "dti": None},
    ),
    (
        {"monthly_inhand_salary": "500"},
        {"total_emi_per_month": None, "disposable_income": None},
    ),
    ({"credit_history_age": "12 Years and 5 Months"}, {"credit_history_months": 149}),
    (
        {"credit_history_age": "junk"},
        {"credit_history_months": 0, "credit_history_bucket_none": 0},
    ),
    ({"credit_history_age": "11 Months"}, {"credit_history_bucket_short": 1}),
    ({"credit_history_age": "1 Years"}, {"credit_history_bucket_medium": 1}),
    (
        {"credit_history_age": "3 Years"},
        {"credit_history_bucket_medium": 0, "credit_history_bucket_long": 1},
    ),
    ({"num_credit_inquiries": "5"}, {"credit_inquiries_bucket_low": 1}),
    ({"num_credit_inquiries": "10"}, {"credit_inquiries_bucket_medium": 1}),
    ({"num_credit_inquiries": "30"}, {"credit_inquiries_bucket_high": 1}),
    (
        {"num_credit_inquiries": "31"},
        {"credit_inquiries_bucket_high": 0, "credit_inquiries_bucket_none": 1},
    ),
    ({"credit_mix": "_"}, {"credit_mix_none": 1}),
    (
        {"credit_mix": "Bad"},
        {"credit_mix_none": 0, "credit_mix_good": 0, "credit_mix_standard": 0},
    ),
    ({"payment_behaviour": "!@9#%8"}, {"payment_behaviour_none": 0}),
    (
        {
            "type_of_loan": "Auto Loan, Auto Loan, Not Specified, and Credit-Builder Loan"
        },
        {"num_active_loans": 2},
    ),
]
LEDGER_CASES = [
    ({"overdue_amt": "50", "due_amt": "50"}, {"installments_missed": 1, "dpd": 29}),
    ({"overdue_amt": "50", "due_amt": "50"}, {"first_missed_date": date(2024, 2, 1)}),
    ({"overdue_amt": "51", "due_amt": "50"}, {"installments_missed": 2, "dpd": 60}),
    (
        {"overdue_amt": "0", "due_amt": "50"},
        {"installments_missed": 0, "first_missed_date": None, "dpd": 0},
    ),
    ({"overdue_amt": "50", "due_amt": "0"}, {"installments_missed": 0, "dpd": None}),
    ({"overdue_amt": "n/a", "tenure": ""}, {"overdue_amt": 0.0, "tenure": 0, "dpd": 0}),
    ({"overdue_amt": "3e38", "due_amt": "1e-38"}, {"first_missed_date": None}),
    ({"loan_start_date": "2023-02-29"}, {"loan_start_date": None}),
]


def _make_extract(spark, dataset, inputs):
    rows = [
        {"customer_id": str(i), "snapshot_date": "2024-03-01", **row}
        for i, row in enumerate(inputs)
    ]
    return make_source_df(spark, dataset, rows)


def test_labels_at_30_dpd_boundary(spark):
    arrears = [("50", "50"), ("51", "50"), ("50", "0"), ("3e38", "1e-38")]
    rows = [
        {"installment_num": "6", "overdue_amt": overdue, "due_amt": due}
        for overdue, due in arrears
    ]
    labels_df = row_labels(
        clean_ledger(_make_extract(spark, catalog.LEDGER, rows))
    ).orderBy("customer_id")
    assert [row.label for row in labels_df.collect()] == [0, 1, 0, 1]


def test_optional_corrections(spark):
    df = _make_extract(
        spark,
        catalog.FINANCIALS,
        [{"payment_behaviour": "junk", "type_of_loan": "Island Auto Loan"}],
    )
    baseline_row = clean_financials(df).first()
    corrected_row = clean_financials(
        df, flag_unknown_behaviour=True, whole_word_and=True
    ).first()
    assert (baseline_row.payment_behaviour_none, baseline_row.loan_auto_loan) == (0, 1)
    assert (corrected_row.payment_behaviour_none, corrected_row.loan_auto_loan) == (
        1,
        0,
    )
