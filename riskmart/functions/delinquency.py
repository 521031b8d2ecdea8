"""Delinquency metrics for ledger rows: missed installments and days past due."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tiny due amount can make the ratio arbitrarily large. Clamp it so date arithmetic does not overflow.
_MAX_INSTALLMENTS = 50_000_000


def installments_missed(overdue_amount: Column, due_amount: Column) -> Column:
    """Return the number of overdue installments, rounded up, or 0 if nothing is due."""
    ratio = F.coalesce(
        F.try_divide(overdue_amount.cast("double"), due_amount.cast("double")),
        F.lit(0.0),
    )
    return F.ceil(
        F.greatest(F.least(ratio, F.lit(_MAX_INSTALLMENTS)), F.lit(-_MAX_INSTALLMENTS))
    ).cast("int")


def first_missed_date(snapshot_date: Column, n_missed: Column) -> Column:
    """Return the due date of the oldest missed installment, or null if there is none or it predates year 1."""
    months_since_year_one = (
        (F.year(snapshot_date) - 1) * 12 + F.month(snapshot_date) - 1
    )
    return F.when(
        (n_missed > 0) & (n_missed <= months_since_year_one),
        F.add_months(snapshot_date, -n_missed),
    )


def days_past_due(
    snapshot_date: Column, overdue_amount: Column, n_missed: Column
) -> Column:
    """Return days since the oldest missed installment: 0 if not overdue, null if overdue with no due amount."""
    return F.when(overdue_amount <= 0, 0).when(
        n_missed > 0, F.datediff(snapshot_date, F.add_months(snapshot_date, -n_missed))
    )
