from datetime import date

import pytest

from riskmart.periods import (
    ModelCalendar,
    Period,
    add_months,
    as_date,
    as_month,
    month_range,
)


def test_calendar_windows_for_model_date():
    assert ModelCalendar.at("2024-07-01").windows() == {
        "train": Period(date(2023, 5, 1), date(2024, 2, 1)),
        "test": Period(date(2024, 2, 2), date(2024, 4, 30)),
        "oot": Period(date(2024, 5, 1), date(2024, 6, 30)),
        "current": Period(date(2024, 7, 1), date(2024, 7, 31)),
    }


def test_train_window_has_ten_months_and_test_window_has_two():
    calendar = ModelCalendar.at("2024-06-01")
    assert len(calendar.train.months()) == 10
    assert calendar.test.months() == [date(2024, 2, 1), date(2024, 3, 1)]


@pytest.mark.parametrize(
    "text",
    [
        "2024/06/01",
        "20240601",
        "2024-6-1",
        "2024-02-30",
        "2024-06-01 ",
        "2024-W22-6",
        "",
    ],
)
def test_as_date_rejects_invalid_strings(text):
    with pytest.raises(ValueError):
        as_date(text)


def test_as_month_requires_first_day_of_month():
    with pytest.raises(ValueError, match="first day"):
        as_month("2024-06-15")


def test_month_arithmetic():
    assert add_months(date(2024, 3, 31), -1) == date(2024, 2, 29)
    assert month_range("2023-12-15", "2024-01-01") == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]
    assert month_range("2024-02-01", "2024-01-01") == []
