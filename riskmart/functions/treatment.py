"""Preprocessing steps that transform a raw feature into a model input."""

from __future__ import annotations

from dataclasses import dataclass

from riskmart.functions.literals import double_literal


@dataclass(frozen=True)
class Treatment:
    """Fitted preprocessing parameters for one feature. A step is skipped if its parameter is ``None``.

    The steps are rendered as SQL so that they can be saved in a standard Spark ML pipeline
    and loaded without this library installed.
    """

    feature: str
    fill_value: float | None = None
    cap_low: float | None = None
    cap_high: float | None = None
    log_shift: float | None = None
    center: float | None = None
    spread: float | None = None

    def sql(self, input_expr: str | None = None) -> str:
        """Return SQL to impute, clip, log-transform, center and scale ``input_expr`` (default: the feature column).

        The expression evaluates to null where the result is undefined.
        """
        input_expr = f"double({input_expr or f'`{self.feature}`'})"
        steps = (
            (self.fill_value, "coalesce({}, {})"),
            (self.cap_low, "greatest({}, {})"),
            (self.cap_high, "least({}, {})"),
            (self.log_shift, "ln({} + {})"),
            (self.center, "({} - {})"),
            (self.spread, "try_divide({}, {})"),
        )
        expr = input_expr
        for parameter, template in steps:
            if parameter is not None:
                expr = template.format(expr, double_literal(parameter))
        # greatest and least ignore nulls, so without imputation a null would become a clipping bound.
        return (
            expr
            if self.fill_value is not None
            else f"IF({input_expr} IS NULL, NULL, {expr})"
        )
