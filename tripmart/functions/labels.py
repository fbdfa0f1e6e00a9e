"""Readable labels for coded columns."""

from __future__ import annotations

from tripmart.config import OTHER_PAYMENT_LABEL, PAYMENT_LABELS


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def payment_label_sql(code: str, labels: dict[int, str] | None = None) -> str:
    """Label of a payment code; unknown codes and NULL get the catch-all label."""
    labels = PAYMENT_LABELS if labels is None else labels
    branches = " ".join(f"WHEN {k} THEN {sql_string(v)}" for k, v in labels.items())
    return f"(CASE {code} {branches} ELSE {sql_string(OTHER_PAYMENT_LABEL)} END)"
