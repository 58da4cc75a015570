"""Filtered, sorted and paginated listings of students, predictions and alerts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.operators.ordering import SortOrder, fetch_page, paginate
from studytide.operators.predictions import newest_first, with_latest_risk


@dataclass(frozen=True)
class Listing:
    """The ``rows`` that match a request, with their sort ``order`` and page size."""

    rows: DataFrame
    order: SortOrder
    page_size: int

    def select(self, *columns: str) -> "Listing":
        """Select only ``columns`` to reduce the data sorted. They must include the sort columns."""
        return Listing(self.rows.select(*columns), self.order, self.page_size)

    def pages(self) -> DataFrame:
        """Return all rows with their ``position``, ``page`` and the ``total`` row count."""
        return paginate(self.rows, self.order, self.page_size)

    def page(self, limit: int | None = None, offset: int = 0) -> DataFrame:
        """Return one page, with each row's ``position`` and the ``total`` row count across all pages."""
        return fetch_page(
            self.rows, self.order, self.page_size if limit is None else limit, offset
        )


def apply_filters(rows: DataFrame, **filters: object) -> DataFrame:
    """Apply an equality filter for each keyword argument, skipping those set to ``None``."""
    for column, value in filters.items():
        if value is not None:
            rows = rows.filter(F.col(column) == value)
    return rows


def list_students(
    students: DataFrame,
    predictions: DataFrame,
    *,
    cohort_id: int | None = None,
    status: str | None = None,
    risk_label: str | None = None,
) -> Listing:
    """List students by id with their latest risk. ``risk_label`` filters on the latest prediction only."""
    rows = with_latest_risk(
        apply_filters(students, cohort_id=cohort_id, status=status), predictions
    )
    return Listing(
        apply_filters(rows, risk_label=risk_label), ["student_id"], page_size=50
    )


def list_predictions(
    predictions: DataFrame,
    *,
    student_id: int | None = None,
    risk_label: str | None = None,
) -> Listing:
    """List the prediction history, newest first."""
    rows = apply_filters(predictions, student_id=student_id, risk_label=risk_label)
    return Listing(rows, newest_first(), page_size=100)


def list_alerts(
    alerts: DataFrame,
    *,
    student_id: int | None = None,
    severity: str | None = None,
    resolved: bool | None = None,
) -> Listing:
    """List alerts, newest first. An alert is open while its ``resolved_at`` is null."""
    rows = apply_filters(alerts, student_id=student_id, severity=severity)
    if resolved is not None:
        rows = rows.filter(
            F.col("resolved_at").isNotNull()
            if resolved
            else F.col("resolved_at").isNull()
        )
    return Listing(
        rows, [F.desc_nulls_first("triggered_at"), F.desc("alert_id")], page_size=100
    )
