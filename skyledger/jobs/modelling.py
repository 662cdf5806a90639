"""Write model predictions together with their evaluation metrics."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from skyledger.sources.tables import save

log = logging.getLogger(__name__)

_LOGGED_ROWS = 50


def write_with_report(
    predictions: DataFrame,
    report_fn: Callable[[DataFrame], DataFrame],
    output_path: str,
) -> DataFrame:
    """Write ``output_path/predictions`` and their metrics in ``output_path/report``; return the saved predictions."""
    saved_predictions = save(predictions, output_path, "predictions")
    metrics = save(report_fn(saved_predictions), output_path, "report")
    if log.isEnabledFor(logging.INFO):
        for row in metrics.take(_LOGGED_ROWS):
            log.info("%s: %s", report_fn.__name__, row.asDict())
    return saved_predictions
