"""Monitoring for the forecast service, based on its own logs. No models are fitted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.models.base import HORIZON
from tallycast.operators import monitoring
from tallycast.operators.series import DailySeries
from tallycast.placement import materialize
from tallycast.workspace import Workspace


def monitor_service(
    workspace: Workspace,
    sales: DailySeries,
    horizon: int = HORIZON,
    measure: str = "price",
) -> DataFrame:
    """Compare the workspace's logged forecasts for one measure and horizon with actual ``sales``.

    Overwrites the ``reports/drift``, ``reports/runtimes`` and ``reports/first_entries`` tables, and returns the
    output of ``aggregate_errors_by_origin``. Drift and runtimes exclude test runs. Raises if there are no logs yet.
    """
    entries = workspace.logs.read_all()
    forecasts = monitoring.get_served_forecasts(
        entries.filter(F.col("kind") == "predict"), horizon, measure
    )
    comparison = materialize(
        monitoring.with_actuals(forecasts, sales, horizon, measure)
    )
    workspace.table("reports/drift").replace(
        monitoring.compute_monthly_drift(comparison.filter(F.col("actual").isNotNull()))
    )
    workspace.table("reports/runtimes").replace(monitoring.summarize_runtimes(entries))
    workspace.table("reports/first_entries").replace(workspace.logs.first_entries())
    return monitoring.aggregate_errors_by_origin(comparison)
