"""The analyses kept current over an arriving feed of reports."""

from blotter.streaming.feeds import (
    current_alerts,
    daily_counts_with_lateness_limit,
    distinct_reports,
    enrich_new_reports,
    firearm_distance_by_division,
    latest_result,
    monthly_counts,
    near_repeat_alerts,
    report_stream,
    run_until_caught_up,
    session_with_disk_state,
    street_day_parts,
)

__all__ = [
    "current_alerts", "daily_counts_with_lateness_limit", "distinct_reports", "enrich_new_reports",
    "firearm_distance_by_division", "latest_result", "monthly_counts", "near_repeat_alerts", "report_stream",
    "run_until_caught_up", "session_with_disk_state", "street_day_parts",
]
