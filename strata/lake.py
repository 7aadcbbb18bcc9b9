"""Dataset locations in the lake.

A lake is one root URI (any Hadoop-compatible filesystem).  Each dataset has its
own directory, and datasets are siblings, never nested, so overwriting one can
never delete another.
"""

from __future__ import annotations

from dataclasses import dataclass

# Dataset directories relative to a lake root, grouped by layer.
DATASETS = {
    "bronze_trips": "bronze/trips",
    "bronze_documents": "bronze/documents",
    "bronze_replies": "bronze/replies",
    "silver_trips": "silver/trips",
    "silver_trips_by_day": "silver/trips_by_day",
    "silver_trips_csv": "silver/trips_csv",
    "silver_trips_current": "silver/trips_current",
    "silver_trips_monthly": "silver/trips_monthly",
    "silver_trips_current_by_day": "silver/trips_current_by_day",
    "silver_trip_versions": "silver/trip_versions",
    "silver_trips_stream": "silver/trips_stream",
    "silver_trips_first": "silver/trips_first",
    "silver_reply_outcomes": "silver/reply_outcomes",
    "silver_extractions_stream": "silver/extractions_stream",
    "silver_extraction_errors_stream": "silver/extraction_errors_stream",
    "bronze_page_replies": "bronze/page_replies",
    "bronze_replies_stream": "bronze/replies_stream",
    "gold_zone_daily": "gold/zone_daily",
    "gold_zone_windows": "gold/zone_windows",
    "gold_insights_stream": "gold/insights_stream",
    "silver_extractions": "silver/extractions",
    "silver_extraction_errors": "silver/extraction_errors",
    "silver_page_extractions": "silver/page_extractions",
    "silver_current_extractions": "silver/current_extractions",
    "quarantine_trip_lines": "quarantine/trip_csv_lines",
    "processed_trips": "processed/trips",
    "gold_insights": "gold/insights",
    "reports_zone_daily_due": "reports/zone_daily_due",
    "reports_fetch_failures": "reports/fetch_failures",
}


@dataclass(frozen=True)
class Lake:
    root: str

    def path(self, dataset: str) -> str:
        return f"{self.root.rstrip('/')}/{DATASETS[dataset]}"

    def __getattr__(self, item: str) -> str:
        if item in DATASETS:
            return self.path(item)
        raise AttributeError(item)
