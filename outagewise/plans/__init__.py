"""End-to-end report builds."""

from outagewise.plans.reports import ReportRun

__all__ = ["ReportRun"]
