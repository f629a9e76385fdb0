"""Structured Streaming jobs that keep monthly tables current as new files land."""

from fundlake.streaming.fund_monthly import start_fund_monthly_stream
from fundlake.streaming.ledger_flows import start_ledger_flows_stream

__all__ = ["start_fund_monthly_stream", "start_ledger_flows_stream"]
