"""Multi-step jobs: loading messages into the tick table, refreshing the marts
and the scheduled full run (status, refresh, checks)."""
