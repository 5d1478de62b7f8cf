"""DataFrame-to-DataFrame operators: staging, rolling marts, movers, serving,
quality checks, ingestion and quote snapshots."""
