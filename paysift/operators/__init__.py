"""DataFrame-to-DataFrame building blocks: ingest, summary, rules, reports and findings."""
