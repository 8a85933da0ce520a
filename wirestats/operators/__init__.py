"""DataFrame-to-DataFrame operators: rollup, enrichment, loads and reports."""
