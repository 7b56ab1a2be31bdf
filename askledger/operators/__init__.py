"""DataFrame-to-DataFrame transformations: log parsing, metrics, reports and audits."""
