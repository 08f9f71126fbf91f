"""DataFrame operators: windows, as-of joins, features, reports, audits, statistics and models."""
