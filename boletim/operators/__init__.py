"""DataFrame -> DataFrame operators: keyed merges, scoring, reports, audits and statistics."""
