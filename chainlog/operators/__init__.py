"""DataFrame -> DataFrame operators: dedup, reconcile, joins, audits and reports."""
