"""DataFrame -> DataFrame operators: geocoding, serving rules, reports, audits."""
