"""Column expressions: strict dates, locale numbers, month names and bounds, links, in-row validity intervals."""
