"""DataFrame operators for panel data keyed by entity, category and period.

Keys, periods and measures are parameters, so the operators are independent of the study's schemas.
Columns are referenced by simple identifiers, such as those produced by ``normalize_headers``.
"""
