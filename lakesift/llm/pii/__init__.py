"""PII detection and redaction with boosted trees over candidate spans, using only DataFrame operations.

``candidates`` defines the strict rules, the high-recall candidate matchers and the features; ``detection`` trains
the model, selects spans and redacts them. Rows are processed independently, so a scan needs no shuffle and is
unaffected by key skew.
"""
