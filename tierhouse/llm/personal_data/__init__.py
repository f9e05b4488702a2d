"""Detection and redaction of personally identifiable information (PII).

Strict rules find definite PII spans, and loose patterns generate many more candidates, which may
overlap (``candidates``). Gradient-boosted trees (``boosting``) score each candidate on its format and
context, and calibrated thresholds determine what to redact (``detector``). The trees are trained on
annotated texts, which are synthetic by default (``examples``).
"""
