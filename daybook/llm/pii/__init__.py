"""Weakly supervised PII detection, using only DataFrame functions.

``candidates`` extracts spans and ``labelers`` votes on them. ``label_model`` estimates labeler
reliability from the votes alone and trains a span classifier, which ``detection`` applies.
"""
