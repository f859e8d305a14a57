"""Models trained on historical time entries.

The models are count tables, fitted with aggregations and applied with joins. They scale with the
number of users and projects, and never have to fit on a single machine.
"""
