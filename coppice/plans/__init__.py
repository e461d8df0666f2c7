"""End-to-end jobs on land-cover data.

Each job publishes its tables, models and ``report.md`` to its ``output`` folder as a single new version
(see ``sources.versions``).
"""
