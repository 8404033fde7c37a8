"""Spark jobs that load a monthly business register and reconcile it with a client book.

The register is published as zipped XML files, one full snapshot per release. The jobs find
releases on the publisher's information page, flatten the landed XML in parallel, reject bad
files whole, keep a dated history of each client's register category and reconcile that
history with checklist workbooks. Every job takes and returns DataFrames.
"""

__all__ = ["session", "tables"]
