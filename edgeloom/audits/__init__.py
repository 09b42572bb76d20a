"""Read-only data quality reports for a delivery or the stored graph.

Delivery audits take numbered lines (``file_name``, ``line_no`` and ``line``), as returned by
``read_numbered_lines`` for a directory.
"""
