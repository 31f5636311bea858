"""Report output sinks.

Each sink takes indexed report rows and a DataFrame of their runs, and writes under one folder::

    csv/run_id=<id>/cohort_<stamp>.csv
    html/run_id=<id>/cohort_<stamp>.html
    outbox/run_id=<id>/message.parquet
"""
