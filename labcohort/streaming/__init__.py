"""Structured Streaming jobs that consume the laboratory's feeds.

Charges can be posted days after receipt, and some have a receipt time that is off by a year. A
watermark would have to either drop those or retain state indefinitely. These jobs instead keep
their state in date-partitioned tables: each micro-batch reads only the affected partitions, and
late data is never dropped.
"""
