"""Incrementally maintained tables that tolerate late, duplicate and out-of-order batches."""
