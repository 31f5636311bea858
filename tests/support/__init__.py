"""Test helpers for building small lab datasets and comparing results."""
