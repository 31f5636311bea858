"""Worklists for study staff: specimens to pair, retrieve, enroll and check."""
