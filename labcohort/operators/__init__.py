"""Generic DataFrame operators, independent of the laboratory schema.

Operators that process a key's rows in order, or fan them out, remain exact and parallel under
heavy key skew.
"""
