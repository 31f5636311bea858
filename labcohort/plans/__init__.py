"""The cohort report pipeline and its transformation steps."""
