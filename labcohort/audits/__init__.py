"""Report audits that identify and explain incorrect pairings and missed patients."""
