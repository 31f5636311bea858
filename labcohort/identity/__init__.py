"""Patient identity resolution: medical record number (MRN) history and registration linkage."""
