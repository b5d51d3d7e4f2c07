"""Multi-stage plans that read and write stored tables."""
