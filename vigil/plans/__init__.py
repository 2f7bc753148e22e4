"""Whole jobs composed from the operators: the star model, the batch run, the
incremental refresh and one entry point per report."""
