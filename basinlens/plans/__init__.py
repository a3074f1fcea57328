"""Whole jobs that read raw tables from a folder and run the operators in order."""
