"""Compositions of the operators, and the runs that publish their tables."""
