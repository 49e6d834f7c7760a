"""Shared column expressions for time, rounding, touchpoint ordering and Markov chain states."""
