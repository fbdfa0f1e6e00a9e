"""Operators: DataFrame-to-DataFrame steps of the monthly job and its reports."""
