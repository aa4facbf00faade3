"""DataFrame operators shared across jobs.

They are designed for skewed data, where one key may account for a third of the rows: no operator
sends all rows of a key to a single task or broadcasts a DataFrame of unknown size.
"""
