"""Generic DataFrame operators for keyed tables.

Keys are given as lists of column names and are compared using exact, null-safe equality.
"""
