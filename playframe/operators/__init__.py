"""Generic DataFrame operators with no football-specific logic.

They are designed for skewed data, where one key may hold a third of all rows: groups are pre-aggregated before
shuffling, ordered operations run in blocks, and joins stay eligible for adaptive query execution (AQE) skew handling.
"""
