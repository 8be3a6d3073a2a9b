"""Anomaly checks for any table that has a primary date or timestamp column.

A check covers all applicable columns in the same scans, however many there are. Checks that need table-wide
statistics compute them eagerly and collect one row per column; findings are never collected to the driver.
"""
