"""Reusable, domain-independent DataFrame operators.

All operators tolerate data skew, such as a single key holding a third of the rows.
"""
