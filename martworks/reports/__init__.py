"""Car rental reports: revenue, billing, fleet, customers, fines and trips.

Reports read the change logs and use the latest record for each entity.
"""
