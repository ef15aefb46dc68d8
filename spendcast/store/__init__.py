"""The feature store: an offline history of typed snapshots, and an online store with each customer's current record."""
