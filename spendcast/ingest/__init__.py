"""Ingestion of invoice lines from the shop's database into validated tables for downstream jobs."""
