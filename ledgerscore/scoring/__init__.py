"""Compute wallet features and credit scores from the ledger."""
