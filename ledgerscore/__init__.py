"""Wallet credit scoring for a lending protocol, with supporting data pipelines, built on Spark."""
