"""Reports, audits and models built on the ledger and credit scores."""
