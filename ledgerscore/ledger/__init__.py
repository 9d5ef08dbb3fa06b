"""Transform raw exports into the ledger: one flat row per transaction, with its USD value."""
