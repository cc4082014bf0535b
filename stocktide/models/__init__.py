"""Models trained on the ledger, each saved and evaluated on held-out dates."""
