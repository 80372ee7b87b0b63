"""Graph jobs: linked transaction groups, wallets with shared mobile numbers, and transfer flows."""
