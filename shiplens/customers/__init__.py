"""Customer reports: purchase frequency, lifetime value and retention drivers."""
