"""The marketplace jobs: cleaning, features, reports, star schema, reconciliation, refresh, models."""
