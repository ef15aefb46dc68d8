"""Model evaluation on labelled holdout data."""
