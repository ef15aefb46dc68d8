"""Staged rollout of a challenger model: shadow test, A/B test, canary campaign and promotion to production."""
