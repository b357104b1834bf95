"""Recommenders and other trained models. Each model is persisted as a published, versioned set of tables."""
