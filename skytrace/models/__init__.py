"""Model training, scoring, persistence and the run registry."""
