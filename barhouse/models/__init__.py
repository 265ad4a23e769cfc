"""Models trained on price history, each with a fit step and a scoring step."""
