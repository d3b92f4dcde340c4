"""Models trained on purchase history, each with a holdout evaluation."""
