"""Machine learning models trained on the chain's data. They take the same ``facts`` as reports."""
