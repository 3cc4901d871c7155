"""Feature tables and the models trained on them."""
