"""Comment cleaning and language, sentiment and topic labelling."""
