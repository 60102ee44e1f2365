"""MLlib classifiers and the systems built from them."""
