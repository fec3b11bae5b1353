"""Transform landed responses from the results feed into flat tables."""
