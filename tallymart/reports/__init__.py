"""Sales reports by category, product, customer and salesman."""
