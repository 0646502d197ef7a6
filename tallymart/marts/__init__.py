"""The line-level and monthly sales marts, and the order lines they are built from."""
