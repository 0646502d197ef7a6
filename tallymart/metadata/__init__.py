"""The collection-metadata table and the free-form JSON that it holds."""
