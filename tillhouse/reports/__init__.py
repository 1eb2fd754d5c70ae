"""Sales, customer and catalogue reports."""
