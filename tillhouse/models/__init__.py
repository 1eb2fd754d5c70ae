"""Models trained on the order history."""

from datetime import date

# Default train/test cutoff: models are trained on orders before this date and tested on the rest.
TRAINING_END_DATE = date(2024, 7, 1)
