"""Detection, segmentation and forecasting models trained on traffic and analyst verdicts."""

from datetime import date

# Default train/test split: train on days before this date and evaluate from this date onward.
HOLDOUT_FROM = date(2024, 3, 7)
