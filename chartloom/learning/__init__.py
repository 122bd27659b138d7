"""Machine learning models trained on the chart history."""
