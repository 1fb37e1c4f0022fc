"""Models for imputing missing specifications, detecting anomalies and analysing the market."""
