"""Models trained on the cleaned data, used to monitor and repair data loads."""
