"""Model inputs: hourly features for serving, tick-level examples for training, and diagnostics for both."""
