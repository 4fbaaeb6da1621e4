"""The return model: training, saved bundles, scoring, forecasting and monitoring."""
