"""Gradient-boosted forecasters: input preparation, training, tuning and multi-step forecasting."""
