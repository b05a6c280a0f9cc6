"""Models trained on event data for prediction, segmentation, recommendation and forecasting."""
