"""The value model: feature scaler, trees, training and model registry."""
