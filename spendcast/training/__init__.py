"""Model training: training sets, preprocessing, fitting, hyperparameter tuning and backtesting."""
