"""Production model monitoring: score drift, feature drift, and prediction error once ground truth is available."""
