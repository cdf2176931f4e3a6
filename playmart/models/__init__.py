"""Models trained on warehouse data. Feature engineering and training both run on the cluster."""
