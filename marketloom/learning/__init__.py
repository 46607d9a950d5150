"""Models trained on warehouse data for delivery, review, catalogue and buyer predictions."""
