"""Models trained on purchases and attributed impressions."""
